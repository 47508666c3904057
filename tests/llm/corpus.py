"""Small corpora for the tests; all texts are made up."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# The extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, DROP string"


def odd_texts(seed: int = 3) -> list[str | None]:
    """Nulls, blanks, copies, near copies, shared passages and lines, and one long text."""
    rng = random.Random(seed)
    make = lambda n: " ".join(rng.choice(["river", "stone", "Äpfel", "of", "the", "and"]) + str(rng.randrange(400)) for _ in range(n))
    base, passage, line = make(120), make(40), "  A line that Many documents share  "
    near = base.split()
    near[60] = "changed"
    return [None, "", " \t\n", "one two", "ONE two", base, base, " ".join(near), base.upper(), f"{make(60)} {passage} {make(30)}",
            f"{passage} {make(50)}\n{line}", f"{make(20)}\n{line.upper()}\n{line}", f"{line}\nshort\nshort", f"{passage} {passage}", make(6000), make(9)]


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 1, "x") for i, t in zip(ids, texts)], SCHEMA).repartition(3)
