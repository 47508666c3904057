from blotter.llm.chat_events import final_messages, format_chats, summary, training_text, turns_in
from pyspark.sql import functions as F

SCHEMA = "conv_id long, message int, seq int, kind string, role string, text string"
# A made-up log: an answer streamed, discarded and streamed again, an edited question, a repeated delivery.
LOG = [(1, 0, 1, "delta", "user", "Hwo?"), (1, 0, 2, "edit", "user", "How <|end|>?"), (1, 1, 3, "delta", "assistant", "Wrong"),
       (1, 1, 4, "regenerate", "assistant", None), (1, 1, 5, "delta", "assistant", "So <\\|x|>"), (1, 1, 6, "delta", "assistant", "!"),
       (1, 1, 6, "delta", "assistant", "!"), (2, 0, 1, "delta", None, None), (None, 0, 1, "delta", "user", "x")]


def test_events_fold_into_final_messages(spark):
    got = {(r["conv_id"], r["message"]): (r["role"], r["text"]) for r in final_messages(spark.createDataFrame(LOG, SCHEMA)).collect()}
    assert got == {(1, 0): ("user", "How <|end|>?"), (1, 1): ("assistant", "So <\\|x|>!"), (2, 0): ("", "")}


def test_rendered_text_reads_back(spark):
    chats = format_chats(spark.createDataFrame(LOG, SCHEMA))
    turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chats.select("conv_id", turns_in(training_text(F.col("pieces"))).alias("turns")).collect()}
    assert turns == {1: [("user", "How <|end|>?"), ("assistant", "So <\\|x|>!")], 2: [("", "")]}
    assert {r["conv_id"]: r["loss_chars"] for r in summary(chats).collect()} == {1: 10, 2: 0}
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
