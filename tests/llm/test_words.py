import pytest

from blotter.llm import words
from tests.llm.corpus import odd_texts


@pytest.mark.parametrize("piece", [1, 7, 1 << 15])
def test_codes_tell_words_apart_as_splitting_does(monkeypatch, piece):
    monkeypatch.setattr(words, "_PIECE", piece)
    texts = [(t or "").encode() for t in odd_texts()] + [b"ab ba aab\x00 aab \x0b\x0cx", b"a" * 40_000 + b" b-C " + b"a" * 39_999, "été\xa0É ab12_cd".encode()]
    kinds = {"AS_WRITTEN": bytes.split, "LOWER_CASE": lambda t: t.lower().split(), "PLAIN": lambda t: t.translate(words.PLAIN_WORDS).split()}
    for kind, split in kinds.items():
        codes = [c for t in texts for c in words.word_codes(t, getattr(words, kind)).tolist()]
        expected = [w for t in texts for w in split(t)]
        assert len(codes) == len(expected)
        assert len(set(codes)) == len(set(expected)) == len(set(zip(codes, expected)))


def test_a_missing_text_has_no_words():
    assert len(words.word_codes(None, words.PLAIN)) == len(words.word_codes(b" \n", words.PLAIN)) == 0
