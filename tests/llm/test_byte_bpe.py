"""Tree-wise encoding against the encoder library on whole texts, and exact round trips."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casepanel.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def coder(rank_file):
    with open(rank_file, "rb") as f:
        return byte_bpe.ByteBpe(f.read())


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from(["a", "'", "'r", "e", "ll", " ", "  ", "\n", "\x1c", "　", "é", "漢字", "12", "!!", "word", " ", "🙂"]), max_size=60),
       size=st.integers(1, 40))
def test_any_cut_gives_the_same_tokens(coder, parts, size):
    text = "".join(parts)
    old, byte_bpe.PART = byte_bpe.PART, size
    try:
        ids = coder.encode(text)
        assert ids == coder.encoding.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    finally:
        byte_bpe.PART = old


def test_long_texts(coder):
    rng = random.Random(3)
    for blank in (" ", "\n\n ", ""):
        text = blank.join(rng.choice(["don't", "Über", "x9", "...", "字"]) for _ in range(30_000))
        assert coder.encode(text) == coder.encoding.encode_ordinary(text)


def test_table_with_odd_rows(spark, rank_file, coder):
    rows = [(1, None), (2, ""), (None, " a"), (2, "b" * 20_000), (3, "it's 5 o'clock\r\n\t")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, ids int")
    got = byte_bpe.encoded_and_decoded(docs, rank_file).collect()
    assert [(r.doc_id, r.ids, bytes(r.decoded)) for r in got] == [
        (i, coder.encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert byte_bpe.encoded_and_decoded(docs.limit(0), rank_file).count() == 0
