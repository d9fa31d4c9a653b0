"""Token records: word-wise encoding against whole texts, checksums, and round trips through files."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casepanel.llm import token_records as tr
from casepanel.session import new_location


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    with open(tokenizer_file) as f:
        return tr.WordEncoder(f.read())


def odd_texts(n=300):
    rng = random.Random(7)
    parts = ["don't", "é", " ", "  ", "\n", "\t", "　", "\x1c", "x1", "…", "'", "ll", "word", "a b", "<|endoftext|>", "🙂"]
    return ["", " ", "a ", "\n\n"] + ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(n)]


def test_words_give_the_tokens_of_the_text(encoder):
    texts = odd_texts()
    for _ in range(2):
        ids, starts = encoder.encode(pa.array(texts, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == encoder._encode(texts)


def test_checksums():
    def by_hand(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
        crc ^= 0xFFFFFFFF
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF

    data = np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8)
    spans = [(0, 0), (0, 1), (5, 7), (1, 4), (10, 18), (100, 355), (100, 356), (100, 357), (0, 5000)]
    got = tr.masked_crc32c(data, *(np.array(x) for x in zip(*spans)))
    assert got.tolist() == [by_hand(data[a:b].tolist()) for a, b in spans]
    assert by_hand(b"123456789") == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_round_trip_and_shuffled_reads(spark, tokenizer_file, encoder):
    texts = odd_texts(200)
    rows = [(i * 7 % 500, t) for i, t in enumerate(texts)] + [(None, "none"), (3, None), (7, texts[9]), (7, texts[9])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string").repartition(5)
    root = new_location(spark, "records")
    index = tr.write_token_records(docs, root, tokenizer_file, end_id=2)
    got = tr.read_token_records(index, root).orderBy("start").collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert [r.start for r in got] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    assert [-1 if r.doc_id is None else r.doc_id for r in got] == sorted(-1 if i is None else i for i, _ in rows)
    want = sorted((str(i), *x, 2) for (i, _), x in zip(rows, encoder._encode([t or "" for _, t in rows])))
    assert sorted((str(r.doc_id), *x) for r, x in zip(got, ids)) == want
    some = tr.read_token_records(index.where("doc_id % 3 = 0").orderBy(F.rand(1)), root).collect()
    assert {(r.start, bytes(r.ids)) for r in some} == {(r.start, bytes(r.ids)) for r in got if r.doc_id is not None and r.doc_id % 3 == 0}


def test_empty_table(spark, tokenizer_file):
    root = new_location(spark, "records")
    index = tr.write_token_records(spark.createDataFrame([], "doc_id long, text string"), root, tokenizer_file)
    assert tr.read_token_records(index, root).count() == 0


def test_damage_is_noticed():
    records, offsets = tr.frame(np.arange(50, dtype="<u2"), np.array([0, 3, 3, 50]))
    data, ends = tr.unframe(records, offsets)
    assert data.view("<u2").tolist() == list(range(50)) and ends.tolist() == [0, 6, 6, 100]
    records[offsets[2] + 20] ^= 1
    with pytest.raises(ValueError):
        tr.unframe(records, offsets)
