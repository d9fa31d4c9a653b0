"""All stages of the corpus pipeline on documents made up for the test, odd ones included."""

import hashlib
import random

import pytest

import corpus_pipeline


def made_up():
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("ka lo mi tu ren sol vak".split(), k=rng.randrange(1, 4))) for _ in range(n))
    good = {i: prose(rng.randrange(60, 200)) for i in range(0, 120)}
    bad = {i: " ".join(rng.choice(["$$$", "%%%", "win!!!"]) for _ in range(80)) + f" {i}" for i in range(200, 320)}
    passage, leak = prose(70), prose(20)
    odd = {400: None, 401: "", 402: good[3], 403: good[4] + " more", 404: f"{prose(90)} {passage}",
           405: f"{prose(90)} {passage} {prose(5)}", 406: f"{prose(50)} {leak} {prose(50)}", 407: prose(30_000)}
    return good, bad, odd, passage, leak


def test_every_stage_takes_effect(spark, tmp_path):
    good, bad, odd, passage, leak = made_up()
    docs = [(i, t, None if i % 2 else "x", len(t or ""), 1) for i, t in (good | bad | odd).items()]
    docs += [docs[0], docs[0]]
    tables = {"documents": (docs, "doc_id long, text string, source string, n_chars long, row int"),
              "labels": ([(i, int(i < 200), None) for i in good | bad] + [(None, 1, 0)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, leak), (2, None)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {r.doc_id: r.decoded_sha256 for r in rows}
    assert len(got) == len(rows)
    assert not got.keys() & (bad.keys() | {402, 403, 406})
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i in [*good, 404, 407]:
        assert got[i] == digest((good | odd)[i])
    assert got[405] == digest(" ".join(odd[405].replace(passage, "").split()))
    assert all(got[i] == digest("") for i in (400, 401) if i in got)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, tmp_path, name, stage):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, bucket int")
    result = stage(spark, docs, str(tmp_path))
    assert result.count() == 0 and (name == "tokens" or result.columns == docs.columns)
