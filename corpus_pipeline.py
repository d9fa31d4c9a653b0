"""Turns a collection of documents into token ids to train a language model on.

Each stage works on what the one before it kept, and its result is stored before the next begins.

All stages take rows with NULLs in any column, repeated rows and columns of any other name, and return no
rows for no documents.  A NULL text counts as an empty one: it has no words, so it repeats and leaks nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.byte_bpe import encoded_and_decoded
from casepanel.llm.decontamination import without_leaks
from casepanel.llm.jobs import GOOD, read_table
from casepanel.llm.minhash_dedup import first_of_each_group
from casepanel.llm.quality import fit_quality_model, with_quality_score
from casepanel.llm.substring_dedup import without_repeated_passages
from casepanel.session import new_location


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels finds good enough.

    Empty texts get the classifier's base probability; without labels every document stays.
    """
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return with_quality_score(docs, model).where(F.col("quality_score") >= GOOD).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Of rows that agree in ``doc_id`` and text one stays.  Texts without words resemble nothing and stay.
    """
    return first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one holds.

    Texts without such a passage stay as they are.  ``n_chars`` follows the text, if there is such a column.
    """
    cut = without_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; all of them if it has none."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (none for an empty text), and a digest of the bytes that they decode to."""
    coded = encoded_and_decoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the token ids."""
    docs = read_table(spark, data_dir, "documents")
    root = new_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
