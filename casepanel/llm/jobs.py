"""Jobs over the stored tables: functions of ``(spark, data_dir)``, as in ``casepanel.plans``.

They hand whole tables to the operators of this package and reduce what these return (texts,
token ids, files) to digests and counts that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.byte_bpe import encoded_and_decoded
from casepanel.llm.decontamination import benchmark_leaks
from casepanel.llm.embedding_dedup import linked_vectors
from casepanel.llm.html_text import main_text
from casepanel.llm.language_id import learn_languages, with_language
from casepanel.llm.language_model import score_texts, train_language_model
from casepanel.llm.minhash_dedup import near_duplicates
from casepanel.llm.quality import fit_quality_model, with_quality_score
from casepanel.llm.substring_dedup import remove_repeated_passages
from casepanel.llm.token_records import read_token_records, write_token_records
from casepanel.llm.warc import read_archive, write_archive
from casepanel.session import new_location

#: A document counts as good from this probability on.
GOOD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str = "doc_id", folds: int = 5):
    """A number below ``folds`` for each document, by which rows are set aside for evaluation."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item's word sequences they hold."""
    leaks = benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "containment")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    coded = encoded_and_decoded(read_table(spark, data_dir, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, named by its smallest id."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "group_id", "copies_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, by a model that has seen no label of the held-out ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = with_quality_score(docs, fit_quality_model(docs, labels.where(fold() != 0)))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of an earlier one, and what is left."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's token ids, as read back from the record files."""
    root = new_location(spark, "token_records")
    index = write_token_records(read_table(spark, data_dir, "documents"), root,
                                os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_records(index, root).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents by a model that has not seen the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(fold() != 1), new_location(spark, "language_model"))
    scored = score_texts(docs, model)
    return scored.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each vector to others of its label, and the group they make."""
    linked = linked_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages' records as read back from an archive that stores each payload once."""
    root = new_location(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), root)
    return read_archive(spark, root).select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                            "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned without the held-out ones; ``sure`` where no other comes close."""
    docs = read_table(spark, data_dir, "documents")
    found = with_language(docs, learn_languages(docs.where(fold(folds=4) != 2)))
    return found.select("doc_id", (fold(folds=4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_lead").alias("score"), F.col("language_sure").alias("sure"))
