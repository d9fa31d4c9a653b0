"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A text is the multiset of its five-word sequences (shingles), each weighted by its count; those that
many documents hold weigh less.  Improved consistent weighted sampling draws from each text samples
that two texts share with a probability equal to their weighted Jaccard similarity.  Bands of
samples put similar texts into common buckets, and pairs from the buckets are verified on the
whole texts.

Equal texts are taken together first, and buckets with the same texts count once.  The texts of a bucket
are compared all with all in one task, each sent there once as the hashes of its shingles.  A bucket too
large for that is dealt into blocks, twice by different draws, which joins nearly all copies of one text
into one group.  The few texts outside its largest group are then compared with all others, so no link
between different groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.text_arrays import LETTERS, Words, mix, pieces, span_hashes
from casepanel.operators.components import connected_components
from casepanel.session import work_dir

SHINGLE = 5
#: Shingles in more than this share of the documents are common: they are counted exactly and weigh less.
COMMON = 0.01
#: A first count by hash, in a table of this size, tells which shingles can't be common.
SLOTS = 1 << 20
#: 13 bands of 4 samples put texts of similarity 0.8 into a common bucket in 99.9 of 100 cases.
BANDS, ROWS = 13, 4
#: Texts, and shingles of all of them together, that are compared in one task.
BLOCK, BLOCK_SHINGLES = 512, 1_000_000
#: How often large buckets are dealt into blocks before the rest is compared in full.
DRAWS = 2


def _all_shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every shingle, repeated ones too; and a digest of each row's words, 0 without any.

    A text of one to four words is one shingle.
    """
    words = Words(text, LETTERS, lower=True)
    hashes = words.hashes()
    shingles, at = words.shingles(SHINGLE, hashes)
    whole = span_hashes(hashes, words.row_starts[:-1], words.row_starts[1:])
    count = np.diff(words.row_starts)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    return (np.concatenate([words.row[at], short]), np.concatenate([shingles, whole[short]]),
            np.where(count > 0, whole, 0))


def _counted(row: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each row's distinct shingles."""
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    first = np.flatnonzero(new)
    return row[first], shingles[first], np.diff(np.append(first, len(row)))


def _shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct shingle of each row: row, hash and count; and a digest of each row's words."""
    row, shingles, whole = _all_shingles(text)
    return *_counted(row, shingles), whole


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SLOTS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles per slot, and in the slot after the last the documents that have any."""
    counts = np.zeros(SLOTS + 1, np.int64)
    for piece in pieces(batches):
        _, shingles, whole = _all_shingles(piece.column("text"))
        counts[:SLOTS] += np.bincount(_slot(shingles), minlength=SLOTS)
        counts[SLOTS] += np.count_nonzero(whole)
    used = np.flatnonzero(counts)
    for part in np.array_split(used, max(1, len(used) // 100_000)):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], names=["slot", "found"])


def _count_documents(full):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            row, shingles, _ = _all_shingles(piece.column("text"))
            likely = full.value[_slot(shingles)]
            _, shingles, _ = _counted(row[likely], shingles[likely])
            shingles, docs = np.unique(shingles, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(docs.astype(np.int64))],
                                             names=["shingle", "docs"])
    return count


@dataclass
class ShingleWeights:
    """The common shingles by hash, in order, and their weights; every other shingle weighs 2."""

    shingles: np.ndarray
    weights: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.full(len(shingles), 2.0)
        at = np.searchsorted(self.shingles, shingles).clip(max=len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.weights[at], 2.0)


def shingle_weights(texts: DataFrame) -> ShingleWeights:
    """Weights from 1, for a shingle that all documents hold, to 2, for all that are not common."""
    slots = (texts.mapInArrow(_count_slots, "slot long, found long").groupBy("slot")
             .agg(F.sum("found").alias("found")).toArrow())
    found = np.zeros(SLOTS + 1, np.int64)
    found[slots["slot"].to_numpy()] = slots["found"].to_numpy()
    documents = int(found[SLOTS])
    # a slot counts at least the documents of each of its shingles
    full = texts.sparkSession.sparkContext.broadcast(found[:SLOTS] > COMMON * documents)
    common = (texts.mapInArrow(_count_documents(full), "shingle long, docs long").groupBy("shingle")
              .agg(F.sum("docs").alias("docs")).where(F.col("docs") > COMMON * documents).toArrow())
    shingles = common["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return ShingleWeights(shingles[order], 1 + np.log(documents / common["docs"].to_numpy()[order]) / -np.log(COMMON))


class WeightedSampler:
    """Improved consistent weighted sampling: per row, the sample that each of ``size`` draws takes.

    The random numbers of a draw and shingle come from a table that the shingle's hash points into.
    """

    def __init__(self, size: int, table: int = 1 << 14):
        rng = np.random.default_rng(6)
        self.size, self.table = size, table
        self.r = rng.gamma(2, 1, (size, table)).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, (size, table))).astype(np.float32)
        self.beta = rng.random((size, table), np.float32)

    def draw(self, row_starts: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        log_w = np.log(weights).astype(np.float32)
        out = np.empty((self.size, len(row_starts)), np.uint64)
        for k in range(self.size):
            salted = shingles * np.uint64(2 * k + 0x9E3779B97F4A7C15)
            at = (salted >> np.uint64(50)).astype(np.int64) % self.table
            r, beta = self.r[k][at], self.beta[k][at]
            t = np.floor(log_w / r + beta)
            level = self.log_c[k][at] - r * (t - beta + 1)
            # the smallest level wins; its shingle and step travel in the low bits
            rank = ((level.clip(-60, 60) + 64) * np.float32(1 << 24)).astype(np.uint64) << np.uint64(32)
            name = (salted ^ (salted >> np.uint64(29))) + t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)
            out[k] = np.minimum.reduceat(rank | (name & np.uint64(0xFFFFFFFF)), row_starts) & np.uint64(0xFFFFFFFF)
        return out


def _signatures(weights):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(BANDS * ROWS)
        for piece in pieces(batches):
            row, shingles, count, content = _shingles(piece.column("text"))
            rows, starts = np.unique(row, return_index=True)
            bands = np.zeros((len(piece), BANDS), np.uint64)
            if len(rows):
                weight = weights.value.of(shingles) * count
                samples = sampler.draw(starts, shingles, weight)
                for b in range(BANDS):
                    code = np.full(len(rows), b, np.uint64)
                    for sample in samples[b * ROWS:(b + 1) * ROWS]:
                        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + sample)
                    bands[rows, b] = code
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_id"), pa.array(content.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                                          pa.array(bands.ravel().view(np.int64)))],
                names=["doc_id", "text_id", "content", "bands"])
    return sign


def _text_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's shingles in order, repeated ones as often as they occur."""
    for piece in pieces(batches):
        row, shingles, _ = _all_shingles(piece.column("text"))
        ends = np.cumsum(np.bincount(row, minlength=len(piece)))
        lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32),
                                         pa.array(shingles[np.lexsort((shingles, row))].view(np.int64)))
        yield pa.RecordBatch.from_arrays([piece.column("node"), lists], names=["node", "shingles"])


def similarities(texts: list[np.ndarray], weights: ShingleWeights) -> np.ndarray:
    """The weighted Jaccard similarity of any two texts, given as the sorted hashes of their shingles."""
    n = len(texts)
    row, codes = np.repeat(np.arange(n), [len(t) for t in texts]), np.concatenate(texts)
    weight = weights.of(codes)
    new = np.ones(len(codes), bool)
    new[1:] = (row[1:] != row[:-1]) | (codes[1:] != codes[:-1])
    first = np.flatnonzero(new)
    again = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
    codes = codes ^ mix(again.astype(np.uint64))  # the second occurrence in one text meets the second in another

    order = np.argsort(codes, kind="stable")
    codes, weight_at, row_at = codes[order], weight[order], row[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    holders = np.diff(np.append(starts, len(codes)))
    many = np.repeat(holders > 8, holders)
    # shingles in a few texts are counted pair by pair, the others as a product of tables
    common, few = np.zeros(n * n), np.flatnonzero(~many)
    for apart in range(1, 8):
        same = np.flatnonzero(codes[few[apart:]] == codes[few[:-apart]])
        x, y = few[same], few[same + apart]
        common += np.bincount(row_at[x] * n + row_at[y], weight_at[x], minlength=n * n)
    common = common.reshape(n, n)
    held, wide = np.flatnonzero(many), 4096
    column = np.repeat(np.arange(np.count_nonzero(holders > 8)), holders[holders > 8])
    for low in range(0, int(column.max(initial=-1)) + 1, wide):
        some = slice(*np.searchsorted(column, [low, low + wide]))
        table = np.zeros((n, wide))
        table[row_at[held[some]], column[some] - low] = np.sqrt(weight_at[held[some]])
        common += np.triu(table @ table.T, 1)
    common += common.T
    total = np.bincount(row, weight, minlength=n)
    return common / np.maximum(total[:, None] + total - common, 1e-9)


def _joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links the first row that it is connected with."""
    group, before = np.arange(len(linked)), None
    linked = linked | np.eye(len(linked), dtype=bool)
    while before is None or (group != before).any():
        before = group
        group = np.where(linked, group, len(linked)).min(axis=1)
        group = group[group]
    return group


def _compare(weights, threshold: float):
    """Rows come sorted by unit: texts to compare all with all, or those of one side with those of the other."""
    def links(unit: list[tuple]) -> pa.RecordBatch:
        node = np.array([x[0] for x in unit])
        side = np.array([x[1] for x in unit])
        linked = similarities([x[2] for x in unit], weights.value) >= threshold
        if side.any():
            linked &= side[:, None] != side
        group = _joined(linked)
        own = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[group[own]])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            lists = batch.column("shingles")
            bounds, codes = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            for i, unit in enumerate(zip(*(batch.column(c).to_pylist() for c in ("bucket", "x", "y")), strict=True)):
                if unit != now:
                    if len(held) > 1:
                        yield links(held)
                    now, held = unit, []
                held.append((batch.column("node")[i].as_py(), batch.column("side")[i].as_py(),
                             codes[bounds[i]:bounds[i + 1]].copy()))
        if len(held) > 1:
            yield links(held)
    return compare


def _blocks(texts: str, shingles: str):
    """How many blocks so many texts with so many shingles need."""
    return F.greatest(F.ceil(F.col(texts) / BLOCK), F.ceil(F.col(shingles) / BLOCK_SHINGLES), F.lit(1)).cast("int")


def _bucket_links(members: DataFrame, texts: DataFrame, compare) -> DataFrame:
    """Links that connect all members of common buckets which are connected.

    ``members`` holds (bucket, node, size) and ``texts`` (node, shingles); ``compare`` turns the texts of
    units (bucket, x, y) into links.
    """
    def compared(units: DataFrame) -> DataFrame:
        rows = units.join(texts, "node").repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
        return rows.select("bucket", "x", "y", "side", "node", "shingles").mapInArrow(compare, "a long, b long").checkpoint(eager=True)

    of_bucket = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("sizes"))
    members = members.join(of_bucket.select("bucket", _blocks("n", "sizes").alias("blocks")), "bucket").checkpoint(eager=True)
    block = lambda draw, blocks: F.pmod(F.xxhash64("node", F.lit(draw)), F.col(blocks)).cast("int")
    side = lambda number: F.lit(number).alias("side")
    links = compared(members.select("bucket", "node", block(0, "blocks").alias("x"), F.lit(0).alias("y"), side(0)))
    for draw in range(1, DRAWS + 1):
        members = members.where("blocks > 1")
        grouped = (members.select("bucket", "node", "size", "blocks").join(connected_components(links), "node", "left")
                   .select("bucket", "node", "size", "blocks", F.coalesce("component", "node").alias("group")))
        still = grouped.groupBy("bucket").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("bucket")
        members = grouped.join(still, "bucket", "left_semi").checkpoint(eager=True)
        if members.isEmpty():
            return links
        if draw < DRAWS:
            links = links.unionByName(compared(
                members.select("bucket", "node", block(draw, "blocks").alias("x"), F.lit(0).alias("y"), side(0))))

    groups = members.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("sizes"))
    largest = groups.groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("all_n"),
                                           F.sum("sizes").alias("all_sizes"))
    outside = (groups.join(largest, "bucket").where("group <> largest.group").groupBy("bucket", "largest.group")
               .agg(F.sum("n").alias("n"), F.sum("sizes").alias("sizes"), F.first("all_n").alias("all_n"),
                    F.first("all_sizes").alias("all_sizes"))
               .select("bucket", F.col("group").alias("main"), _blocks("n", "sizes").alias("few"),
                       _blocks("all_n", "all_sizes").alias("all")))
    members = members.select("bucket", "node", "group").join(outside, "bucket")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    stray = (members.where("group <> main").select("bucket", "node", block(0, "few").alias("x"), every("all").alias("y"), side(0)))
    other = members.select("bucket", "node", every("few").alias("x"), block(0, "all").alias("y"), side(1))
    return links.unionByName(compared(stray.unionByName(other)))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, text_id, copies_id, group_id), one row per document.

    ``copies_id`` is the smallest ``doc_id`` with the same words, ``group_id`` the smallest that is
    reached over links of similarity ``threshold`` or more.  Case and punctuation don't count.
    Needs ``doc_id`` and ``text``; other columns are ignored.  A document without words (a NULL or
    empty text, or only punctuation) or without a ``doc_id`` is in no group: both ids are its own.
    ``text_id`` is a digest that tells rows with a common ``doc_id`` apart.
    """
    spark = docs.sparkSession
    work_dir(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.lower("text").alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(texts))
    signed = texts.mapInArrow(
        _signatures(weights), "doc_id long, text_id long, content long, bands array<long>").checkpoint(eager=True)
    grouped = signed.where("content <> 0 AND doc_id IS NOT NULL")
    contents = grouped.groupBy("content").agg(F.min(F.struct("doc_id", "text_id", "bands")).alias("first"))

    buckets = contents.select(F.explode("first.bands").alias("bucket"), F.col("content").alias("node"))
    shared = (buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
              .where("n > 1").groupBy("n", "nodes").agg(F.min("bucket").alias("bucket")).select("bucket"))
    members = buckets.join(shared, "bucket", "left_semi").checkpoint(eager=True)
    wanted = contents.join(members.select(F.col("node").alias("content")).distinct(), "content", "left_semi")
    compared = (texts.join(wanted.select("first.doc_id", "first.text_id", F.col("content").alias("node")), ["doc_id", "text_id"])
                .dropDuplicates(["doc_id", "text_id"]).select("node", "text")
                .mapInArrow(_text_shingles, "node long, shingles array<long>").checkpoint(eager=True))
    sized = members.join(compared.select("node", F.size("shingles").alias("size")), "node")

    links = _bucket_links(sized, compared, _compare(weights, threshold))
    ids = contents.select("content", F.col("first.doc_id").alias("copies_id"))
    linked = ids.join(connected_components(links).withColumnRenamed("node", "content"), "content", "left")
    first = linked.groupBy("component").agg(F.min("copies_id").alias("first_id"))
    ids = (linked.join(first, "component", "left")
           .select("content", "copies_id", F.coalesce("first_id", "copies_id").alias("group_id")))
    own = F.col("doc_id")
    return (signed.join(ids, "content", "left")
            .select("doc_id", "text_id",
                    F.when(own.isNotNull(), F.coalesce("copies_id", own)).alias("copies_id"),
                    F.when(own.isNotNull(), F.coalesce("group_id", own)).alias("group_id")))


def first_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that no earlier one resembles; of repeated rows one stays."""
    groups = near_duplicates(docs, threshold).where("doc_id IS NULL OR doc_id = group_id")
    return (docs.withColumn("_text_id", F.xxhash64("text"))
            .join(groups.select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_group_text")).distinct(),
                  F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_id") == F.col("_group_text")), "left_semi")
            .dropDuplicates(["doc_id", "_text_id"]).select(docs.columns))
