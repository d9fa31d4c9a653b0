"""Near-duplicate vectors by cross-polytope hashing.

A hash rotates a unit vector (random signs and a fast Hadamard transform, three times) and takes the
axis it then points along most.  ``HASHES`` of them form the bucket of a table.  A vector also probes
the buckets it nearly fell into.  Vectors that meet in a bucket are compared by their exact cosine.

Equal vectors are taken together first.  Buckets are compared in blocks, so a large one is spread over
many tasks and no task holds more than two blocks.  Every link is counted in the first bucket where its
two vectors meet; tasks return counts and a few links that keep groups connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.operators.components import connected_components
from casepanel.session import work_dir

#: Two hashes make (2 * dimensions) ** 2 buckets per label; take more for billions of vectors.
TABLES, HASHES, PROBES = 5, 2, 3
#: Vectors in a block.
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row (a power of two wide)."""
    step = 1
    while step < x.shape[1]:
        y = x.reshape(len(x), -1, 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], 2).reshape(len(x), -1)
        step *= 2
    return x


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """Per vector and table: its own bucket, then the ``PROBES`` next likely ones."""
    n, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :width] = vectors
    rng = np.random.default_rng(3)
    out = np.empty((n, TABLES, PROBES + 1), np.int32)
    for table in range(TABLES):
        codes, losses = np.zeros((n, 1), np.int64), np.zeros((n, 1))
        for _ in range(HASHES):
            x = padded
            for _ in range(3):
                x = hadamard(x * rng.choice([-1.0, 1.0], size)) / np.sqrt(size)
            near = np.argsort(-np.abs(x), axis=1)[:, :PROBES + 1]
            value = np.take_along_axis(x, near, 1)
            axis, loss = near * 2 + (value < 0), np.abs(value[:, :1]) - np.abs(value)
            codes = (codes[:, :, None] * 2 * size + axis[:, None, :]).reshape(n, -1)
            losses = (losses[:, :, None] + loss[:, None, :]).reshape(n, -1)
            best = np.argsort(losses, axis=1, kind="stable")[:, :PROBES + 1]
            codes, losses = np.take_along_axis(codes, best, 1), np.take_along_axis(losses, best, 1)
        if codes.shape[1] <= PROBES:
            codes = np.pad(codes, ((0, 0), (0, PROBES + 1 - codes.shape[1])), mode="edge")
        out[:, table] = codes
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            codes = bucket_codes(_matrix(part.column("vector"))).reshape(len(part), -1)
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("node"), lists], names=["node", "codes"])


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For the codes of two vectors each: table and bucket where they meet first, as one number."""
    same = a[:, :, :, None] == b[:, :, None, :]
    same[:, :, 1:, 1:] = False  # two probes do not meet
    where = np.where(same, a[:, :, :, None], np.iinfo(np.int32).max).min((2, 3))
    table = (where < np.iinfo(np.int32).max).argmax(1)
    return table.astype(np.int64) << 32 | where[np.arange(len(a)), table]


def _compare(threshold: float):
    """Rows come sorted by bucket and pair of blocks."""
    def links(rows: pa.Table):
        vectors, copies = _matrix(rows["vector"].combine_chunks()), rows["copies"].to_numpy()
        codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(rows), TABLES, PROBES + 1)
        own, first, second = rows["own"].to_numpy(), rows["first"][0].as_py(), rows["second"][0].as_py()
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
        a, b = left[a], right[b]
        if first == second:
            a, b = a[a < b], b[a < b]
        table, code = rows["table"][0].as_py(), rows["code"][0].as_py()
        parts = []
        for some in np.array_split(np.arange(len(a)), len(a) // 50_000 + 1):
            parts.append(some[_first_meeting(codes[a[some]], codes[b[some]]) == (table << 32 | code)])
        here = np.concatenate(parts)
        a, b = a[here], b[here]
        if not len(a):
            return None
        count = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        group = np.arange(len(rows))
        while True:
            low = np.minimum(group[a], group[b])
            new = group.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            if (new == group).all():
                break
            group = new
        used, node = np.flatnonzero(count), rows["node"].to_numpy()
        return node[used], node[group[used]], count[used].astype(np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table):
            key = [table[c].to_numpy() for c in ("bucket", "first", "second")]
            cuts = np.flatnonzero(np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in key]))).tolist()
            return cuts, [x for a, b in zip(cuts, cuts[1:]) if b - a > 1 and (x := links(table.slice(a, b - a)))]

        rest = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            cuts, out = found(table)
            rest = table.slice(cuts[-1])  # its other rows may still come
            if out:
                yield packed(out)
        if rest is not None and len(rest) > 1 and (last := links(rest)):
            yield packed([last])

    def packed(out):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["node", "other", "n_links"])
    return compare


def linked_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id), one row per vector.

    Vectors with equal, non-NULL ``label`` and a cosine of ``threshold`` or more are linked.
    ``n_links`` counts the other vectors linked directly, and ``component_id`` is the smallest ``vec_id``
    reached over links.  Needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors without an id, of different lengths, empty, zero, or with NULL or non-finite components
    link with nothing.  A repeated row is the same vector, not another one.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0))
    node = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", node.alias("node"))
    known = rows.where("node IS NOT NULL").select("vec_id", "node", "label", F.col("embedding").alias("vector"))
    nodes = (known.dropDuplicates(["vec_id", "node"]).groupBy("node")
             .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                  F.first("label").alias("label"), F.first("vector").alias("vector"))
             .withColumn("size", F.size("vector")).checkpoint(eager=True))
    hashed = nodes.select("node", "vector", "size").mapInArrow(_hash, "node long, codes array<int>").checkpoint(eager=True)

    width = PROBES + 1
    members = (nodes.select("node", "label", "size").join(hashed, "node")
               .select("node", "label", "size", F.posexplode("codes").alias("place", "code"))
               .select("node", F.floor(F.col("place") / width).cast("long").alias("table"), "code",
                       F.xxhash64("label", "size", F.floor(F.col("place") / width), "code").alias("bucket"),
                       (F.col("place") % width == 0).alias("home")))
    # the same bucket may come up twice among a vector's probes
    members = members.groupBy("bucket", "node", "table", "code").agg(F.max("home").alias("home"))
    sizes = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("any_home"))
             .where("n > 1 AND any_home").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    dealt = (members.join(sizes, "bucket")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "table", "code", "node", "own", F.least("own", "other").alias("first"),
                     F.greatest("own", "other").alias("second")))
    found = (dealt.join(nodes.select("node", "copies", "vector"), "node").join(hashed, "node")
             .repartition("bucket", "first", "second").sortWithinPartitions("bucket", "first", "second")
             .mapInArrow(_compare(threshold), "node long, other long, n_links long").checkpoint(eager=True))

    counts = found.groupBy("node").agg(F.sum("n_links").alias("n"))
    groups = connected_components(found, "node", "other")
    ids = nodes.select("node", "first_id", "copies").join(groups, "node", "left").join(counts, "node", "left")
    first = ids.groupBy("component").agg(F.min("first_id").alias("group_id"))
    ids = (ids.join(first, "component", "left")
           .select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                   F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("group_id")).alias("component_id")))
    return (rows.select("vec_id", "node").join(ids, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
