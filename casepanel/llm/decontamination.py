"""Finds documents that hold items of a benchmark, by MinHash containment search.

A test item is short and may stand anywhere in a long document, so the similarity of the two as a
whole says little.  Items are therefore parted by size, and for each size class documents are read in
overlapping windows not much longer than the items, such that every passage of that size lies
inside one of them.  An item that shares the smallest value of any of ``DRAWS`` hash functions with a
window becomes a candidate, and is verified: the share of its five-word sequences (shingles) that the
document holds.

The items' signatures are broadcast in blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.text_arrays import LETTERS, Words, pieces

SHINGLE = 5
#: Hash functions per signature. A passage with 0.8 of an item's shingles is missed once in 1000 times at most.
DRAWS = 24
#: Characters of benchmark text in one broadcast block, roughly.
BLOCK_CHARS = 16 << 20
_FACTORS = np.random.default_rng(9).integers(1, 1 << 63, DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Signatures of benchmark items by size class, and their shingles for verification."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        words = Words(pa.array(texts, pa.large_string()).fill_null(""), LETTERS, lower=True)
        shingles, at = words.shingles(SHINGLE)
        row = words.row[at]
        self.ids = ids
        self.shingles = [np.unique(shingles[row == i]) for i in range(len(ids))]
        # an item of fewer words than a shingle is one of its own length, looked up as it is
        self.short = {}
        count = np.diff(words.row_starts)
        for size in np.unique(count[(count > 0) & (count < SHINGLE)]).tolist():
            codes, at = words.shingles(size)
            own = np.flatnonzero(count[words.row[at]] == size)
            own = own[np.argsort(codes[own])]
            self.short[size] = codes[own], words.row[at[own]]
        levels: dict[int, list[int]] = {}
        for i, own in enumerate(self.shingles):
            if len(own):  # level: items of up to 2 ** level places
                levels.setdefault(int(np.count_nonzero(row == i) - 1).bit_length(), []).append(i)
        self.levels = {}
        for level, items in sorted(levels.items()):
            tables = []
            for factor in _FACTORS:
                least = np.array([(self.shingles[i] * factor).min() for i in items])
                order = np.argsort(least)
                seen = np.zeros(1 << 16, bool)
                seen[(least >> np.uint64(48)).astype(np.int64)] = True
                tables.append((seen, least[order], np.array(items)[order]))
            self.levels[level] = tables

    def candidates(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first, end, item): places of ``shingles`` that may hold an item."""
        if not self.levels or not len(shingles):
            return
        top = max(self.levels)
        padded = np.full(-(-len(shingles) >> top << top) + (2 << top), ~np.uint64(0))
        for draw, factor in enumerate(_FACTORS):
            least = padded.copy()
            least[:len(shingles)] = shingles * factor
            for level in range(top + 1):
                # least holds a value per block of 2 ** max(0, level - 1) places; a window has three blocks
                if level > 1:
                    least = np.minimum(least[0::2], least[1::2])
                if level in self.levels:
                    seen, known, items = self.levels[level][draw]
                    window = least if level == 0 else np.minimum(np.minimum(least[:-2], least[1:-1]), least[2:])
                    hits = np.flatnonzero(seen[(window >> np.uint64(48)).astype(np.int64)])
                    first, last = np.searchsorted(known, window[hits]), np.searchsorted(known, window[hits], "right")
                    block = 1 << max(0, level - 1)
                    for hit, a, b in zip(hits[last > first], first[last > first], last[last > first], strict=True):
                        for item in items[a:b]:
                            yield int(hit) * block, min(len(shingles), (int(hit) + 3) * block), int(item)


    def short_items(self, words: Words, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) of the short items that the texts hold."""
        found = set()
        for size, (known, items) in self.short.items():
            codes, at = words.shingles(size, hashes)
            first, last = np.searchsorted(known, codes), np.searchsorted(known, codes, "right")
            hits = np.flatnonzero(last > first)
            found |= {(row, int(item)) for row, a, b in np.unique(
                np.stack([words.row[at[hits]], first[hits], last[hits]], axis=1), axis=0).tolist() for item in items[a:b]}
        return found


def _search(index, threshold: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for piece in pieces(batches):
            words = Words(piece.column("text"), LETTERS, lower=True)
            hashes = words.hashes()
            shingles, at = words.shingles(SHINGLE, hashes)
            row = words.row[at]
            row_starts = np.searchsorted(row, np.arange(len(piece) + 1))
            pairs = {(int(r), item) for first, end, item in items.candidates(shingles)
                     for r in range(row[first], row[end - 1] + 1)}
            out = [(r, items.ids[item], 1.0) for r, item in sorted(items.short_items(words, hashes))]
            for r, item in sorted(pairs):
                own = items.shingles[item]
                share = np.isin(own, shingles[row_starts[r]:row_starts[r + 1]]).mean()
                if share >= threshold:
                    out.append((r, items.ids[item], float(share)))
            rows = pa.array([r for r, _, _ in out], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(rows), piece.column("text_id").take(rows),
                 pa.array([i for _, i, _ in out], pa.int64()), pa.array([s for _, _, s in out], pa.float64())],
                names=["doc_id", "text_id", "item_id", "containment"])
    return search


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, text_id, item_id, containment): a row for each document and item found in it.

    ``containment`` is the share of the item's distinct shingles that the document holds, at least
    ``threshold``.  An item of one to four words is found where a document holds all of them in a row.
    Case and punctuation don't count.  ``docs`` needs ``doc_id`` and ``text``,
    ``items`` needs ``item_id`` and ``text``; other columns are ignored.  Texts without
    words, empty or NULL, match nothing.  Rows without an id are judged like
    others.  ``text_id`` is a digest that tells rows with a common ``doc_id`` apart.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.lower("text").alias("text"))
    items = items.select("item_id", F.lower("text").alias("text")).where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(part["item_id"].to_pylist(), part["text"].to_pylist()))
        found.append(texts.mapInArrow(_search(index, threshold),
                                      "doc_id long, text_id long, item_id long, containment double"))
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, items, threshold).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_id"))
    return docs.join(leaks, same, "left_anti")
