"""Passages that repeat themselves: runs of words with a period, found while a text's words arrive.

For each power of two a text is covered by blocks of so many words.  Once complete, a block is a *catcher*:
it waits for words like its own one to two block lengths later.  Each new word ends one sequence of every
block length, which is compared with the single catcher at the right distance.  A match means that the words
repeat after that distance; where the next block matches as well, the squares merge into a run, which
grows to both sides for as long as words equal those one period away.

The comparisons of all words of a block length are made together, as one comparison of arrays.  A text of n
words needs n comparisons for each of its log n block lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from casepanel.llm.text_arrays import Words, joined_words, mix, pieces

#: A run repeats its period at least so often ...
REPEATS = 4
#: ... and has at least so many words.
SHORTEST = 6


def _chains(hits: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each series of two or more hits with one period, a block apart."""
    hits = hits[np.lexsort((hits, hits % block))]
    new = np.append(True, hits[1:] - hits[:-1] != block) if len(hits) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hits)) - 1
    several = last > first
    return hits[first[several]], hits[last[several]]


def _grown(codes: np.ndarray, first: int, last: int, period: int, lower: int, upper: int, block: int) -> tuple[int, int]:
    """The stretch with ``period`` around the blocks from ``first`` to ``last``, within ``lower`` and ``upper``."""
    left, right = max(lower + period, first - block), min(upper, last + 2 * block)
    before = np.flatnonzero(codes[left:first] != codes[left - period:first - period])
    after = np.flatnonzero(codes[last + block:right] != codes[last + block - period:right - period])
    start = left + int(before[-1]) + 1 if len(before) else left
    return start - period, last + block + int(after[0]) if len(after) else right


def find_runs(codes: np.ndarray, row: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs in ``codes``, by start and period.

    ``row`` tells which text a word belongs to and ``row_starts`` where the texts start (and the last
    ends); no run spans two texts.
    """
    found = []
    reach = np.zeros(len(codes), np.int64)  # how far the runs go that hold a word
    blocks, block = codes, 1
    longest = int(np.diff(row_starts).max(initial=0))
    while REPEATS * block <= longest:
        whole = len(blocks) // block
        table = blocks[:whole * block].reshape(whole, block)
        hits = np.flatnonzero(table[1:] == table[:-1, :1]) + block
        rest = blocks[whole * block:]
        if whole and len(rest):
            hits = np.append(hits, np.flatnonzero(rest == table[-1, 0]) + whole * block)
        catcher = (hits // block - 1) * block
        # what lies within a run of a shorter period repeats that run only
        hits = hits[(row[catcher] == row[hits + block - 1]) & (reach[catcher] < hits + block)]
        for first, last in zip(*(x.tolist() for x in _chains(hits, block)), strict=True):
            period = block + first % block
            if last - first + 3 * block + period < max(SHORTEST, REPEATS * period):
                continue
            text = row[first]
            start, end = _grown(codes, first, last, period, int(row_starts[text]), int(row_starts[text + 1]), block)
            if end - start >= max(SHORTEST, REPEATS * period):
                found.append((start, end - start, period))
                reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)
        blocks = mix(blocks[:-block] * np.uint64(0x9E3779B97F4A7C15) + blocks[block:])
        block *= 2
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = Words(piece.column("text"))
        start, length, period = find_runs(words.hashes(), words.row, words.row_starts).T
        repeated = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, start + length, -1)
        row = words.row[start]
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.row_starts[row], length, period)],
                                          names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [piece.column("row"), pa.array(np.diff(words.row_starts)),
             pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(piece) + 1)).astype(np.int32), runs),
             joined_words(words, np.cumsum(repeated)[:-1] == 0)],
            names=["row", "n_words", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(row, n_words, runs, collapsed_text), one row per document; ``row`` holds all columns of ``docs``.

    ``runs`` lists start (a word's number from 0), length and smallest period of every stretch of six
    words or more that repeats its period four times or more and can't be made longer.
    ``collapsed_text`` holds the words, joined by one space, without those in a run after its first
    period.  Words are runs of characters other than ASCII white space and must be equal to the byte.  A
    NULL or empty text has no words, no runs and an empty ``collapsed_text``.  Rows are judged one by one,
    repeated ones too.  Needs ``text``.
    """
    run = StructType([StructField(x, LongType()) for x in ("start", "length", "period")])
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = (StructType([rows.schema["row"], StructField("n_words", LongType())])
              .add("runs", ArrayType(run)).add("collapsed_text", StringType()))
    return rows.mapInArrow(_without_repeats, schema)


def most_repeated(runs: str = "runs"):
    """The run with the most repeats, counted exactly; of equal ones the first, then the shortest period."""
    def better(x, y):
        ours, theirs = x["length"] * y["period"], y["length"] * x["period"]
        earlier = (x["start"] < y["start"]) | ((x["start"] == y["start"]) & (x["period"] < y["period"]))
        return (ours > theirs) | ((ours == theirs) & earlier)

    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(better(x, best), x).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return (collapse_runs(docs).withColumn("best", most_repeated())
            .select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
                    best["length"].alias("length"), best["period"].alias("period"),
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256)
                    .alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
