"""A text quality classifier with learned subword embeddings.

A document is the average of learned vectors of its words, its pairs of neighbouring words and its
character sequences, each found by hash in one table; a softmax layer turns the average into a
probability.  Training runs stochastic gradient descent in numpy over a bounded sample of labelled
documents.  Averaging and the last layer are linear, so for scoring each entry of the table
shrinks to one number, and the whole corpus is scored in the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.text_arrays import NOT_SPACE, Words, mix, pieces

#: Bytes per character sequence.
GRAMS = (3, 4)
#: Labelled documents to learn from, and their characters in all, at most.
SAMPLE_ROWS, SAMPLE_CHARS = 2_500, 12_000_000


def features(text: pa.Array, slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots (a power of two of them) of the texts' features, kind by kind, and where each text's start.

    Two equal words in a row share one slot whatever the word is, so that repetition can be learned.
    Character sequences may start or end with the white space around a word.
    """
    slot = lambda hashes: (mix(hashes) & np.uint64(slots - 1)).astype(np.int32)
    words = Words(text)
    hashes = words.hashes()
    yield slot(hashes), words.row_starts
    same = np.flatnonzero(words.row[1:] == words.row[:-1])
    a, b = hashes[same], hashes[same + 1]
    yield (slot(np.where(a == b, np.uint64(1), a * np.uint64(0x9E3779B97F4A7C15) + b)),
           np.searchsorted(words.row[same], np.arange(len(text) + 1)))
    blank = ~NOT_SPACE[words.data]
    data = np.where(blank, np.uint8(32), words.data).astype(np.uint32)
    new_text = np.zeros(len(data) + 1, bool)
    new_text[words.offsets] = True
    for n in GRAMS:
        size = max(0, len(data) - n + 1)
        code, broken = np.full(size, n, np.uint32), np.zeros(size, bool)
        for j in range(n):
            code *= np.uint32(0x01000193)
            code ^= data[j:j + size]
            if j:
                broken |= new_text[j:j + size]
            if 0 < j < n - 1:
                broken |= blank[j:j + size]
        code *= np.uint32(0x2C1B3C6D)
        code ^= code >> np.uint32(15)
        at = np.flatnonzero(~broken)
        yield (code[at] & np.uint32(slots - 1)).view(np.int32), np.searchsorted(at, words.offsets)


@dataclass
class QualityModel:
    """What each slot adds to the log odds of label 1 on average, and the log odds without any."""

    odds: np.ndarray
    bias: float

    def score(self, text: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        total, count = np.zeros(len(text)), np.zeros(len(text))
        for slots, starts in features(text, len(self.odds)):
            sums = np.append(0, np.cumsum(self.odds[slots], dtype=np.float64))
            total += sums[starts[1:]] - sums[starts[:-1]]
            count += np.diff(starts)
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(count, 1)).clip(-50, 50)))


def train(texts: list[str | None], labels: list[int], slots: int = 1 << 18, dim: int = 8,
          epochs: int = 8, rate: float = 40.0, seed: int = 8) -> QualityModel:
    """Learn from the texts with labels 0 and 1.  Without any, every text scores one half."""
    rng = np.random.default_rng(seed)
    table = np.zeros((slots, dim), np.float32)  # a feature that no sample text has counts for nothing
    layer, bias = rng.normal(0, 1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        found = np.concatenate([s for s, _ in features(pa.array([text or ""], pa.large_string()), slots)])
        own, count = np.unique(found, return_counts=True)
        bags.append((own, (count / max(1, len(found))).astype(np.float32)))
    steps = epochs * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = rng.permutation(len(texts))
        own, share = bags[order[step % len(texts)]]
        hidden = share @ table[own]
        odds = hidden @ layer + bias
        odds = np.exp(odds - odds.max())
        slope = odds / odds.sum()
        slope[labels[order[step % len(texts)]]] -= 1
        now = 1 - step / steps
        back = layer @ slope
        layer -= 0.1 * now * np.outer(hidden, slope)
        bias -= 0.05 * now * slope
        table[own] -= rate * now * share[:, None] * back
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality") -> tuple[list[str], list[int]]:
    """Texts and labels to learn from, chosen by a hash of the id within the sample's bounds.

    Rows without an id or label, and ids with different labels, are left out.  If the chosen texts
    are too long together, the longest are left out until the others fit.
    """
    marks = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
             .agg(F.min(label).alias("low"), F.max(label).alias("label")).where("low = label")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).select("doc_id", "label"))
    chosen = (docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("place"),
                          F.coalesce(F.length("text"), F.lit(0)).alias("chars")).join(marks, "doc_id"))
    sizes = chosen.select("place", "chars").orderBy("place").limit(SAMPLE_ROWS).collect()
    chars, longest = 0, None
    for row in sorted(sizes, key=lambda r: (r.chars, r.place)):
        chars += row.chars
        if chars > SAMPLE_CHARS:
            break
        longest = row
    if longest is None:
        return [], []
    fits = (F.col("chars") < longest.chars) | (F.col("chars") == longest.chars) & (F.col("place") <= longest.place)
    rows = chosen.where(fits & (F.col("place") <= sizes[-1].place)).toArrow().sort_by("place")
    return rows["text"].to_pylist(), rows["label"].to_pylist()


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels.quality`` learned from a bounded sample of ``docs``."""
    texts, marks = labelled_sample(docs, labels)
    return train(texts, marks)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` (it replaces one of that name): the probability of label 1.

    Only ``text`` counts.  A text without characters, or NULL, gets the model's base probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], names=["text"])
        parts = [shared.value.score(piece.column("text")) for piece in pieces(iter([batch]))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("quality_score", score("text"))
