"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

The probability of a word after another is the discounted share of that pair among all pairs with the
same first word; what the discounts take away is given out by how many different words each word
follows, and a last part evenly, also to unknown words.

Spark counts the pairs: tasks sum up their own texts, and each shard of first words is merged in one
task.  Counts are stored as sorted arrays of hashes in the shared folder.  Workers map these files
into memory, so that the model needs no room in any process and is never sent around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.shared_files import map_array, save_array
from casepanel.llm.text_arrays import Words, mix, pieces

#: What stands before the first word of a text, and after its last one (counted as a word).
BEGIN, END = np.uint64(1), np.uint64(2)
#: Characters of training text per shard, roughly.
SHARD_CHARS = 10_000_000
#: Pairs that a task gathers before it hands them on.
GATHERED = 1_200_000


def text_pairs(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token of each text, the last one being its end: the hash before it, its own, and its row."""
    words = Words(text, lower=True)
    at = words.row_starts[1:]
    second = np.insert(words.hashes(), at, END)
    row = np.insert(words.row, at, np.arange(len(text)))
    first = np.concatenate([[BEGIN], second[:-1]]).astype(np.uint64) if len(second) else second
    first[first == END] = BEGIN
    return first, second, row


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _summed(keys: tuple[np.ndarray, ...], counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in ascending order, and the sum of the counts of each."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    return *(k[first] for k in keys), np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _packed(shards: int, shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A row per shard that has entries, each column as bytes."""
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    used = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32))]
        + [pa.array([c[order[cuts[s]:cuts[s + 1]]].tobytes() for s in used], pa.binary()) for c in columns],
        names=["shard", *"abc"[:len(columns)]])


def _count_pairs(shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts):
            a, b, n = _summed((np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])),
                              np.concatenate([p[2] for p in parts]))
            return _packed(shards, (a % np.uint64(shards)).astype(np.int32), a, b, n.astype(np.uint32))

        parts, size = [], 0
        for piece in pieces(batches):
            first, second, _ = text_pairs(piece.column("text"))
            parts.append(_summed((first, second), np.ones(len(first), np.int64)))
            size += len(parts[-1][0])
            if size > GATHERED:
                yield packed(parts)
                parts, size = [], 0
        if size:
            yield packed(parts)
    return count


def _by_shard(batches: Iterator[pa.RecordBatch], kinds: list[str]):
    """(shard, columns) of packed rows that come sorted by shard."""
    now, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] != now and rows:
                yield now, [np.concatenate(c) for c in zip(*rows)]
                rows = []
            now = row["shard"]
            rows.append([np.frombuffer(row[name], kind) for name, kind in zip("abc", kinds)])
    if rows:
        yield now, [np.concatenate(c) for c in zip(*rows)]


def _store_pairs(root: str, shards: int):
    """Store the pairs of each shard and what their first words need; hand on how often words follow."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (a, b, n) in _by_shard(batches, ["u8", "u8", "u4"]):
            first, second, count = _summed((a, b), n.astype(np.int64))
            code = pair_hash(first, second)
            order = np.argsort(code)
            save_array(f"{root}/pairs-{shard}", code[order])
            save_array(f"{root}/pair-counts-{shard}", count[order].astype(np.uint32))
            starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
            table = np.stack([np.add.reduceat(x, starts) for x in (count, count == 1, count == 2, count > 2)]).astype(np.int64)
            save_array(f"{root}/firsts-{shard}", np.concatenate([first[starts].view(np.int64), table.ravel()]))
            sizes = np.array([np.count_nonzero(count == k) for k in (1, 2, 3, 4)] + [count.sum(), len(starts)])
            followed, times = _summed((second,), np.ones(len(second), np.int64))
            rows = _packed(shards, (followed % np.uint64(shards)).astype(np.int32), followed, times.astype(np.uint32))
            yield rows.append_column("sizes", pa.array([sizes.tolist() if i == 0 else None for i in range(len(rows))],
                                                       pa.list_(pa.int64())))
    return store


def _store_words(root: str, shards: int):
    """Store for each word how often it occurs, how many words it follows, and its row as a first word."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (word, times) in _by_shard(batches, ["u8", "u4"]):
            word, times = _summed((word,), times.astype(np.int64))
            save_array(f"{root}/words-{shard}", word)
            save_array(f"{root}/follows-{shard}", times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(np.count_nonzero(times == k)) for k in (1, 2, 3, 4)] + [int(times.sum()), len(word)])
                 .cast(pa.int64())], names=["size"]).append_column("kind", pa.array(range(6), pa.int32()))
    return store


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take from counts of one, two, and three or more, given how many counts are 1, 2, 3 and 4."""
    if not n1 or not n2:
        return np.array([0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]).clip(0.05, [1, 2, 3])


def _taken(counts: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    return np.append(0, amounts)[np.minimum(counts, 3)]


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays of a model lie, and its totals."""

    root: str
    shards: int
    tokens: int  #: in the training texts
    words: int  #: distinct ones
    texts: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    follows: int  #: distinct pairs
    rest: float  #: the share of the last, even part

    def lookup(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 P(second | first) for each pair, and how often ``second`` occurs in the training texts."""
        count, follows, seen = (np.zeros(len(first), np.int64) for _ in range(3))
        firsts = np.zeros((4, len(first)), np.int64)
        files = _mapped(self)
        for of, word in ((second, True), (first, False)):
            shard = (of % np.uint64(self.shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
            for s in np.flatnonzero(np.diff(cuts)):
                at, own = order[cuts[s]:cuts[s + 1]], files[s]
                if word:
                    place, found = _find(own["words"], of[at])
                    follows[at[found]] = own["follows"][place[found]]
                place, found = _find(own["first"], of[at])
                if word:
                    seen[at[found]] = own["first_counts"][0][place[found]]
                else:
                    firsts[:, at[found]] = own["first_counts"][:, place[found]]
                    place, found = _find(own["pairs"], pair_hash(of[at], second[at]))
                    count[at[found]] = own["pair_counts"][place[found]]
        seen[second == END] = self.texts
        total, pairs, words = firsts[0], np.array(self.pair_discounts), np.array(self.word_discounts)
        low = (follows - _taken(follows, words)) / max(1, self.follows) + self.rest / (self.words + 1)
        share = np.where(total > 0, pairs @ firsts[1:] / np.maximum(total, 1), 1)
        return np.log10((count - _taken(count, pairs)) / np.maximum(total, 1) + share * low), seen


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and which ones do."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.searchsorted(known, wanted).clip(max=len(known) - 1)
    return place, known[place] == wanted


@lru_cache(maxsize=1)
def _mapped(model: LanguageModel) -> list[dict[str, np.ndarray]]:
    files = []
    for s in range(model.shards):
        firsts = map_array(f"{model.root}/firsts-{s}", "i8")
        size = len(firsts) // 5
        files.append({"first": firsts[:size].view("u8"), "first_counts": firsts[size:].reshape(4, size)}
                     | {name: map_array(f"{model.root}/{file}-{s}", kind) for name, file, kind in
                        (("pairs", "pairs", "u8"), ("pair_counts", "pair-counts", "u4"), ("words", "words", "u8"),
                         ("follows", "follows", "i8"))})
    return files


def train_language_model(docs: DataFrame, root: str) -> LanguageModel:
    """Count the words of ``text`` in all rows, and store the model under ``root`` in the shared folder.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  The end of
    each text counts as a word.  A NULL text has nothing but its end.
    """
    spark = docs.sparkSession
    texts, chars = docs.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    shards = int((chars or 0) // SHARD_CHARS) + 1
    empty = [f"{root}/{name}-{s}" for name in ("firsts", "pairs", "pair-counts", "words", "follows") for s in range(shards)]
    for path in empty:
        save_array(path, np.zeros(0))
    counted = (docs.select("text").mapInArrow(_count_pairs(shards), "shard int, a binary, b binary, c binary")
               .repartition(shards, "shard").sortWithinPartitions("shard"))
    followed = counted.mapInArrow(_store_pairs(root, shards), "shard int, a binary, b binary, sizes array<long>")
    followed.write.parquet(f"{root}/followed")
    followed = spark.read.schema("shard int, a binary, b binary, sizes array<long>").parquet(f"{root}/followed")
    sums = followed.select(*[F.sum(F.col("sizes")[k]) for k in range(6)]).first()
    n1, n2, n3, n4, tokens, firsts = (int(x or 0) for x in sums)
    stored = (followed.select("shard", "a", "b").repartition(shards, "shard").sortWithinPartitions("shard")
              .mapInArrow(_store_words(root, shards), "size long, kind int").groupBy("kind").agg(F.sum("size")).collect())
    w1, w2, w3, w4, pairs, words = (dict(stored).get(k, 0) for k in range(6))
    taken = discounts(w1, w2, w3, w4)
    rest = float(taken @ [w1, w2, words - w1 - w2]) / max(1, pairs) if pairs else 1.0
    return LanguageModel(root, shards, tokens, words, texts, tuple(discounts(n1, n2, n3, n4).tolist()),
                         tuple(taken.tolist()), pairs, rest)


def _score(model: LanguageModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            first, second, row = text_pairs(piece.column("text"))
            _, some, each = np.unique(pair_hash(first, second), return_index=True, return_inverse=True)
            value, seen = (x[each] for x in model.lookup(first[some], second[some]))
            base = np.log10((seen + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            add = lambda x: pa.array(np.bincount(row, x, minlength=len(piece)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), add(None), add(seen > 0).cast(pa.int64()), add(base), add(value)],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score), one row per document.

    ``score`` is the log10 probability of the text and its end; the perplexity is
    ``10 ** (-score / n_tokens)``.  ``base_score`` is the same by single words with half a count added to
    each.  ``n_known`` tokens occur in the training texts.  A NULL or empty text is one token, its end.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
