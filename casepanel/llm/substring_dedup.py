"""Removal of long passages that an earlier document already holds.

A *window* is ``window`` consecutive words of one document.  Every word in a window whose word
sequence also starts in a document with a smaller ``doc_id`` is removed.

1. Each window is keyed by the smallest hash of the ``ANCHOR``-word sequences in it, so equal
   windows get equal keys.  Neighbouring windows with one key form a *run*.  Only keys that occur
   in several documents go on, and runs with equal words are kept once, with their first document.
2. Keys whose runs differ are dealt into shards of bounded size.  For each shard a suffix automaton
   is built of its runs, marked with the first document of every sequence, and the runs are
   streamed through it: matching statistics of ``window`` words or more give each window's first
   document.  A shard goes only to the tasks that hold texts with its keys, not to every document;
   a key with very many runs is spread over several automata, each of which sees all its runs.
3. The windows found travel back to their documents, where the words under them are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from casepanel.llm.text_arrays import Words, joined_words, pieces, sliding_min, span_hashes
from casepanel.session import work_dir

#: Words in the sequences that key a window.
ANCHOR = 20
#: Windows in a run, at most; a longer one is cut.
RUN = 64
#: Words of reference text in one automaton, roughly.
SHARD_WORDS = 100_000

_RUNS = "key long, doc_id long, text_id long, at int, n int, content long"
_WORDS = "key long, content long, n int, first_doc long, words array<long>"
_FOUND = "key long, content long, n int, skip int, windows int, first_doc long"


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _window_runs(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            hashes = words.hashes()
            starts = np.arange(max(0, len(words) - window + 1))
            starts = starts[words.row[starts] == words.row[starts + window - 1]]
            if not len(starts):
                continue
            # sequences over the end of a text get hashes too, but no window of one text holds them
            anchors = span_hashes(hashes, np.arange(len(words) - ANCHOR + 1), np.arange(ANCHOR, len(words) + 1))
            key = sliding_min(anchors, window - ANCHOR + 1)[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (key[1:] != key[:-1]) | (words.row[starts[1:]] != words.row[starts[:-1]])
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(starts)))
            cuts = -(-length // RUN)  # a run of a repeated word can be as long as its text
            skip = (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * RUN
            first, n = np.repeat(first, cuts) + skip, np.minimum(RUN, np.repeat(length, cuts) - skip)
            at, row = starts[first], words.row[starts[first]]
            yield pa.RecordBatch.from_arrays([
                pa.array(_signed(key[first])), piece.column("doc_id").take(pa.array(row)),
                piece.column("text_id").take(pa.array(row)), pa.array((at - words.row_starts[row]).astype(np.int32)),
                pa.array(n.astype(np.int32)), pa.array(_signed(span_hashes(hashes, at, at + n + window - 1)))],
                names=["key", "doc_id", "text_id", "at", "n", "content"])
    return runs


def _run_words(window: int):
    """The word codes of the runs listed with each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            codes = _signed(words.hashes())
            wanted = piece.column("wanted")
            row = np.repeat(np.arange(len(piece)), np.diff(wanted.offsets.to_numpy()))
            runs = wanted.flatten()
            start = runs.field("at").to_numpy() + words.row_starts[row]
            length = runs.field("n").to_numpy() + window - 1
            ends = np.cumsum(length)
            inside = np.arange(length.sum()) + np.repeat(start - (ends - length), length)
            yield pa.RecordBatch.from_arrays([
                runs.field("key"), runs.field("content"), runs.field("n"),
                piece.column("doc_id").take(pa.array(row)),
                pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(codes[inside]))],
                names=["key", "content", "n", "first_doc", "words"])
    return read


class SuffixAutomaton:
    """All word sequences of a set of texts, each marked with the smallest owner of a text holding it."""

    def __init__(self, texts: list[tuple[list[int], int]]):
        steps, links, lengths, owners = [{}], [-1], [0], [None]
        for words, owner in texts:
            last = 0
            for word in words:
                known = steps[last].get(word)
                if known is not None and lengths[known] == lengths[last] + 1:
                    last = known
                else:
                    if known is None:
                        new = len(steps)
                        steps.append({})
                        lengths.append(lengths[last] + 1)
                        links.append(0)
                        owners.append(None)
                        state = last
                        while state >= 0 and word not in steps[state]:
                            steps[state][word] = new
                            state = links[state]
                    else:
                        new, state = -1, last
                    if state >= 0:
                        target = steps[state][word]
                        if lengths[target] == lengths[state] + 1:
                            split = target
                        else:  # the shorter sequences of target now end in more places than its longest
                            split = len(steps)
                            steps.append(dict(steps[target]))
                            lengths.append(lengths[state] + 1)
                            links.append(links[target])
                            owners.append(owners[target])
                            links[target] = split
                            while state >= 0 and steps[state].get(word) == target:
                                steps[state][word] = split
                                state = links[state]
                        if new >= 0:
                            links[new] = split
                        else:
                            new = split
                    last = new
                if owners[last] is None or owner < owners[last]:
                    owners[last] = owner
        for state in np.argsort(-np.array(lengths), kind="stable").tolist():
            up = links[state]
            if up > 0 and owners[state] is not None and (owners[up] is None or owners[state] < owners[up]):
                owners[up] = owners[state]
        self.steps, self.links, self.lengths, self.owners = steps, links, lengths, owners

    def first_owners(self, words: list[int], window: int) -> list[int | None]:
        """For each window of ``words`` the smallest owner of a text that holds it; None: no text does."""
        steps, links, lengths, owners = self.steps, self.links, self.lengths, self.owners
        state = matched = 0
        found = []
        for i, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = links[state]
                matched = lengths[state]
            if word in steps[state]:
                state = steps[state][word]
                matched += 1
            while state and lengths[links[state]] >= window:  # no more than the last window words count
                state = links[state]
                matched = lengths[state]
            if i >= window:
                found.append(owners[state] if matched >= window else None)
        return found


def _match_shards(window: int):
    """Rows come sorted by shard: first the runs its automaton is built of, then those to stream."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, texts, automaton, out = None, [], None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, texts, automaton = row["shard"], [], None
                if row["streamed"] == 0:
                    texts.append((row["words"], row["first_doc"]))
                    continue
                if automaton is None:
                    automaton, texts = SuffixAutomaton(texts), []
                owners = automaton.first_owners(row["words"], window)
                start = 0
                for i in range(1, len(owners) + 1):
                    if i == len(owners) or owners[i] != owners[start]:
                        if owners[start] is not None:
                            out.append((row["key"], row["content"], row["n"], start, i - start, owners[start]))
                        start = i
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                                                                pa.int32(), pa.int64()), strict=True)],
                    names=["key", "content", "n", "skip", "windows", "first_doc"])
                out = []
    return match


def _cut_text(window: int):
    """Leave out the words under the windows listed with each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            found = piece.column("found").fill_null([])
            row = np.repeat(np.arange(len(piece)), np.diff(found.offsets.to_numpy()))
            runs = found.flatten()
            start = runs.field("at").to_numpy() + words.row_starts[row]
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + runs.field("windows").to_numpy() + window - 1, -1)
            keep = np.cumsum(covered)[:-1] == 0
            per_row = np.diff(np.append(0, np.cumsum(keep))[words.row_starts])
            text = joined_words(words, keep)
            count = np.diff(words.row_starts)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), pa.array(count), pa.array(count - per_row), text],
                names=["row", "n_words", "n_removed", "kept_text"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(row, n_words, n_removed, kept_text), one row per document; ``row`` holds all columns of ``docs``.

    Needs ``doc_id`` and ``text``.  Words are runs of characters other than ASCII white space; kept
    words are joined by one space.  A NULL text has no words.  A document without a ``doc_id``
    comes before no other and keeps all its words, as do documents of fewer than ``window`` words.
    Rows that share a ``doc_id`` are judged one by one against smaller ids.
    """
    if window <= ANCHOR:
        raise ValueError(f"a window needs more than {ANCHOR} words")
    spark = docs.sparkSession
    work_dir(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    runs = texts.where("doc_id IS NOT NULL").mapInArrow(_window_runs(window), _RUNS)
    shared = (runs.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("key"))
    runs = runs.join(shared, "key", "left_semi").checkpoint(eager=True)

    contents = runs.groupBy("key", "content", "n").agg(F.min(F.struct("doc_id", "text_id", "at")).alias("first"))
    per_key = contents.groupBy("key").agg(F.count(F.lit(1)).alias("contents"))
    contents = contents.join(per_key, "key").checkpoint(eager=True)
    same = contents.where("contents = 1").select(
        "key", "content", "n", F.lit(0).alias("skip"), F.col("n").alias("windows"),
        F.col("first.doc_id").alias("first_doc"))

    differing = contents.where("contents > 1")
    run_words = RUN // 4 + window
    total = differing.count()
    shards = max(1, total * run_words // SHARD_WORDS)
    per_automaton = SHARD_WORDS // run_words
    wanted = (differing.groupBy("first.doc_id", "first.text_id")
              .agg(F.collect_list(F.struct("key", "content", "n", "first.at")).alias("wanted")))
    words = (texts.dropDuplicates(["doc_id", "text_id"]).join(wanted, ["doc_id", "text_id"])
             .mapInArrow(_run_words(window), _WORDS))
    blocks = F.ceil(F.col("contents") / per_automaton).cast("int")
    dealt = (words.join(per_key, "key")
             .withColumn("own", F.pmod(F.col("content"), blocks).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("streamed", F.explode(F.array(F.lit(0), F.lit(1))))
             .where("streamed = 1 OR own = block")
             .withColumn("shard", F.when(blocks > 1, F.xxhash64("key", "block"))
                         .otherwise(F.pmod(F.xxhash64("key"), F.lit(shards))))
             .select("shard", "streamed", "key", "content", "n", "first_doc", "words"))
    matched = (dealt.repartition("shard").sortWithinPartitions("shard", "streamed")
               .mapInArrow(_match_shards(window), _FOUND))

    found = (runs.join(same.unionByName(matched), ["key", "content", "n"])
             .where("first_doc < doc_id")
             .groupBy("doc_id", "text_id")
             .agg(F.collect_set(F.struct((F.col("at") + F.col("skip")).alias("at"), "windows")).alias("found")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text", F.struct(*docs.columns).alias("row"))
    schema = StructType([rows.schema["row"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_text", StringType())])
    return rows.join(found, ["doc_id", "text_id"], "left").mapInArrow(_cut_text(window), schema)


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with texts that lack the repeated passages; texts without any stay as they are."""
    cut = remove_repeated_passages(docs, window)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    return cut.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
