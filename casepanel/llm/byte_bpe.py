"""Byte-level BPE encoding and decoding of whole texts, as a tree of halves.

Encodings form a monoid: a text is cut into halves until the parts are short, each part is encoded on
its own, and neighbours are joined.  Only tokens near the join can change.  The join re-encodes a
window around it that grows until both of its ends lie where a word meets white space: no match of
the split pattern ever spans such a place, so the tokens outside the window are final.  Decoding
joins the bytes of the halves.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.text_arrays import pieces

#: How texts are split before byte pairs are merged; it belongs to the ranks of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters, and tokens, that are handled in one step.
PART = 8192
_FINAL = re.compile(r"(?<=\S)(?=[ \n])")


class ByteBpe:
    """An encoder over a rank file: lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=known, special_tokens={})
        self.sizes = np.zeros(max(known.values(), default=0) + 1, np.int64)
        self.sizes[list(known.values())] = [len(token) for token in known]

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= PART:
            return self.encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        first, last, reach = start, end, 32
        while reach < middle - start:
            if places := [m.start() for m in _FINAL.finditer(text, middle - reach, middle)]:
                first = places[-1]
                break
            reach *= 2
        reach = 32
        while reach < end - middle:
            if place := _FINAL.search(text, middle + 1, middle + reach):
                last = place.start()
                break
            reach *= 2
        window = self.encoding.encode_ordinary(text[first:last])
        return (left[:len(left) - self._tokens(left[::-1], text[first:middle])] + window
                + right[self._tokens(right, text[middle:last]):])

    def _tokens(self, ids: list[int], text: str) -> int:
        """How many of the first ``ids`` make up as many bytes as ``text`` has."""
        size, count = len(text.encode()), 0
        while size > 0:
            size -= int(self.sizes[ids[count]])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= PART:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _coder(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def byte_bpe_functions(spark: SparkSession, rank_file: str):
    """Two column functions: text to token ids (NULL counts as empty), and token ids to bytes."""
    ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        coder, parts, counts = _coder(ranks.value), [np.zeros(0, np.int32)], [0]
        for piece in pieces(iter([pa.RecordBatch.from_arrays([text], names=["text"])])):
            for value in piece.column("text").to_pylist():
                parts.append(np.array(coder.encode(value), np.int32))
                counts.append(len(parts[-1]))
        return pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), pa.array(np.concatenate(parts)))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(ranks.value)
        return pa.array((coder.decode(row.values.to_pylist()) if row.is_valid else None for row in ids), pa.binary())

    return encode, decode


def encoded_and_decoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded), one row per document: its token ids, and the bytes they stand for.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A NULL or empty text has no tokens.
    """
    encode, decode = byte_bpe_functions(docs.sparkSession, rank_file)
    return docs.select("doc_id", encode("text").alias("ids")).withColumn("decoded", decode("ids"))
