"""Token ids of whole texts in length-delimited binary records, with an offset index.

A record file holds, for each document: the length of its data (8 bytes, little-endian), the masked
CRC-32C of these 8 bytes, the data, and the masked CRC-32C of the data (the framing of TFRecord files).
The data are the token ids as little-endian integers of two bytes, or four for more than 65,536 ids.
The index is a Parquet table with a row per document, so that readers can fetch records in any order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.llm.shared_files import SharedFile, open_file
from casepanel.llm.text_arrays import Words, pieces, span_hashes

#: White space that is no ASCII byte between words; texts with any are encoded in one piece.
_RARE_SPACE = "[\x1c-\x1f\x85\xa0  -     　]"
#: Encoded words that a worker remembers, at most.
REMEMBERED = 1_000_000
_BYTE_CODES = np.random.default_rng(10).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordEncoder:
    """Encodes texts word by word with a tokenizer file, each different word once.

    A byte-level split never spans the place where a word meets ASCII white space, so the tokens of a
    text are those of its words, each with the white space before it.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        # hashes of known words in order, the number of each, and by number their ids in one array
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text start (and the last end)."""
        rare = pc.match_substring_regex(text, _RARE_SPACE).to_numpy(zero_copy_only=False)
        words = Words(text)
        # a part is a word with the white space before it; what follows the last word is one more part
        starts, ends, row = words.ends.copy(), words.ends, words.row
        starts[1:], starts[:1] = words.ends[:-1], 0
        first = np.flatnonzero(np.diff(words.row_starts))
        starts[words.row_starts[first]] = words.offsets[first]
        last_end = words.offsets[:-1].copy()
        last_end[first] = words.ends[words.row_starts[first + 1] - 1]
        rest = np.flatnonzero(last_end < words.offsets[1:])
        starts = np.concatenate([starts, last_end[rest]])
        ends, row = np.concatenate([ends, words.offsets[rest + 1]]), np.concatenate([row, rest])
        order = np.lexsort((starts, row)) if len(rest) else np.arange(len(row))
        order = order[~rare[row[order]]]
        starts, ends, row = starts[order], ends[order], row[order]

        if len(self.known) > REMEMBERED:
            self._forget()
        hashes, example, part = np.unique(span_hashes(_BYTE_CODES[words.data], starts, ends),
                                          return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        old = np.append(self.known, np.uint64(0))[at] == hashes
        old[at == len(self.known)] = False
        new = np.flatnonzero(~old)
        if len(new):
            data = words.data.tobytes()
            found = self._encode([data[a:b].decode() for a, b in
                                  zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)])
            self.number = np.insert(self.number, at[new], len(self.known) + np.arange(len(new)))
            self.known = np.insert(self.known, at[new], hashes[new])
            size = np.fromiter(map(len, found), np.int64, len(found))
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(found), np.int32, size.sum()))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(size))
            at = np.searchsorted(self.known, hashes)
        flat, bounds, where = self.flat, self.bounds, self.number[at][part]
        begin, count = bounds[where], bounds[where + 1] - bounds[where]
        total = np.cumsum(count)
        ids = flat[np.arange(count.sum()) + np.repeat(begin - (total - count), count)]
        per_text = np.bincount(row, count, minlength=len(text)).astype(np.int64)
        if rare.any():
            whole = iter(self._encode(text.filter(pa.array(rare)).to_pylist()))
            parts = np.split(ids, np.cumsum(per_text)[:-1])
            parts = [np.array(next(whole), np.int32) if odd else x for odd, x in zip(rare, parts, strict=True)]
            ids, per_text = np.concatenate(parts), np.array([len(x) for x in parts])
        return ids, np.append(0, np.cumsum(per_text))


@lru_cache(maxsize=1)
def _word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _crc_of_byte(value: np.ndarray) -> np.ndarray:
    for _ in range(8):
        value = (value >> np.uint32(1)) ^ (np.uint32(0x82F63B78) * (value & np.uint32(1)))
    return value


_CRC_BYTE = _crc_of_byte(np.arange(256, dtype=np.uint32))


def _followed(crc: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """What ``crc`` becomes when as many zero bytes follow as the tables stand for."""
    return (tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24])


@lru_cache(maxsize=1)
def _zero_tables() -> list[np.ndarray]:
    """Tables for 1, 2, 4 ... following zero bytes."""
    entry = np.arange(256, dtype=np.uint32)
    tables = [np.stack([(c >> np.uint32(8)) ^ _CRC_BYTE[c & 255] for c in (entry << np.uint32(8 * i) for i in range(4))])]
    while len(tables) < 40:
        tables.append(np.stack([_followed(row, tables[-1]) for row in tables[-1]]))
    return tables


def masked_crc32c(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of each ``data[start:end]``, many at a time.

    Zero bytes in front do not change a checksum that starts at zero, so spans are padded to a
    common power of two, and the checksums of neighbouring halves are joined until one is left.
    """
    zeros, size = _zero_tables(), ends - starts
    out = np.zeros(len(size), np.uint32)
    level = np.array([int(n - 1).bit_length() if n > 0 else 0 for n in size.tolist()], np.int64)
    for depth in np.unique(level):
        rows, width = np.flatnonzero(level == depth), 1 << int(depth)
        for some in np.array_split(rows, len(rows) * width // (4 << 20) + 1):
            at = ends[some, None] - width + np.arange(width)
            crc = np.where(at >= starts[some, None], _CRC_BYTE[data[np.maximum(at, 0)]] if len(data) else 0, 0)
            crc = crc.astype(np.uint32)
            for step in range(int(depth)):
                crc = _followed(crc[:, 0::2], zeros[step]) ^ crc[:, 1::2]
            out[some] = crc[:, 0]
    begin = np.full(len(size), 0xFFFFFFFF, np.uint32)
    for bit in range(int(size.max(initial=0)).bit_length()):
        begin = np.where(size >> bit & 1, _followed(begin, zeros[bit]), begin)
    crc = out ^ begin ^ np.uint32(0xFFFFFFFF)
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a record per ``values[starts[i]:starts[i + 1]]``, and where each record starts."""
    data, size = values.view(np.uint8), np.diff(starts) * values.itemsize
    begin = starts * values.itemsize
    offsets = np.append(0, np.cumsum(size + 16))
    out = np.zeros(offsets[-1], np.uint8)
    head = size.astype("<u8").view(np.uint8)
    place = offsets[:-1, None]
    out[place + np.arange(8)] = head.reshape(-1, 8)
    eight = np.arange(len(size)) * 8
    out[place + 8 + np.arange(4)] = masked_crc32c(head, eight, eight + 8).astype("<u4").view(np.uint8).reshape(-1, 4)
    out[np.arange(len(data)) + np.repeat(offsets[:-1] + 12 - begin[:-1], size)] = data
    crc = masked_crc32c(data, begin[:-1], begin[1:]).astype("<u4").view(np.uint8)
    out[place + 12 + size[:, None] + np.arange(4)] = crc.reshape(-1, 4)
    return out, offsets


def unframe(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The data bytes of the records at ``offsets`` (the last entry is where the last one ends), verified."""
    place = offsets[:-1, None]
    head = data[place + np.arange(8)].reshape(-1)
    size, eight = head.view("<u8").astype(np.int64), np.arange(len(offsets) - 1) * 8
    begin = offsets[:-1] + 12
    if (size != np.diff(offsets) - 16).any():
        raise ValueError("a record's length does not match the index")
    for crc, at in ((masked_crc32c(head, eight, eight + 8), place + 8),
                    (masked_crc32c(data, begin, begin + size), begin[:, None] + size[:, None])):
        if (data[at + np.arange(4)].reshape(-1).view("<u4") != crc).any():
            raise ValueError("a record's checksum is wrong")
    ends = np.cumsum(size)
    return data[np.arange(size.sum()) + np.repeat(begin - (ends - size), size)], np.append(0, ends)


_INDEX = "doc_id long, part int, start long, offset long, bytes long, n_tokens long"


def _write_part(root: str, definition, end_id: int | None):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _word_encoder(definition.value), TaskContext.get().partitionId()
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        start = offset = 0
        with SharedFile(f"{root}/part-{part:06d}.records") as out:
            for piece in pieces(batches):
                ids, starts = encoder.encode(piece.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, starts[1:], end_id)
                    starts = starts + np.arange(len(starts))
                records, offsets = frame(ids.astype(kind), starts)
                out.write(records)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.full(len(piece), part, np.int32)), pa.array(start + starts[:-1]),
                     pa.array(offset + offsets[:-1]), pa.array(np.diff(offsets)), pa.array(np.diff(starts))],
                    names=["doc_id", "part", "start", "offset", "bytes", "n_tokens"])
                start, offset = start + int(starts[-1]), offset + int(offsets[-1])
    return write


def write_token_records(docs: DataFrame, root: str, tokenizer_file: str, end_id: int | None = None) -> DataFrame:
    """Encode the texts into record files under ``root``, in ascending order of ``doc_id``; returns the index.

    Index rows hold ``doc_id``, the file (``part``), the ``offset`` and ``bytes`` of the record in it,
    ``n_tokens``, and ``start``: the number of ids in all records before it.  Needs ``doc_id`` and
    ``text``; other columns are ignored.  A NULL text is empty.  Rows without a ``doc_id`` come
    first; rows with a common one are ordered by a digest of their texts.  ``end_id`` ends each record.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    ordered.mapInArrow(_write_part(root, definition, end_id), _INDEX).write.parquet(f"{root}/parts")
    index = docs.sparkSession.read.schema(_INDEX).parquet(f"{root}/parts")
    # a row per file, so one task can add them up
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return index.join(F.broadcast(files), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def _read_part(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, offset, size, count = (batch.column(c).to_numpy() for c in ("part", "offset", "bytes", "n_tokens"))
            # records that follow one another in a file are read together
            new = np.ones(len(part), bool)
            new[1:] = (part[1:] != part[:-1]) | (offset[1:] != offset[:-1] + size[:-1])
            run = np.cumsum(new) * (1 << 32) + np.cumsum(size) // (4 << 20)
            cuts = np.append(np.flatnonzero(np.append(True, run[1:] != run[:-1])), len(part)) if len(part) else [0]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                with open_file(f"{root}/part-{part[a]:06d}.records") as source:
                    data = np.frombuffer(source.read_at(int(size[a:b].sum()), int(offset[a])), np.uint8)
                ids, ends = unframe(data, np.append(0, np.cumsum(size[a:b])))
                width = int((ends[-1] // max(1, count[a:b].sum())) or 2)
                ids = ids.view(f"<u{width}").astype(np.uint32)
                places = (ends // width * 4).astype(np.int64)
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(places), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in ("doc_id", "start", "n_tokens")), raw.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
    return read


def read_token_records(index: DataFrame, root: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the records that ``index`` lists, in any order or selection.

    ``ids`` are little-endian unsigned integers of four bytes.  Lengths and checksums are verified.
    """
    return (index.select("doc_id", "part", "start", "offset", "bytes", "n_tokens")
            .mapInArrow(_read_part(root), "doc_id long, start long, n_tokens long, ids binary"))
