"""The language of a text, by how well it compresses with each language's own words.

Per language, passages of labelled texts are put together into a zstandard dictionary (raw content).  A
text is compressed with each of them in short blocks, so that all of it is measured against the dictionary
and little against itself, and belongs to the language that leaves the fewest bytes.  Where two languages
come close, the text is measured again with many small parts of each dictionary: the words that make a
language stand in all of them, chance likenesses don't.  What stays close after that is not sure.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.text_arrays import Words, byte_set, joined_words, pieces, text_bytes

#: Passages to learn each language from, and their characters, at most.
PASSAGES, PASSAGE_CHARS = 256, 500
#: Bytes compressed at a time.
BLOCK = 1024
#: A lead over the next language of less than this share of its bytes is narrow.
NARROW = 0.02
#: Parts of a dictionary for the second measurement.
PARTS = 16
#: The language of texts without letters, or when no language is known.
UNDETERMINED = "und"

#: Digits and punctuation say nothing about a language.
_LETTERS = byte_set(bytes(c for c in range(256) if chr(c).isalpha() and c < 128 or c > 127))
#: zstandard leaves short blocks as they are unless they shrink; these bytes always do.
_FILLER = b"\n" * 64


def _words(text: pa.Array) -> pa.Array:
    return joined_words(words := Words(text, _LETTERS, lower=True), np.ones(len(words), bool))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    kind = zstandard.ZstdCompressionParameters.from_level(
        3, dict_size=len(content), source_size=BLOCK, strategy=zstandard.STRATEGY_GREEDY, min_match=3, search_log=3,
        write_content_size=0, write_dict_id=0, write_checksum=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=kind)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=kind)


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, ...], parts: int) -> list[list[zstandard.ZstdCompressor]]:
    """Per language a compressor for each of ``parts`` equal parts of its dictionary."""
    return [[_compressor(d[len(d) * k // parts:len(d) * (k + 1) // parts]) for k in range(parts)] for d in dictionaries]


class LanguageDictionaries:
    """Dictionaries by language; those of one set are compared with one another."""

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        joined = _words(pa.array([texts[x] for x in self.languages], pa.large_string()))
        self.content = tuple(x.as_py().encode() + b" " for x in joined)

    def closest(self, text: bytes) -> tuple[str, float]:
        """The language that ``text`` compresses best with, and its lead as a share of the next one's bytes."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        blocks = [_FILLER + text[at:at + BLOCK] for at in range(0, len(text), BLOCK)]
        for parts in (1, PARTS):
            sizes = [sum(len(c.compress(b)) for c in own for b in blocks) for own in _compressors(self.content, parts)]
            best, other = sorted(sizes)[:2]
            lead = (other - best) / other
            if lead >= NARROW:
                break
        return self.languages[sizes.index(best)], lead

    def identify(self, text: pa.Array) -> list[tuple[str, float]]:
        data, offsets = text_bytes(_words(text).cast(pa.large_string()))
        whole = data.tobytes()
        return [self.closest(whole[a:b]) if b > a and self.languages else (UNDETERMINED, 0.0)
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def learn_languages(docs: DataFrame, language: str = "lang") -> LanguageDictionaries:
    """Dictionaries from a bounded sample of ``docs``: up to ``PASSAGES`` passages of each language.

    The texts of a language are dealt by hash into as many groups, and each group gives a passage of one
    text, from a place in it drawn by hash.  So copies count once, however many there are.  Rows without a
    text or language are left out.  What is gathered grows with the number of languages only.
    """
    texts = (docs.where(F.col(language).isNotNull() & (F.length("text") > 0))
             .select(F.col(language).cast("string").alias("language"), F.xxhash64("text").alias("code"), "text"))
    group = F.pmod("code", F.lit(PASSAGES))
    chosen = texts.groupBy("language", group.alias("part")).agg(F.min("code").alias("code")).drop("part")
    place = F.pmod(F.xxhash64("code"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1) + 1
    # as many rows as languages times passages
    passages = (texts.join(F.broadcast(chosen), ["language", "code"])
                .select("language", "code", F.lower(F.substr("text", place.cast("int"), F.lit(PASSAGE_CHARS))).alias("text"))
                .groupBy("language", "code").agg(F.min("text").alias("text")).toArrow().sort_by("code"))
    found: dict[str, list[str]] = {}
    for name, text in zip(passages["language"].to_pylist(), passages["text"].to_pylist(), strict=True):
        found.setdefault(name, []).append(text)
    return LanguageDictionaries({name: "\n".join(some) for name, some in found.items()})


def with_language(docs: DataFrame, dictionaries: LanguageDictionaries) -> DataFrame:
    """``docs`` with ``language``, ``language_lead`` and ``language_sure`` (they replace columns of these names).

    ``language_lead`` is from 0 to 1: how many bytes fewer the language needs than the next one, as a share.
    ``language_sure`` is false where that is narrow; callers that want no doubtful language leave those
    rows out.  A NULL text, or one without a letter, is ``und`` with lead 0.  Only ``text`` counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("struct<language: string, lead: double>")
    def identify(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], names=["text"])
        found = [x for piece in pieces(iter([batch])) for x in shared.value.identify(piece.column("text"))]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                           pa.array([x for _, x in found], pa.float64())], names=["language", "lead"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    out = docs.withColumn("language", identify(lettered))
    return (out.withColumn("language_lead", F.col("language.lead"))
            .withColumn("language_sure", F.col("language_lead") >= NARROW)
            .withColumn("language", F.col("language.language")))
