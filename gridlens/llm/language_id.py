"""Compression-based language identification.

Zstandard can use any text as a raw-content dictionary for back-references. A text compresses best
with the dictionary of its own language, because that dictionary contains most of its words.
"""

from collections.abc import Mapping
from functools import partial
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm import arrays
from gridlens.llm.columns import sanitize_utf8, null_to_empty, expand_struct

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "best_lang string, margin double, score double, detected_lang string"
)
PASSAGE_CHARS = 200
# Extra candidates on top of 2x oversampling, so that variance does not leave small samples short.
OVERSAMPLE_MARGIN = 50
# Compress texts in chunks; otherwise a long text would act as its own dictionary.
PIECE_BYTES = 2048
# Lower levels index only the end of the dictionary and match greedily.
COMPRESSION_LEVEL = 8
# Digits and punctuation carry little language signal and can cause spurious dictionary matches.
IGNORED_BYTES = (digits + punctuation).replace("'", "").encode()
SHARD_BYTES = 4 << 20


def learn_dictionaries(
    documents: DataFrame, passages_per_language: int = 500, max_languages: int = 500
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from a hash-based sample of passages.

    Each dictionary has at most ``passages_per_language`` distinct passages of up to
    ``PASSAGE_CHARS`` characters, taken from at most that many documents. Rows with a null language
    or no letters are ignored. Raise ``ValueError`` if there are more than ``max_languages``
    languages, since every task holds all dictionaries in memory.
    """
    labelled = documents.filter(
        F.col("lang").isNotNull() & _has_letter(null_to_empty("text"))
    ).select("lang", "text", F.xxhash64("text").alias("draw"))
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages.")

    def sample_per_language(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        ranked = df.distinct().withColumn("place", row_number)
        return ranked.filter(F.col("place") <= passages_per_language).drop("place")

    sampled = sample_per_language(
        labelled.filter(_is_sample_candidate(dict(text_counts), passages_per_language))
    )
    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    passages = sampled.select("lang", F.explode(passage_array).alias("text"))
    passages_by_lang: dict[str, list[str]] = {}
    for row in sorted(
        sample_per_language(passages.withColumn("draw", F.xxhash64("text"))).collect()
    ):
        passages_by_lang.setdefault(row.lang, []).append(row.text)
    return {
        lang: _normalise_text(" ".join(texts))
        for lang, texts in passages_by_lang.items()
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.03
) -> DataFrame:
    """Add language prediction columns to each document, without a shuffle.

    ``best_lang`` is the language with the smallest compressed size, with ties broken by name.
    ``margin`` is the fraction of bytes it saves over the runner-up, and ``score`` is its softmax
    weight across all languages, from 0 to 1. ``detected_lang`` is ``und`` if the margin is below
    ``min_margin``.

    Null texts and texts without letters get ``und`` with zero margin and score, as do all texts if
    ``dictionaries`` is empty. Rows are classified independently and never truncated. Existing
    columns with the output names are overwritten, and empty input returns no rows.
    """
    text = F.when(_has_letter(null_to_empty("text")), sanitize_utf8("text")).otherwise(
        ""
    )
    identify = partial(_identify_batch, dict(sorted(dictionaries.items())), min_margin)
    return expand_struct(
        documents,
        arrays.sharded_arrow_column(identify, PREDICTION_SCHEMA, SHARD_BYTES, text),
    )


def _is_sample_candidate(text_counts: Mapping[str, int], sample_size: int) -> Column:
    """Check whether the ``draw`` hash could be among the ``sample_size`` lowest for its language.

    Hashes are uniformly distributed, so about twice that many pass, regardless of how many distinct
    texts the language has.
    """
    if not text_counts:
        return F.lit(False)
    fractions = [
        (2 * sample_size + OVERSAMPLE_MARGIN) / max(count, 1)
        for count in text_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(text_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    return F.col("draw") / 2.0**64 + 0.5 <= fraction


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalise_text(text: str) -> bytes:
    return b" ".join(
        [b"", *text.lower().encode().translate(None, IGNORED_BYTES).split(), b""]
    )


def _compressed_sizes(dictionary: bytes, texts: list[bytes]) -> list[int]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False
    ).compress
    return [
        sum(
            len(compress(text[offset : offset + PIECE_BYTES]))
            for offset in range(0, len(text), PIECE_BYTES)
        )
        for text in texts
    ]


def _identify_batch(
    dictionaries: dict[str, bytes], min_margin: float, texts: pa.Array
) -> pa.Array:
    texts = texts.to_pylist()
    can_classify = np.array([bool(text and dictionaries) for text in texts])
    dictionaries = dictionaries or {UNDETERMINED: b""}
    normalised = [_normalise_text(text) for text in texts]
    sizes = np.array(
        [
            _compressed_sizes(dictionary, normalised)
            for dictionary in dictionaries.values()
        ],
        float,
    )
    best_size, second_size = np.sort(
        np.vstack([sizes, np.full(len(texts), np.inf)]), axis=0
    )[:2]
    margin = can_classify * (1 - best_size / second_size)
    # Scale the softmax by the noise in compressed sizes, about one byte plus one percent.
    score = can_classify / np.exp((best_size - sizes) / (1 + best_size / 100)).sum(
        axis=0
    )
    best_lang = np.where(
        can_classify, np.take(list(dictionaries), sizes.argmin(axis=0)), UNDETERMINED
    )
    detected = np.where(margin >= min_margin, best_lang, UNDETERMINED)
    return arrays.struct_array(
        best_lang=best_lang, margin=margin, score=score, detected_lang=detected
    )
