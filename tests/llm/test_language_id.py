"""Tests for compression-based language identification on held-out and ambiguous texts."""

import random
from functools import partial

import pytest
import zstandard
from pyspark.sql import functions as F

from gridlens.llm import jobs
from gridlens.llm.language_id import identify_languages, learn_dictionaries
from tests.llm.plain import make_documents_df
from tests.support import values

# Two synthetic languages with disjoint vocabularies.
WORDS = {
    "aa": "bada kuna lomi tesa rupa".split(),
    "bb": "zyxo wevi qoph jerf ghyt".split(),
}


def make_language_text(lang: str, n_words: int) -> str:
    return " ".join(random.Random(n_words).choices(WORDS[lang], k=n_words))


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        jobs.languages(spark, sample_dir)
        .join(labelled_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    is_correct = predictions.lang_pred == predictions.lang
    assert is_correct.mean() > 0.97 and is_correct[~predictions.rejected].mean() > 0.99
    assert predictions.rejected.mean() < 0.05 and predictions.score.between(0, 1).all()


def test_non_alphabetic_and_ambiguous_texts_are_undetermined(spark, bystanders):
    dictionaries = {lang: make_language_text(lang, 400).encode() for lang in WORDS}
    mostly_bb_text = (
        f"{make_language_text('aa', 5_000)} {make_language_text('bb', 200_000)}"
    )
    texts = [
        None,
        "",
        "12 + 3 = ?",
        make_language_text("aa", 9).upper(),
        "中文",
        mostly_bb_text,
    ]
    documents = make_documents_df(spark, [*enumerate(texts), (0, None), (None, "")])
    documents = documents.withColumns(bystanders | {"score": F.lit("")})
    result_df = identify_languages(documents, dictionaries)
    assert set(bystanders) < set(result_df.columns)
    rows = values(result_df, "doc_id", "best_lang", "detected_lang", "score")
    assert [row[1:] for row in rows[:5]] == [("und", "und", 0.0)] * 5
    assert (
        rows[5][1:3] == ("aa", "aa")
        and rows[6][1:] == ("aa", "und", 0.5)
        and rows[7][1] == "bb"
    )


def test_best_language_minimises_compressed_size(spark):
    dictionaries = {lang: make_language_text(lang, 400).encode() for lang in WORDS}
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(WORDS["aa"] + WORDS["bb"], k=n_words))
        for n_words in range(1, 60)
    ]

    def compressed_size(text: str, lang: str) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(8, zstd_dict, write_content_size=False)
        return len(compressor.compress(f" {text} ".encode()))

    result_df = identify_languages(
        make_documents_df(spark, enumerate(texts)), dictionaries
    )
    assert values(result_df, "doc_id", "best_lang") == [
        (doc_id, min(WORDS, key=partial(compressed_size, text)))
        for doc_id, text in enumerate(texts)
    ]


def test_dictionaries_are_bounded_and_ignore_invalid_rows(spark):
    rows = [("aa", make_language_text("aa", 9000))] * 2 + [
        (None, "text"),
        ("bb", None),
        ("cc", "123"),
    ]
    documents = spark.createDataFrame(rows, "lang string, text string")
    dictionaries = learn_dictionaries(documents, passages_per_language=5)
    assert list(dictionaries) == ["aa"] and len(dictionaries["aa"]) < 1100
    with pytest.raises(ValueError, match="more than 0 languages"):
        learn_dictionaries(documents, max_languages=0)


def test_samples_lowest_hash_texts_for_common_and_rare_languages(spark):
    lang = F.when(F.col("id") < 3, "bb").otherwise("aa").alias("lang")
    documents = spark.range(9000).select(
        lang, F.expr("concat('text ', id % 4000) AS text")
    )
    alphabetic_text = F.translate("text", "0123456789", "abcdefghij")
    documents = documents.withColumn("text", alphabetic_text)
    hashed_rows = values(
        documents.select(F.xxhash64("text"), "lang", "text").distinct()
    )
    dictionaries = learn_dictionaries(documents, passages_per_language=20)
    for name in WORDS:
        sample = [text for _, lang, text in hashed_rows if lang == name][:20]
        assert dictionaries[name].decode().strip() == " ".join(sorted(sample))


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = spark.createDataFrame([], "lang string, text string")
    result_df = identify_languages(
        make_documents_df(spark, {1: "text"}), learn_dictionaries(empty_df)
    )
    assert values(result_df, "best_lang", "score") == [("und", 0.0)]
    assert values(identify_languages(empty_df, {"aa": b"some text"})) == []
