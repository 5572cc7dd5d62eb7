"""The pipeline's stages on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from ledgernest.llm.byte_pairs import codec
from ledgernest.llm.tokenizer_files import tokenizer_file

SYLLABLES = {"xx": ["ba", "do", "ki", "lu", "me"], "yy": ["stra", "gro", "fle", "pni", "vru"], "zz": ["oth", "ung", "ax", "ewi", "ych"]}


def made_up_text(rng: random.Random, language: str, words: int) -> str:
    """Words made up of a language's syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)) + "."


def test_quality_stage_removes_failing_and_repeated_lines(spark):
    rng = random.Random(1)
    first, second = made_up_text(rng, "xx", 60), made_up_text(rng, "xx", 60)
    text = "\n".join(["Home | News | Shop | Log in", first, "From the catalog in print.", second, "Read more", "Twice.", "Twice."])
    docs = spark.createDataFrame([(1, text, len(text)), (2, "short", 5)], "doc_id long, text string, n_chars int")
    cleaned = "\n".join([first, "From the catalog in print.", second, "Twice."])
    stage = corpus_pipeline.good_quality(spark, docs, "")
    assert stage.schema == docs.schema and [tuple(r) for r in stage.collect()] == [(1, cleaned, len(cleaned))]
    assert corpus_pipeline.good_quality(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text"]


def test_language_stage_rejects_languages_that_were_not_taught(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, lang, 60), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    rows += [(100 + i, made_up_text(rng, lang, 60), None) for i, lang in enumerate(["xx", "yy", "zz"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i for i, _, _ in rows if i < 100 or (i - 100) % 3 < 2}


def test_duplicate_stage_keeps_one_row_of_each_group(spark):
    rng = random.Random(3)
    one, two, three, four = (made_up_text(rng, "xx", 80) for _ in range(4))
    rows = [(7, one), (7, one), (3, one + " ba"), (5, two), (5, two), (None, three), (None, four), (9, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one + " ba"), (5, two), (None, three), (9, four)], key=str)


def test_packed_sequences_decode_to_the_cleaned_texts(spark, scratch):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, lang, rng.randint(60, 900)) + "\nRead more", lang, 1) for i, lang in enumerate(["xx", "yy"] * 30)]
    rows += [(100, None, None, None), (101, "", "xx", 0), (102, rows[0][1], "xx", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    texts, places = {}, {}
    for r in pieces:
        assert r.offset == places.get(r.sequence_id, 0) and len(r.ids) == r.length
        places[r.sequence_id] = r.offset + r.length
        texts.setdefault(r.doc_id, {})[r.piece] = r.ids
    assert max(places.values()) <= 2048 and len(places) < len(pieces)
    own = codec(tokenizer_file("byte_bpe_50k.json"))
    decoded = {doc: own.decode(np.concatenate([parts[n] for n in sorted(parts)])[:-1].tolist()) for doc, parts in texts.items()}
    assert decoded == {i: text.removesuffix("\nRead more") for i, text, _, _ in rows[:60]}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stages_accept_empty_tables_and_null_texts(spark, stage):
    schema = "doc_id long, text string, lang string, n_chars int"
    assert stage(spark, spark.createDataFrame([], schema), "").count() == 0
    stage(spark, spark.createDataFrame([(1, None, None, None), (None, None, "xx", 0)], schema), "").collect()
