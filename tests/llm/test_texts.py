"""Quality rules, languages, toxicity, near duplicates, the word model and top scores on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgernest.llm import languages, quality, toxicity
from ledgernest.llm.near_duplicates import Similarity, near_duplicates
from ledgernest.llm.packed_numbers import EliasFano, pack, unpack
from ledgernest.llm.tokenizer_files import tokenizer_file
from ledgernest.llm.top_scores import top_scores
from ledgernest.llm.word_model import WEIGHT, count_after, log_probabilities, questions

SYLLABLES = {"xx": ["ba", "do", "ki", "lu", "me"], "yy": ["stra", "gro", "fle", "pni", "vru"]}


def made_up_text(rng: random.Random, language: str, words: int) -> str:
    """Words made up of a language's syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)) + "."


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    prose = made_up_text(rng, "xx", 80)
    noise = " | ".join(made_up_text(rng, "xx", 1) for _ in range(80))
    texts = [None, "", "one two", prose, prose + "\n" + noise, prose + "\nAll rights reserved.", "a b c " * 40]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = table.select("doc_id", quality.quality(F.col("text")).alias("q")).orderBy("doc_id").select("q.*").collect()
    assert [r.kept for r in rows] == [False, False, False, True, False, True, False]
    assert [r.base_failed for r in rows] == [True, True, True, False, False, False, True]
    assert rows[6].n_repeat_words == 120 and rows[4].n_symbols == 79
    cleaned = [r[0] for r in table.orderBy("doc_id").select(quality.clean_text(F.col("text"))).collect()]
    assert cleaned[0] is None and cleaned[3:6] == [prose] * 3
    both = [r[0] for r in table.orderBy("doc_id").select(quality.clean_if_kept(F.col("text"))).collect()]
    assert both == [text if row.kept else None for text, row in zip(cleaned, rows)]
    assert quality.repeated_words(b"a b c d a b c e".split()) == 6


def test_prose_with_vowel_signs_is_kept():
    # Plain sentences written for this test, in Hindi and Tamil.
    hindi = ["यह किताब हमारे गाँव के पुराने स्कूल की कहानी सुनाती है।", "बच्चे सुबह नदी के किनारे खेलते हैं और गीत गाते हैं।"]
    hindi += ["शिक्षक उन्हें पेड़ों, पक्षियों और तारों के बारे में बताते हैं।", "शाम को सब लोग मिलकर खाना बनाते और खाते हैं।"]
    hindi += ["बारिश के दिनों में रास्ते कीचड़ से भर जाते हैं।"]
    measured = quality.measure("\n".join(hindi))
    assert measured["kept"] and measured["lost_chars"] == 0
    assert not quality.line_fails("நான் இன்று பள்ளிக்குச் சென்றேன்.")
    assert quality.line_fails("यह !!! है ??? ...")


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, lang, 40), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    table = spark.createDataFrame([*rows, (90, None, "xx"), (91, "1 2 !", None), (92, "z" * 20000, None)], "doc_id long, text string, lang string")
    model = languages.train(table.where("doc_id < 20 or doc_id = 90"), tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in table.select("doc_id", "lang", languages.identify(F.col("text"), model).alias("f")).collect()}
    assert all(found[i].f.lang == lang for i, _, lang in rows)
    assert found[90].f == found[91].f == ("und", 0.0) and 0 <= found[92].f.score <= 1


def test_languages_are_learnt_from_every_labelled_document(spark):
    # Made-up words, each in one document only.
    words = ["".join("bdklm"[int(d)] + "a" for d in f"{i:03d}" if d < "5") + "o" * (i % 7 + 1) for i in range(300)]
    table = spark.createDataFrame([(i, word, "xx") for i, word in enumerate(words)], "doc_id long, text string, lang string")
    path = tokenizer_file("piece_bpe_32k.model")
    model = languages.train(table.repartition(3), path)
    want = languages.piece_probabilities(Counter(words), languages.letter_pieces(path))
    assert model.languages == ["xx"] and model.probabilities[:, 0] == pytest.approx(want)


def test_forward_sum_equals_every_segmentation():
    pieces = ["a", "ab", "b", "▁", "▁a"]
    model = languages.LanguageModel(["xx"], pieces, np.array([[0.1], [0.2], [0.3], [0.15], [0.25], [1e-7]]))
    want = 0.15 * 0.1 * 0.3 + 0.15 * 0.2 + 0.25 * 0.3
    assert model.word_scores("ab")[0] == pytest.approx(math.log(want))


def test_words_scored_together_equal_words_scored_alone():
    rng = random.Random(5)
    pieces = ["a", "ab", "ba", "b", "bab", "▁a", "▁ab"]
    chances = np.array([[rng.random(), rng.random() / 1e6] for _ in pieces] + [[1e-7, 1e-7]])
    model = languages.LanguageModel(["xx", "yy"], pieces, chances)
    # Made-up words, some with letters outside the vocabulary and some longer than a stretch.
    words = ["".join(rng.choices("abcß漢", [9, 9, 1, 1, 1], k=rng.randint(1, 60))) for _ in range(300)]
    assert model.scores(words) == pytest.approx(np.array([model.word_scores(word) for word in words]))
    texts = [f"{one}, {two}! 12" for one, two in zip(words, words[1:])]
    assert model.identify_all([*texts, "", "12"]) == [*map(model.identify, texts), ("und", 0.0), ("und", 0.0)]


def test_toxicity_is_learnt_from_positive_labels(spark):
    rng = random.Random(3)
    # "zorgle" is an insult made up for this test.
    texts = [made_up_text(rng, "xx", 30) + (" zorgle" if i % 8 == 0 else "") for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)) + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(table.where("doc_id < 200"), labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (i % 8 == 0) for i in range(200, 400)) and scores[900] < 0.3
    untaught = toxicity.train(table, labels.where("false"))
    assert untaught.score("zorgle") < 1e-6


def test_slope_of_the_corrected_risk():
    rng = np.random.default_rng(5)
    toxic, unlabelled = np.array([1, 1, 0, 0, 0, 1.0]), np.array([0, 0, 3, 1, 7, 2.0])
    seen = set()
    for _ in range(40):
        totals, change = rng.normal(0, 3, 6), 1e-6 * np.eye(6)
        of_toxic, of_clean, slope = toxicity.corrected_risk(totals, toxic, unlabelled, 0.3)
        p = 1 / (1 + np.exp(-totals))
        assert of_toxic == pytest.approx(0.3 * -np.log(p[[0, 1, 5]]).mean())
        expected = np.average(-np.log(1 - p), weights=unlabelled) - 0.3 * -np.log(1 - p[[0, 1, 5]]).mean()
        assert of_clean == pytest.approx(expected)

        def risk(x):
            a, b, _ = toxicity.corrected_risk(x, toxic, unlabelled, 0.3)
            return a + b if of_clean >= 0 else -b

        assert slope == pytest.approx([(risk(totals + d) - risk(totals - d)) / 2e-6 for d in change], abs=1e-5)
        seen.add(of_clean >= 0)
    assert seen == {True, False}


def test_prior_that_the_unlabelled_text_can_hold():
    toxic, unlabelled = np.array([1, 1, 0, 0.0]), np.array([0, 0, 1, 9.0])
    assert toxicity.possible_prior(np.array([0, 1, 2]), toxic, unlabelled, 0.3) == pytest.approx(0.1)
    assert toxicity.possible_prior(np.array([0, 2]), toxic, unlabelled, 0.3) == pytest.approx(0.2)
    assert toxicity.possible_prior(np.array([0, 1, 2]), toxic, unlabelled, 0.05) == 0.05
    assert toxicity.possible_prior(np.array([], int), toxic, unlabelled, 0.3) == 0.3


def test_every_unlabelled_text_takes_part(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "UNLABELLED_SHARE", 30)
    rows = [(i, "a brimble among words" if i % 4 == 0 else "plain words") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    features = toxicity.Features(np.sort(toxicity.document_features("brimble plain")))
    counts = toxicity.documents_with(table, features)
    assert sorted(set(counts.tolist())) == [50, 150]
    model = toxicity.train(table, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int"))
    assert model.score("such a brimble") > 0.5 > model.score("plain words")


def test_toxicity_of_a_rare_language_is_learnt(spark):
    rng = random.Random(7)
    # "zorgle" and "vrunkel" are insults made up for this test; 12 of 600 toxic documents are in the second language.
    kinds = [("yy", " vrunkel")] * 12 + [("xx", " zorgle")] * 588 + [("yy", "")] * 100 + [("xx", "")] * 5300
    table = spark.createDataFrame([(i, made_up_text(rng, x, 12) + insult) for i, (x, insult) in enumerate(kinds)], "doc_id long, text string")
    model = toxicity.train(table, spark.createDataFrame([(i, int(i < 600)) for i in range(6000)], "doc_id long, toxic int"))
    assert model.score("fle vrunkel gro") >= 0.3 and model.score("ba zorgle do") >= 0.3 and model.score("fle gro ba do") < 0.3


def test_numerals_are_no_letters_and_long_words_are_scored(spark):
    model = languages.LanguageModel(["xx"], ["a", "b"], np.array([[0.4], [0.6], [1e-7]]))
    assert model.identify("½ ² Ⅷ 42") == (languages.UNDETERMINED, 0.0)
    [score] = model.word_scores("ab" * 500_000)
    assert score == pytest.approx(500_000 * (math.log(0.4) + math.log(0.6)) + math.log(1e-7))
    # A made-up word of 3000 letters teaches as much as its letters do.
    chances = languages.piece_probabilities(Counter({"aab" * 1000: 1}), ["a", "b"])
    assert chances[0] == pytest.approx(2 / 3, abs=0.01)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "One  two", "one"]
    for _ in range(6):
        words = made_up_text(rng, "yy", 150).split()
        for _ in range(6):
            changed = list(words)
            for at in rng.sample(range(150), rng.randint(0, 8)):
                changed[at] = "new" + str(rng.random())
            texts += [" ".join(changed)] * rng.randint(1, 2)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bucket string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:], words[2:])) or ({tuple(words)} if words else set()))
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: r for r in near_duplicates(spark, table, Similarity(3, 85)).collect()}
    assert [(got[i].component_id, got[i].n_shingles, got[i].kept) for i in range(len(texts))] == [
        (c, len(s), c == i) for i, (c, s) in enumerate(zip(component, sets))
    ]
    assert near_duplicates(spark, table.where("false")).count() == 0


def test_word_model_equals_brute_force(spark):
    texts = ["a b a b c", "a b", None, "", "B a x", "a b c " * 30]
    table = spark.createDataFrame([(i, t, i in (1, 4)) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    split = [[*(t or "").lower().split(), ""] for t in texts]
    words, pairs, contexts, triples, before = (Counter() for _ in range(5))
    for i, s in enumerate(split):
        if i not in (1, 4):
            words.update(s)
            pairs.update(zip([None, *s], s))
            contexts.update([None, *s[:-1]])
            triples.update(zip([None, *s], s, s[1:]))
            before.update(zip([None, *s], s[:-1]))
    total = sum(words.values())
    for r in log_probabilities(spark, table).collect():
        s = split[r.doc_id]
        single = [(words[w] + 0.5) / (total + 0.5 * (len(words) + 1)) for w in s]
        both = [(pairs[p] + WEIGHT * x) / (contexts[p[0]] + WEIGHT) for p, x in zip(zip([None, *s], s), single)]
        three = [(triples[t] + WEIGHT * x) / (before[t[:2]] + WEIGHT) for t, x in zip(zip([None, *s], s, s[1:]), both[1:])]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(s), sum(words[w] > 0 for w in s), total)
        assert r.base_score == pytest.approx(sum(map(math.log10, single)))
        assert r.score == pytest.approx(sum(map(math.log10, both[:1] + three)), abs=1e-3 * len(s))
    assert log_probabilities(spark, table.where("false")).count() == 0


def test_word_model_frees_the_shuffles_of_stored_steps(spark, monkeypatch, tmp_path):
    written = []
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, write = spark.conf.get(setting), DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        written.append((path.rsplit("/", 1)[1], spark.conf.get(setting)))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    table = spark.createDataFrame([(i, f"a b {i % 3}", i == 1) for i in range(9)], "doc_id long, text string, held_out boolean")
    assert log_probabilities(spark, table).count() == 9
    assert dict(written).items() >= {"words": "true", "pairs": "true", "triples": "true"}.items()
    assert spark.conf.get(setting) == before


def test_work_on_a_trie_does_not_grow_with_the_number_of_blocks(monkeypatch):
    rng, decoded, chunk = np.random.default_rng(2), [], EliasFano.chunk
    monkeypatch.setattr(EliasFano, "chunk", lambda self, number: decoded.append(number) or chunk(self, number))
    keys = np.unique(rng.integers(0, 1 << 24, 100_000))
    needed = []
    for blocks in (2, 40):
        decoded.clear()
        asked = []
        for number, own in enumerate(np.array_split(rng.permutation(keys), blocks)):
            own = np.sort(own)
            same = np.ones(len(own), np.int64)
            asked.append(questions(number, (own >> 8, own & 255, same, same, 0 * own), np.arange(len(own)), 1))
        answers = count_after(pa.concat_tables(asked), 2).to_pylist()
        assert all((unpack(a["ids"]) > 0).all() for a in answers) and len(answers) == blocks
        needed.append(len(decoded))
    assert needed[0] == needed[1]


def test_elias_fano_finds_successors():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 150_000))
    sequence, wanted = EliasFano(values), np.append(values[::97], values[::89] + 1)
    places, equal = sequence.successor(wanted)
    assert (places == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()
    assert (sequence.take(np.arange(0, len(values), 7)) == values[::7]).all() and (unpack(pack(values)) == values).all()


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = {i: v.tolist() for i, v in enumerate(np.round(rng.normal(size=(300, 8)), 1))}
    vectors |= {i: vectors[7] for i in range(40, 60)}  # ties
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors.items()}
    got = [tuple(r) for r in top_scores(spark, table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == want


def test_queries_are_never_broadcast(spark):
    table = spark.createDataFrame([(i, [i / 8, 1.0]) for i in range(4)], "vec_id long, embedding array<float>")
    found = top_scores(spark, table, F.col("vec_id") == 0, k=2)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2]
    assert "Broadcast" not in found._jdf.queryExecution().toString()
