import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm.language import identify_language, language_report, learn_languages
from rillet.llm.language_model import (CLASSES, ENDINGS, MEMBERS, OWN_CLASSES, LogBilinear, Vocabulary, classes, count_words, language_model_report, score_texts,
                                       tokens, vocabulary)
from rillet.llm.quality import drawn_rows, kth_largest, quality_report, resample

# All texts here are made up for the tests.
SYLLABLES = {"aa": ["ka", "ti", "mo", "re"], "bb": ["sch", "ung", "ver", "ö"], "cc": ["ción", "ado", "ez", "lla"]}


def text_in(lang, draw, words=30):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, text_in(lang, draw), lang) for i, lang in enumerate(list(SYLLABLES) * 60)] + [(900, None, "aa"), (901, "123 !", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_language(docs, learn_languages(docs.filter("doc_id % 2 = 0"))).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:180])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got.values())
    stranger = spark.createDataFrame([("жжж щщщ жжщ",)], "text string")
    assert not identify_language(stranger, learn_languages(docs)).first().accepted
    assert identify_language(docs, learn_languages(docs.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_sample_takes_the_wanted_kind(spark):
    draw = random.Random(2)
    good = [(i, ". ".join(text_in("aa", draw, 8).capitalize() for _ in range(4))) for i in range(200)]
    bad = [(i + 500, (text_in("aa", draw, 20).upper() + "!! ").replace(" ", "!! ")) for i in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in good + bad + [(990, None), (991, "")]], "doc_id long, text string, log_weight int")
    target = docs.filter("doc_id < 100")
    kept = {r.doc_id for r in resample(docs, target).filter("kept").collect()}
    assert kept >= {i for i, _ in good} and not kept & {i for i, _ in bad}
    rows = drawn_rows(docs, target)
    assert rows.columns == docs.columns and {r.doc_id for r in rows.collect()} == kept
    assert resample(docs, target, k=50).filter("kept").count() == 50
    assert resample(docs.limit(0), target).count() == 0


def test_kth_largest_equals_sorting(spark):
    draw = random.Random(3)
    values = [draw.gauss(0, 1) for _ in range(500)] + [7.5] * 40 + [-1e6]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 20, 41, 300, 541):
        assert kth_largest(rows, "x", k, few=10) == sorted(values, reverse=True)[k - 1]


def test_model_probabilities_sum_to_one(spark):
    draw = random.Random(5)
    docs = spark.createDataFrame([(text_in(draw.choice(list(SYLLABLES)), draw),) for _ in range(80)], "text string")
    known = vocabulary(count_words(docs, "text"))
    found, draw = tokens(pa.array(["ka ti mo"])), np.random.default_rng(3)
    before, place = classes(found, known)[0][found.codes][:3], np.arange(4)
    untrained = LogBilinear(known).weights
    for weights in (untrained, untrained + draw.normal(0, 0.3, len(untrained))):
        model = LogBilinear(known, weights)
        every = [(c, 0) for c in range(OWN_CLASSES)] + [(OWN_CLASSES + e, m) for e in range(ENDINGS) for m in range(MEMBERS) if known.member_noise[e, m]]
        chances = [10 ** model.log_probabilities(np.array([*before, c]), np.array([0, 0, 0, m]), place)[3] for c, m in every]
        assert {c for c, _ in every} == set(range(CLASSES)) and sum(chances) == pytest.approx(1, abs=1e-4)
    assert isinstance(known, Vocabulary) and known.tokens == 80 * 31


@pytest.mark.parametrize("common_words", [200_000, 5])
def test_scores_equal_counting_by_hand(spark, common_words):
    draw = random.Random(6)
    rows = [(i, text_in(draw.choice(list(SYLLABLES)), draw)) for i in range(120)] + [(200, None), (201, ""), (202, "Ka never-seen"), (202, "ka")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    training = docs.filter("doc_id < 100")
    counts = {"\n": 100}
    for i, text in rows[:100]:
        for word in text.split():
            counts[word] = counts.get(word, 0) + 1
    n = sum(counts.values())
    want = []
    for i, text in rows:
        own = [*(text or "").lower().split(), "\n"]
        want.append((i, len(own), sum(w in counts for w in own), n,
                     round(sum(np.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in own), 6)))
    got = score_texts(docs, training, common_words=common_words).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)


def test_context_tells_which_word_of_a_class_comes_next(spark):
    # Made-up texts of two kinds, whose words all have the same endings.
    draw = random.Random(8)
    words = {kind: [f"{kind}{i}xyz" for i in range(150)] for kind in ("p", "q")}
    texts = [" ".join(draw.choices(words["pq"[i % 2]], k=200)) for i in range(3000)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = score_texts(docs.filter("doc_id >= 2700"), docs.filter("doc_id < 2700")).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # Knowing the kind halves the words that can come next, which is worth log10(2) = 0.3 per word.
    assert (got[0] - got[1]) / got[2] > 0.1
