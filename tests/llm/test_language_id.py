import numpy as np
import pytest

from stylestream.llm import language_id

# Made-up sentences of two toy languages and one in another script.
TOY = {"aa": "bala mala sala kala tala", "oo": "xyr wyr zyr qyr vyr", "ru": "мир дом лес сад"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(TOY.items())] + [(8, None, "aa"), (9, "bala", None)]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def predict(spark, model, texts, more="score string, LANG_PRED int"):
    docs = spark.createDataFrame([(i, t, "old", 7) for i, t in enumerate(texts)], f"doc_id long, text string, {more}")
    return {r.doc_id: r for r in language_id.predict(docs, model).collect()}


def test_odd_texts_and_clashing_columns(spark, model):
    found = predict(spark, model, ["bala sala", "BALA Sala", None, "", " 12 --", "мир", "x" * 200_000, "漢字", "bala", "bala"])
    assert [found[i].lang_pred for i in range(6)] == ["aa", "aa", "und", "und", "und", "ru"]
    assert found[6].lang_pred in TOY and found[7].lang_pred in TOY
    assert found[8][3:] == found[9][3:] and all(0 <= r.score <= 1 for r in found.values())


def test_mixed_text_falls_into_spans(spark, model):
    text = f"{TOY['aa']}. {TOY['oo']} {TOY['oo']}"
    row = predict(spark, model, [text])[0]
    assert row.lang_pred == "oo"
    assert [(text[s.begin : s.end], s.lang) for s in row.lang_spans] == [(TOY["aa"], "aa"), (f"{TOY['oo']} {TOY['oo']}", "oo")]


def test_labels_are_the_best_path():
    pick = np.random.default_rng(3)
    for _ in range(60):
        scores = pick.normal(0, 3, (pick.integers(1, 6), 3))
        value = lambda path: sum(scores[i, x] - (i > 0 and path[i - 1] != x) * 2 for i, x in enumerate(path))
        best = max(value(path) for path in np.ndindex(*[3] * len(scores)))
        assert value(language_id.label_words(scores, np.zeros(len(scores), int), 2)) == pytest.approx(best)


def test_nothing_learned_and_empty_table(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert predict(spark, language_id.train(empty), ["bala"])[0].lang_pred == "und"
    assert language_id.predict(empty, model).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    both = language_id.predict_held_out(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(both) > 200 and (both.lang == both.lang_pred).mean() > 0.98
