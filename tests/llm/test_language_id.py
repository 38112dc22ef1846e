import numpy as np
from pyspark.sql import functions as F

from headway.llm import language_id
from headway.llm.tables import read_table


def docs_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")


# Short sentences made up for the test.
SENTENCES = {"en": "the cat sat on the mat with another hat", "de": "der hund und die katze schliefen auf dem dach",
             "fr": "le chien et le chat dorment sous une chaise"}


def test_learns_languages_and_handles_odd_texts(spark):
    rows = [(i, " ".join(s.split()[i % 4:]), lang, "x") for i in range(12) for lang, s in SENTENCES.items()]
    rows += [(90, None, "en", None), (91, "the cat", None, None)]
    model = language_id.fit_language_model(docs_of(spark, rows))
    assert model.languages == ["de", "en", "fr"]
    odd = [(1, None, None, "a"), (2, "", None, "a"), (3, "12 !? \U0001f600", None, "a"), (4, "The Cat " * 30000, None, "a"),
           (5, "die katze", "xx", "a"), (5, "die katze", "xx", "a"), (6, "  une\nchaise ", None, None)]
    found = language_id.identify_languages(docs_of(spark, odd), model, ["doc_id", "score"])
    assert found.columns == ["doc_id", "lang_pred", "score"]
    got = sorted((r.doc_id, r.lang_pred) for r in found.collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de"), (6, "fr")]
    assert all(0 <= r.score <= 1 for r in found.collect())


def test_scores_equal_a_plain_naive_bayes(spark):
    model = language_id.LanguageModel(["a", "b"], np.zeros(2), np.vstack(
        [np.random.default_rng(1).normal(size=(language_id.BUCKETS, 2)), np.zeros((1, 2))]).astype(np.float32))
    texts = ["Ab, c", "x", "été là", "aa  bb"]

    def grams(text):
        text = " " + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split()) + " "
        return [text[i:i + 2] for i in range(len(text) - 1)] + [
            text[i:i + 3] for i in range(len(text) - 2) if text[i + 1] != " "]

    def bucket(gram):
        a, b, *c = map(ord, gram)
        pair = (a * 0x9E3779B1 + b * 0x85EBCA6B) % 2**32
        return ((pair ^ pair >> 15) * 0xC2B2AE35 + c[0] * 0x27D4EB2F) % 2**32 >> 16 if c else pair >> 16

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in language_id.identify_languages(docs, model, ["doc_id"]).collect():
        total = sum(model.log_prob[bucket(g)].astype(float) for g in grams(texts[r.doc_id]))
        odds = np.exp(total - total.max())
        assert r.lang_pred == model.languages[int(total.argmax())]
        assert abs(r.score - odds.max() / odds.sum()) < 1e-4


def test_nothing_to_learn_from(spark):
    empty = docs_of(spark, [])
    model = language_id.fit_language_model(empty)
    assert language_id.identify_languages(empty, model, ["doc_id"]).count() == 0
    one = docs_of(spark, [(1, "text", None, None)])
    assert [r.lang_pred for r in language_id.identify_languages(one, model, []).collect()] == ["und"]


def test_held_out_accuracy_and_filter(spark, sf01):
    found = language_id.document_languages(spark, sf01)
    docs = read_table(spark, sf01, "documents")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert found.count() == docs.count()
    mixed = docs.unionByName(docs.limit(1).select(F.lit(-1).cast("bigint").alias("doc_id"), F.lit("42 %").alias("text"),
                                                  "lang", "source", "n_chars"))
    kept = language_id.known_language(spark, mixed, sf01)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_texts_unlike_all_languages_are_unknown(spark):
    rows = [(i, f"{s} " * 3000, lang, "x") for i, (lang, s) in enumerate(SENTENCES.items())]
    model = language_id.fit_language_model(docs_of(spark, rows))
    odd = [(1, SENTENCES["en"], None, None), (2, "the zebra", None, None), (3, "zqxw vkjq " * 20, None, None), (4, "ещё этих мягких булок", None, None)]
    found = language_id.identify_languages(docs_of(spark, odd), model, ["doc_id"], unknown=language_id.UNKNOWN)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "en", 3: "und", 4: "und"}
