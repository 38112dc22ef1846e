import math
import re
import zlib
from collections import Counter

import numpy as np

from headway.llm import gru, lm_scoring
from headway.llm.tables import read_table
from headway.session import stored


def test_gradients_equal_differences(monkeypatch):
    monkeypatch.setattr(gru, "WIDTH", 4)
    draw = np.random.default_rng(0)
    w = {k: v.astype(np.float64) + draw.normal(0, 0.3, v.shape) for k, v in gru.initial(np.arange(1, 9.0), 3.0).items()}
    monkeypatch.setattr(np, "float32", np.float64)
    words, targets = draw.integers(0, 9, (2, 5, 3))
    fresh = words == 0
    state = draw.normal(size=(3, gru.HIDDEN))
    loss = lambda: gru.gradients(w, words, targets, fresh, state)[2]
    grads = gru.gradients(w, words, targets, fresh, state)[0]
    for name, table in w.items():
        at = tuple(draw.integers(0, n) for n in table.shape) if name != "embed" else (int(words[1, 1]), 2)
        table[at] += 1e-4
        up = loss()
        table[at] -= 2e-4
        assert abs((up - loss()) / 2e-4 - grads[name][at]) < 1e-5, name
        table[at] += 1e-4


def test_probabilities_sum_to_one_and_state_is_carried():
    w = gru.train(gru.initial(np.arange(130, 2, -1.0), 50.0), np.random.default_rng(1).integers(0, 129, 9000), 0)
    state = np.random.default_rng(2).normal(size=(1, gru.HIDDEN)).astype(np.float32)
    logs, _ = gru.log_probability(w, np.repeat(state, 129, 0), np.arange(129))
    assert abs(np.exp(logs.astype(float)).sum() - 1) < 1e-3
    text = np.random.default_rng(3).integers(1, 129, 500)
    texts, sizes = np.concatenate([text, [0], text[:7], [0]]), np.array([501, 8])
    assert np.allclose(gru.score(w, texts, sizes, 0, steps=9), gru.score(w, texts, sizes, 0, steps=600), rtol=1e-4)


def test_base_equals_plain_counts_and_model_is_better(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    texts = {r.doc_id: re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in docs.select("doc_id", "text").collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", t) + [None] for i, t in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    seen = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total = sum(seen.values())
    rows = lm_scoring.document_scores(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(w in seen for w in own)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own), rel_tol=1e-9)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_rare_words_join_their_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TABLE_WORDS", 3)
    docs = spark.createDataFrame([(1, "a a a B c", 1.0), (1, "a a a B c", 1.0), (2, None, None), (3, "", None), (4, "new a", None)],
                                 "doc_id int, text string, score double")
    rows = lm_scoring.score_texts(docs, docs.where("doc_id < 4"), ["doc_id", "score"]).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in rows) == [(1, 6, 6), (1, 6, 6), (2, 1, 1), (3, 1, 1), (4, 3, 2)]
    seen = {"a": 6, "b": 2, "c": 2, None: 4}
    expected = sum(math.log10((seen[w] + 1) / (14 + 4 + 1)) for w in ("a", "a", "a", "b", "c", None))
    assert all(math.isclose(r.base_score, expected) for r in rows if r.doc_id == 1)


def test_network_learns_from_every_training_text(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(lm_scoring, "stored", lambda df, name: written.setdefault(name, stored(df, name)))
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('a b ', id % 7) AS text")
    lm_scoring.score_texts(docs.limit(1), docs, ["doc_id"])
    assert written["training-words"].count() == 5000


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert lm_scoring.score_texts(empty, empty, ["doc_id"]).count() == 0
    one = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    assert [math.isfinite(r.score) for r in lm_scoring.score_texts(one, empty, ["doc_id"]).collect()] == [True]
