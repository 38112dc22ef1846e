import random
import re

from headway.llm import quality_rules as q
from headway.llm.tables import read_table


def base(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
            len(words) < 20 or 100 * len(hit) > 30 * len(words))


def test_counts_equal_brute_force(spark):
    draw = random.Random(4)
    parts = ["a", "Bé", "c!", " ", "  ", "\n", "\t", "#", "x y z\n", "\x0b", "\U0001f600", "\x1c", "7", "one two three four five six seven eight nine\n"]
    texts = [None, "", " ", "\n\n", "a b c d e f g h", "a a a a a a a a a a", "word " * 20000]
    texts += ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    rows = q.judge(docs, q.language_references(docs), ["doc_id", "lang"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id != 6:
            assert tuple(r)[2:8] == base(texts[r.doc_id]), repr(texts[r.doc_id])
        assert r.kept == (not r.base_failed)


def test_keeps_prose_and_rejects_noise(spark, sf01):
    labels = read_table(spark, sf01, "labels")
    rows = q.document_quality(spark, sf01).join(labels, "doc_id").where("not base_failed").collect()
    assert all(r.kept for r in rows if r.quality == 1)
    noise = [r.kept for r in rows if r.quality == 0]
    assert noise and sum(noise) < 0.3 * len(noise)


def test_distance(spark):
    from pyspark.sql import functions as F
    a, b, c = (F.array(*map(F.lit, x)) for x in ([1.0, 0.0], [0.0, 1.0], [0.5, 0.5]))
    same, far, half = spark.range(1).select(q.distance(a, a), q.distance(a, b), q.distance(a, c)).first()
    assert (same, far) == (0, 1) and 0 < half < 1
