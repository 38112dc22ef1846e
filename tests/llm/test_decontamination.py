import hashlib
import random
import re

from headway.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    """Every window of every item, sought at every word of every document."""
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            seek = words(item)
            size = min(10, len(seek))
            for i in range(len(seek) - size + 1) if seek else ():
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == seek[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item_id))
        out[doc_id] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(found))
    return out


def run(spark, tmp_path, docs, items):
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = decontamination.contaminated_documents(spark, str(tmp_path))
    return {r.doc_id: tuple(r)[1:6] for r in found.collect()}


def test_equals_brute_force(spark, tmp_path):
    draw = random.Random(5)
    letters = ["a", "B", "c3", "é", "D"]
    text = lambda n: "".join(draw.choice(letters) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(draw.choice([3, 7, 9, 10, 12, 30]))) for i in range(12)] + [(50, None), (51, "?!"), (52, ""), (53, "b é")]
    docs = [(i, text(draw.choice([0, 1, 5, 9, 10, 40, 200]))) for i in range(60)]
    docs += [(100 + i, f"{text(8)} {items[i][1].upper().replace('É', 'é')}! {text(8)}") for i in range(12)]
    docs += [(200, None), (201, ""), (202, "x " * 60000 + items[3][1])]
    assert run(spark, tmp_path, docs, items) == brute_force(docs, items)


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path / "a", [], [(1, "a b")]) == {}
    assert run(spark, tmp_path / "b", [(1, "a b")], []) == brute_force([(1, "a b")], [])


def test_filter_keeps_clean_documents(spark, tmp_path):
    leak = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "so " + leak, "s"), (2, "one two three", "s"), (3, None, None)],
                                 "doc_id bigint, text string, items string")
    kept = decontamination.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_an_item_without_an_id_still_counts(spark, tmp_path):
    found = run(spark, tmp_path, [(1, "x a b c y"), (2, "x")], [(None, "A b c")])
    assert (found[1][1], found[1][2], found[1][4]) == (3, 0, True) and not found[2][4]
