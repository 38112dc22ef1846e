import random

from headway.llm import near_duplicates as nd


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(docs):
    sets = {i: shingles(t) for i, t in docs}
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    distinct = set(sets.values()) - {frozenset()}
    links = {s: {x for x in distinct if x != s and alike(s, x)} for s in distinct}
    label = {s: min(i for i, x in sets.items() if x == s) for s in distinct}
    for _ in range(len(distinct)):
        for s in distinct:
            for x in links[s]:
                label[s] = label[x] = min(label[s], label[x])
    return {i: (label[s], len(links[s]), sum(x == s for x in sets.values())) if s else (i, 0, 1) for i, s in sets.items()}


def corpus(seed=1):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    docs = []
    for _ in range(12):
        text = [word() for _ in range(draw.choice([3, 6, 30, 80]))]
        for _ in range(draw.choice([1, 2, 12])):
            own = list(text)
            for _ in range(draw.choice([0, 0, 1, 2])):
                own[draw.randrange(len(own))] = word()
            docs.append(" ".join(own))
    passage = " ".join(word() for _ in range(20))
    docs += [f"{passage} {' '.join(word() for _ in range(20))}" for _ in range(30)]
    return list(enumerate(docs)) + [(900, None), (901, ""), (902, " \n"), (903, "A b"), (904, "a  B")]


def run(spark, docs):
    rows = nd.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_equals_brute_force(spark):
    docs = corpus()
    assert run(spark, docs + docs[:3]) == brute_force(docs)


def test_split_buckets_and_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL", 5)
    docs = corpus(4)
    assert run(spark, docs) == brute_force(docs)


def test_one_of_each_class_stays(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(3, text, "x"), (1, text, "x"), (2, "other words", None), (4, None, None), (5, None, None)],
                                 "doc_id bigint, text string, class_id string")
    kept = nd.one_of_each_class(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]


def test_empty_table(spark):
    assert run(spark, []) == {}
