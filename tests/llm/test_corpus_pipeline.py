import corpus_pipeline
from headway.llm.tables import read_table

# Texts, a credential among them, made up for the test.
ENGLISH = "the committee met on monday morning to discuss the new bridge over the river and agreed on a plan for number"
LEAKED = "which of the following planets has the largest number of known moons today"
SECRET = "please keep this line out of sight password = hunter2hunter2 and tell nobody"


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = corpus_pipeline.run(spark, sf001)
    assert found.columns == [*docs.columns, "ids"]
    assert 0 < found.count() <= docs.count()
    assert found.where("size(ids) = 0").count() == 0


def run(spark, folder, rows, items):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, __text string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.run(spark, str(folder)).collect())


def test_missing_and_repeated_ids_lose_nothing_and_hide_nothing(spark, tmp_path):
    word = lambda i: "abcdefghij"[i] * 3
    clean = [f"{ENGLISH} {word(i)}, {word(i + 1)} {word(i)} {' '.join(reversed(ENGLISH.split()))} {word(i)}" for i in range(3)]
    distinct = [" ".join(w for j, w in enumerate(ENGLISH.split()) if j % 5 != i) for i in range(4)]
    taught = f"{ENGLISH} " * 3000
    rows = [(1, clean[0]), (1, clean[0]), (1, clean[0]), (2, clean[0] + " end"), (None, clean[0]),  # one document
            (3, distinct[0]), (3, distinct[1]), (None, distinct[2]), (None, distinct[2]), (None, distinct[3]),
            (4, f"{distinct[0]} {LEAKED}"), (None, f"{LEAKED} {distinct[1]}"), (None, SECRET), (5, SECRET + " at all times here"),
            (10, taught), (6, None), (7, ""), (8, "12 + 30 = 42"), (9, "Съешь же ещё этих мягких французских булок, да выпей чаю")]
    found = run(spark, tmp_path, [(i, t, "en" if t and t[0].isascii() and t[0].isalpha() else None, "s", len(t or ""), "x") for i, t in rows],
                [(None, LEAKED), (1, "something else that no document of this small corpus holds at all")])
    hidden = "please keep this line out of sight [secret] and tell nobody"
    assert found == sorted([(1, clean[0]), (3, distinct[0]), (3, distinct[1]), (0, distinct[2]), (0, distinct[3]),
                            (0, hidden), (5, hidden + " at all times here"), (10, taught)])


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
