from pyspark.sql import functions as F

from headway.llm import token_rollups as t
from headway.llm.byte_bpe import encode_texts, ranks_file
from headway.llm.tables import read_table


def test_changes_add_up_and_repeat_without_effect(spark, tmp_path):
    schema = "doc_id int, source string, lang string, tokenizer string, n_tokens bigint"
    docs = lambda *rows: spark.createDataFrame(list(rows), schema)
    folder = str(tmp_path / "totals")
    first = docs((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7), (3, None, None, "v1", 7))
    assert t.totals(spark, folder).count() == 0
    assert t.commit("one", t.changes(first, None), folder)
    assert not t.commit("one", t.changes(first, None), folder)
    revised = t.changes(docs((2, "a", "en", "v1", 8), (4, "b", "de", "v2", 1)), docs((2, "a", "en", "v1", 5), (3, None, None, "v1", 14)))
    assert t.commit("two", revised.withColumn("n_docs", F.when(F.col("source").isNull(), -2).otherwise(F.col("n_docs"))), folder)
    assert sorted(tuple(r) for r in t.totals(spark, folder).collect()) == [("a", "en", "v1", 2, 18), ("b", "de", "v2", 1, 1)]


def test_an_unfinished_batch_does_not_count(spark, tmp_path):
    folder = tmp_path / "totals"
    row = spark.createDataFrame([("a", "en", "v", 1, 2)], t.TOTALS)
    row.write.parquet(f"{folder}/one.half")
    (folder / "one.half" / "_SUCCESS").unlink()
    assert t.totals(spark, str(folder)).count() == 0
    assert t.commit("one", row, str(folder)) and t.totals(spark, str(folder)).first().n_tokens == 2


def test_totals_of_a_corpus(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    expected = (encode_texts(docs, ranks_file(), ["source", "lang"]).groupBy("source", "lang")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("ids")).alias("t")))
    got = t.corpus_token_totals(spark, sf01).select("source", "lang", "n_docs", "n_tokens")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
