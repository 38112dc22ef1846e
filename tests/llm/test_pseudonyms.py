import random

from pyspark.sql import functions as F

from headway.llm import pseudonyms as p

# Numbers, dates and addresses made up for the test.
VALUES = ["4111111111111111", "4111 1111 1111 1111", "4111111111111112", "+1 (017) 555-7713", "2024-02-29", "2023-02-30",
          "078-05-1120", "144.137.247.239", "300.1.1.1"]


def test_permutation_and_its_inverse(spark):
    size = lambda n: F.lit(n).cast("bigint")
    x = spark.range(189 * 7).withColumn("y", p.permute(F.col("id"), size(189), size(7), "k", "t"))
    x = x.withColumn("z", p.permute(F.col("y"), size(189), size(7), "k", "t", back=True))
    rows = x.collect()
    assert {r.y for r in rows} == {r.id for r in rows} and all(r.z == r.id for r in rows)
    assert sum(r.y == r.id for r in rows) < 20


def test_formats_are_kept_and_values_linked(spark):
    rows = spark.createDataFrame([(v,) for v in VALUES], "v string").withColumn("new", p.pseudonym(F.col("v"), "key"))
    rows = rows.withColumn("old", p.pseudonym(F.col("new"), "key", back=True)).collect()
    got = {r.v: r.new for r in rows}
    assert all(r.old == r.v for r in rows)
    assert all(len(a) == len(b) or "." in a for a, b in got.items())
    assert got["4111 1111 1111 1111"].replace(" ", "") == got["4111111111111111"] != "4111111111111111"
    for fails in ("4111111111111112", "2023-02-30", "300.1.1.1"):
        assert got[fails] == fails
    assert got["+1 (017) 555-7713"].startswith("+1 (") and got["+1 (017) 555-7713"] != "+1 (017) 555-7713"


def test_texts(spark):
    texts = [None, "", "no data, version 2.0.", "é call +1 (017) 555-7713, or mail bé.55@mail9.example.com on 2024-02-29", "ip 144.137.247.239.",
             "same +1 (017) 555-7713", "a" * 200000, "1" * 50]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_replaced string")
    rows = {r.doc_id: r for r in p.pseudonymize(docs, "key", ["doc_id", "n_replaced"]).collect()}
    assert all(rows[i].text == texts[i] and rows[i].n_replaced == 0 for i in (0, 1, 2, 6, 7))
    assert [rows[i].n_replaced for i in (3, 4, 5)] == [3, 1, 1]
    assert "bé.55" not in rows[3].text and rows[3].text.startswith("é call +1 (")
    assert rows[5].text.removeprefix("same ") in rows[3].text


def test_cards_beside_other_numbers(spark):
    # Card numbers and their neighbours made up for the test.
    card = "4111111111111111"
    texts = [f"{card} 123", "4111 1111 1111 1111 12/27", f"{card} 97.51.17.173", f"12 {card}", f"{card} {card} 7", f"{card} 2024-02-29"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in p.pseudonymize(docs, "key", ["doc_id"]).collect()}
    new = rows[0].text.removesuffix(" 123")
    assert new != card and len(new) == 16
    assert rows[1].text.replace(" ", "") == f"{new}12/27"
    assert rows[2].text.startswith(f"{new} ") and "97.51.17.173" not in rows[2].text
    assert (rows[3].text, rows[4].text) == (f"12 {new}", f"{new} {new} 7")
    assert rows[5].text.startswith(f"{new} ") and "2024-02-29" not in rows[5].text


def test_phone_and_date_forms(spark):
    # Phone numbers and dates made up for the test.
    values = ["(555) 123-4567", "555-123-4567", "+44 20 7946 0958", "+33 6 12 34 56 78", "+34 612 345 678", "+49 30 901820",
              "06 12 34 56 78", "030 901820", "020 7946 0958", "612 345 678", "12/03/1990", "03.12.1990", "3.12.1990"]
    docs = spark.createDataFrame([(i, f"call on {v}, then") for i, v in enumerate(values)] + [(99, "4111 0111 1111 1112 on 31.02.1990")],
                                 "doc_id int, text string")
    new = p.pseudonymize(docs, "key", ["doc_id"]).withColumn("value", F.regexp_extract("text", "^call on (.*), then$", 1))
    rows = {r.doc_id: r for r in new.withColumn("old", p.pseudonym(F.col("value"), "key", back=True)).collect()}
    for i, v in enumerate(values):
        assert rows[i].value != v and rows[i].n_replaced == 1, v
        assert [c for c in rows[i].value if not c.isdigit()] == [c for c in v if not c.isdigit()], v
        assert v == "3.12.1990" or rows[i].old == v, (v, rows[i])
    assert rows[99].text.endswith("31.02.1990")


def test_amounts_and_tables_of_numbers_stay(spark):
    # Amounts and measurements made up for the test.
    draw = random.Random(4)
    texts = ["It cost 750 000 000 euros in 2019.", "from 612 345 678 to 998 001 002 units", " ".join(str(draw.randint(10, 99)) for _ in range(200)),
             "\n".join(" ".join(str(draw.randint(100, 999)) for _ in range(6)) for _ in range(50)), "years 1990 1991 1992 1993 1994 1995"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in p.pseudonymize(docs, "key", ["doc_id"]).collect()}
    assert [rows[i].text for i in range(len(texts))] == texts


def test_key_is_drawn_or_taken_from_the_session(spark, tmp_path):
    spark.createDataFrame([(1, "card 4111 1111 1111 1111")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    new = lambda: p.pseudonymized_documents(spark, str(tmp_path)).first().text
    assert new() != new()
    spark.conf.set(p.KEY, "made up for the test")
    try:
        assert new() == new()
    finally:
        spark.conf.unset(p.KEY)
