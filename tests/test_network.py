"""Network jobs and value parsing on small feeds made up for the tests."""
from headway.functions.values import to_bigint


def test_large_whole_numbers_keep_their_digits(spark):
    texts = {"9.21e18": 9210000000000000000, "9007199254740993.0": 9007199254740993, "9223372036854775808.0": None,
             "3.0": 3, "3.5": None, "1e-30": None, "-9223372036854775808.0": -9223372036854775808}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_bigint("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
