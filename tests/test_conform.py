import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from feeds import make_feed, members_for
from headway import jobs
from headway.functions import clean_text, pad_clock, to_bigint, to_double
from headway.operators.conform import with_conformed
from headway.schema import FEED_TABLES


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(clean_text("v"))).collect()]


def test_pad_clock_vectors(spark):
    padded = _one(spark, ["6:00:00", "006:00:00", "6:5:3", "6:00:", " 6:00:00"], pad_clock)
    assert padded == ["06:00:00", "06:00:00", "06:5:3", "06:00:", "06:00:00"]
    same = ["06:00:00", "25:10:00", "100:00:00", "-1:00:00", "6:00", "1:2:3:4", "x:00:00"]
    assert _one(spark, same, pad_clock) == same
    assert _one(spark, ["", None, "NA"], pad_clock) == [None, None, None]


def test_pad_clock_is_idempotent(spark):
    values = ["6:00:00", "006:00:00", "25:10:00", "7:5:3", "x:1:2"]
    once = _one(spark, values, pad_clock)
    assert _one(spark, once, pad_clock) == once


def test_integer_vectors(spark):
    got = _one(spark, ["3", "3.0", "1e2", "+4", "007", "x", "1,000", "3.5", " 3", "3 ", ".0"], to_bigint)
    assert got == [3, 3, 100, 4, 7, None, None, None, 3, 3, 0]


def test_real_vectors(spark):
    got = _one(spark, ["-116.75", ".5", "1d", "0x1p3", "inf", "1,5", "oops", "2.50"], to_double)
    assert got == [-116.75, 0.5, None, None, None, None, None, 2.5]


def test_null_markers(spark):
    markers = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", "  NA"]
    df = spark.createDataFrame([(m,) for m in markers + ["Na", "none", "-", "x  "]], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == [None] * len(markers) + ["Na", "none", "-", "x  "]


def test_drop_off_recovered_only_from_mislabelled_header(spark):
    members = members_for(spark, {
        1: {"stop_times.txt": "trip_id,stop_id,stop_sequence,drop_off_time"},
        2: {"stop_times.txt": "trip_id,stop_id,stop_sequence,drop_off_type,drop_off_time"},
        3: {"feed/stop_times.txt": "\ufefftrip_id, stop_id, stop_sequence, drop_off_time"},
    })
    rows = [{"feed_id": f, "trip_id": "T", "stop_sequence": "1", "drop_off_type": dt,
             "drop_off_time": dm} for f, dt, dm in [(1, None, "1"), (2, "2", "1"), (2, None, "1"),
                                                    (3, None, "3")]]
    feed = make_feed(spark, {"stop_times": rows}, members, extra={"stop_times": ("drop_off_time",)})
    got = sorted(((r.feed_id, r.drop_off_type) for r in feed.stop_times.collect()), key=repr)
    assert got == sorted([(1, 1), (2, None), (2, 2), (3, 3)], key=repr)


def test_missing_columns_become_null_and_order_follows_schema(spark):
    feed = make_feed(spark, {"trips": [{"trip_id": "T1", "direction_id": "2"}]})
    df = feed.trips
    assert df.columns == ["feed_id"] + FEED_TABLES["trips"].column_names
    row = df.collect()[0]
    assert row.direction_id == 2 and row.route_id is None


@pytest.mark.parametrize("name", list(FEED_TABLES))
def test_conformed_tables_match_expected_sql(spark, sf01, name):
    df = getattr(jobs, f"conform_{name}")(spark, sf01)
    assert_matches_sql(df, sf01, with_conformed(f"SELECT * FROM conform_{name}"))


@pytest.mark.parametrize("name", ["stop_times", "routes", "stops", "frequencies"])
def test_conformed_tables_match_on_odd_rows(spark, odd, name):
    df = getattr(jobs, f"conform_{name}")(spark, odd)
    assert_matches_sql(df, odd, with_conformed(f"SELECT * FROM conform_{name}"))
