import pytest

from compare import assert_matches_sql
from feeds import hand_feed, make_feed, members_for
from headway import jobs
from headway.operators import quality
from headway.operators.conform import with_conformed

CHECKS = ["check_primary_keys", "check_not_null", "check_domains", "check_clock_format",
          "audit_foreign_keys", "table_row_counts", "check_required_files", "feed_violations",
          "unused_entities"]

HEADERS = {
    "agency.txt": "agency_id,agency_name", "routes.txt": "route_id,route_type",
    "stops.txt": "stop_id,stop_name", "calendar.txt": "service_id,monday",
    "trips.txt": "trip_id,route_id,service_id",
    "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence",
}


@pytest.mark.parametrize("name", CHECKS)
def test_checks_match_expected_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_matches_sql(df, sf01, with_conformed(getattr(quality, name.upper() + "_SQL")))


@pytest.mark.parametrize("name", ["check_primary_keys", "feed_violations", "check_required_files"])
def test_checks_match_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, with_conformed(getattr(quality, name.upper() + "_SQL")))


def test_clean_hand_feed_has_no_violations(spark):
    feed = hand_feed(spark)
    feed.raw._members = members_for(spark, {1: HEADERS})
    rows = quality.feed_violations(feed).collect()
    assert [(r.table_name, r.rule, r.columns) for r in rows] == []


def _violations(spark, tables, headers=None):
    feed = make_feed(spark, tables, members_for(spark, {1: headers or HEADERS}))
    return sorted((r.table_name, r.rule, r.columns, r.n_rows)
                  for r in quality.feed_violations(feed).collect())


def test_injected_faults_are_reported(spark):
    # Deliberately broken rows, made up for the test: one fault per rule.
    base = {"agency": [{"agency_name": "A"}], "calendar": [{"service_id": "S", "monday": "2",
            **{d: "0" for d in ("tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")}}],
            "routes": [{"route_id": "R", "route_type": "700"}],
            "stops": [{"stop_id": "A", "stop_name": "NA"}],
            "trips": [{"trip_id": "T", "route_id": "R", "service_id": "S", "direction_id": "2"}],
            "stop_times": [{"trip_id": "T", "stop_id": "A", "stop_sequence": "1"},
                           {"trip_id": "T", "stop_id": "A", "stop_sequence": "1.0"},
                           {"trip_id": "T", "stop_id": "A", "stop_sequence": "x"},
                           {"trip_id": "T", "stop_id": "A", "stop_sequence": "2",
                            "arrival_time": "x:15:00"}],
            "frequencies": [{"trip_id": "T", "start_time": "6:00:00"},
                            {"trip_id": "T", "start_time": "06:00:00"}],
            "fare_rules": [{"fare_id": "F"}, {"fare_id": "F"}]}
    got = _violations(spark, base)
    assert got == sorted([
        ("calendar", "domain", "monday", 1),
        ("fare_rules", "foreign_key", "fare_id", 2),
        ("frequencies", "primary_key", "trip_id,start_time", 2),
        ("routes", "foreign_key", "route_type", 1),
        ("stop_times", "clock", "arrival_time", 1),
        ("stop_times", "not_null", "stop_sequence", 1),
        ("stop_times", "primary_key", "trip_id,stop_sequence", 2),
        ("stops", "not_null", "stop_name", 1),
        ("trips", "domain", "direction_id", 1),
    ])


def test_missing_member_and_column(spark):
    headers = dict(HEADERS)
    del headers["calendar.txt"]
    headers["stop_times.txt"] = "trip_id,stop_id,stop_sequence,departure_time"
    headers["shapes.txt"] = None
    feed = make_feed(spark, {}, members_for(spark, {1: headers}))
    got = sorted((r.table_name, r.problem, r.column_name or "")
                 for r in quality.check_required_files(feed).collect())
    assert got == [("calendar", "missing_member", ""), ("shapes", "empty_member", ""),
                   ("stop_times", "missing_column", "arrival_time")]
