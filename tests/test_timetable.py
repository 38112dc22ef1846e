import pytest

from compare import assert_matches_sql
from feeds import hand_feed, make_feed
from headway import jobs
from headway.operators import fares, feeds, timetable
from headway.operators.conform import open_feed, with_conformed

ORACLES = [
    (timetable, "stop_segments"), (timetable, "trip_durations"), (timetable, "stop_headways"),
    (timetable, "departures_per_stop_hour"), (timetable, "stop_first_last_departure"),
    (timetable, "expand_frequency_departures"), (timetable, "service_hours_per_route"),
    (timetable, "block_chains"),
     (fares, "route_fares"),
    (fares, "fare_zone_pairs"),
    (timetable, "check_stop_time_order"),
    (timetable, "vehicles_in_service"),
    (feeds, "feed_summary"),
]


@pytest.mark.parametrize("module,name", ORACLES, ids=[n for _, n in ORACLES])
def test_jobs_match_expected_sql(spark, sf01, module, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_matches_sql(df, sf01, with_conformed(getattr(module, name.upper() + "_SQL")))


def _calls(trip, stops_and_times):
    return [{"trip_id": trip, "stop_id": s, "stop_sequence": str(i + 1), "arrival_time": a,
             "departure_time": d} for i, (s, a, d) in enumerate(stops_and_times)]


def test_stop_time_order_flags(spark):
    feed = make_feed(spark, {"stop_times": _calls("T", [
        ("A", "6:00:00", "6:01:00"), ("B", "6:10:00", "6:05:00"), ("C", "6:03:00", "6:04:00"),
        ("D", None, None), ("E", "6:02:00", "6:02:00")])})
    got = sorted((r.stop_sequence, r.problem) for r in timetable.check_stop_time_order(feed).collect())
    assert got == [(2, "departure_before_arrival"), (3, "time_decreases"), (5, "time_decreases")]


def test_interpolation_between_timed_calls(spark):
    feed = make_feed(spark, {"stop_times": _calls("T", [
        (None, None, None), ("A", "6:00:00", "6:00:00"), ("B", None, None), ("C", None, None),
        ("D", "6:10:00", "6:11:00"), ("E", None, None)])})
    rows = sorted(timetable.interpolate_stop_times(feed).collect(), key=lambda r: r.stop_sequence)
    assert [(r.arrival_secs, r.interpolated) for r in rows] == [
        (None, False), (21600, False), (21800, True), (22000, True), (22200, False), (None, False)]


def test_vehicles_in_service_peak(spark):
    feed = make_feed(spark, {
        "trips": [{"trip_id": t, "service_id": "S"} for t in ("T1", "T2", "T3")],
        "stop_times": _calls("T1", [("A", "6:00:00", "6:00:00"), ("B", "7:00:00", "7:00:00")])
        + _calls("T2", [("A", "6:30:00", "6:30:00"), ("B", "7:30:00", "7:30:00")])
        + _calls("T3", [("A", "7:00:00", "7:00:00"), ("B", "7:10:00", "7:10:00")])})
    row = timetable.vehicles_in_service(feed).collect()[0]
    assert (row.peak_trips, row.peak_start_secs) == (2, 6 * 3600 + 1800)


def test_frequency_overlaps_match_brute_force(spark, sf01):
    feed = open_feed(spark, sf01)
    got = {tuple(r) for r in timetable.frequency_window_overlaps(feed).collect()}
    rows = [r for r in feed.frequencies.dropDuplicates().collect()]
    def secs(t):
        try:
            h, m, s = t.split(":")
            return int(h) * 3600 + int(m) * 60 + int(s)
        except (AttributeError, ValueError):
            return None

    windows = {}
    for r in rows:
        s, e = secs(r.start_time), secs(r.end_time)
        if s is not None and e is not None and s < e:
            windows.setdefault((r.feed_id, r.trip_id), set()).add((s, e, r.headway_secs))
    want = set()
    for (f, t), ws in windows.items():
        ws = sorted(ws, key=lambda w: (w[0], w[1], -2 ** 62 if w[2] is None else w[2]))
        for i, a in enumerate(ws):
            for b in ws[i + 1:]:
                if a[0] < b[1] and b[0] < a[1]:
                    want.add((f, t, a[0], a[1], b[0], b[1], a[0] == b[0] and a[1] == b[1]))
    assert got == want


def test_calls_with_few_columns_are_distinct_in_them(spark):
    """The network needs stops and their order only, so a call listed with two headsigns is one."""
    call = {"trip_id": "T1", "stop_id": "A", "stop_sequence": "1"}
    feed = make_feed(spark, {"stop_times": [{**call, "stop_headsign": h} for h in ("X", "Y")]})
    found = timetable.trip_calls(feed, columns=["stop_sequence", "stop_id"])
    assert [tuple(r) for r in found.collect()] == [(1, "T1", 1, "A", False, False)]
