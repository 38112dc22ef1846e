from feeds import hand_feed
from headway.operators import schedule, sketches


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_hand_feed_trips_per_route(spark):
    got = _rows(schedule.trips_per_route(hand_feed(spark)), "route_id", "route_type", "num_trips")
    assert got == [("R1", "Bus", 2), ("R2", "Rail", 1), ("R3", "Bus", 0)]


def test_hand_feed_busiest_stops(spark):
    got = _rows(schedule.busiest_stops(hand_feed(spark)), "stop_id", "scheduled_stops")
    assert got == [("A", 4), ("B", 3), ("C", 1)]


def test_hand_feed_stops_per_route(spark):
    got = _rows(schedule.stops_per_route(hand_feed(spark)), "route_id", "stops_served")
    assert got == [("R2", 3), ("R1", 2), ("R4", 1)]


def test_hand_feed_route_service_span(spark):
    got = _rows(schedule.route_service_span(hand_feed(spark)), "route_id", "first_departure",
                "last_arrival")
    assert got == [("R4", None, None), ("R1", "06:00:00", "10:20:00"), ("R2", "23:50:00", "25:10:00")]


def test_hand_feed_route_avg_headway(spark):
    got = _rows(schedule.route_avg_headway(hand_feed(spark)), "route_id", "avg_headway_minutes")
    assert got == [("R1", 15.0), ("R2", 16.7)]


def test_sketches_of_few_stops_are_small_and_exact(spark, capsys):
    found = sketches.approx_stops_per_route(hand_feed(spark))
    assert {r.route_id: r.stops_served for r in found.collect()} == {"R1": 2, "R2": 3, "R4": 1}
    found.explain()
    assert "hll_sketch_agg" in capsys.readouterr().out  # a sketch that grows with its stops
