"""Small hand-built raw feeds for tests (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from headway.operators.conform import Feed
from headway.schema import FEED_TABLES
from headway.sources.raw import MEMBERS_SCHEMA, RawFeed


def raw_table(spark: SparkSession, name: str, rows: list[dict], extra: tuple[str, ...] = ()):
    cols = ["feed_id"] + FEED_TABLES[name].column_names + list(extra)
    data = [tuple(r.get(c, 1 if c == "feed_id" else None) for c in cols) for r in rows]
    ddl = ", ".join(["feed_id bigint"] + [f"{c} string" for c in cols[1:]])
    return spark.createDataFrame(data, ddl)


def members_for(spark: SparkSession, feed_headers: dict[int, dict[str, str | None]],
                publisher: str = "pub", fetched: str = "2026-01-01 00:00:00"):
    import datetime as dt
    ts = dt.datetime.fromisoformat(fetched)
    rows = []
    for feed_id, members in feed_headers.items():
        for path, header in members.items():
            rows.append((feed_id, publisher, f"store/{publisher}/{feed_id}.zip", path, header, ts, ts))
    return spark.createDataFrame(rows, MEMBERS_SCHEMA)


# Member headers of a minimal well-formed feed, made up for the tests.
HEADERS_FOR_TESTS = {
    "agency.txt": "agency_id,agency_name", "routes.txt": "route_id,route_type",
    "stops.txt": "stop_id,stop_name", "calendar.txt": "service_id,monday",
    "trips.txt": "trip_id,route_id,service_id",
    "stop_times.txt": "trip_id,arrival_time,departure_time,stop_id,stop_sequence",
}


def make_feed(spark: SparkSession, tables: dict[str, list[dict]], members=None,
              extra: dict[str, tuple[str, ...]] | None = None) -> Feed:
    extra = extra or {}
    raw = {name: raw_table(spark, name, rows, extra.get(name, ())) for name, rows in tables.items()}
    return Feed(RawFeed(spark, raw, members))


def hand_feed(spark: SparkSession) -> Feed:
    """One agency, one service, stops A, B, C; four routes and four trips."""
    def call(trip, stop, seq, t):
        return {"trip_id": trip, "stop_id": stop, "stop_sequence": str(seq),
                "arrival_time": t, "departure_time": t}

    return make_feed(spark, {
        "agency": [{"agency_id": "AG", "agency_name": "Agency"}],
        "routes": [{"route_id": "R1", "route_long_name": "One", "route_type": "3"},
                   {"route_id": "R2", "route_long_name": "Two", "route_type": "2"},
                   {"route_id": "R3", "route_long_name": "Three", "route_type": "3"},
                   {"route_id": "R4", "route_long_name": "Four", "route_type": ""}],
        "stops": [{"stop_id": s, "stop_name": f"Stop {s}", "stop_lat": "47.0", "stop_lon": "8.0"}
                  for s in "ABC"],
        "calendar": [{"service_id": "WK", **{d: "1" for d in (
            "monday", "tuesday", "wednesday", "thursday", "friday")},
            "saturday": "0", "sunday": "0", "start_date": "20260105", "end_date": "20260109"}],
        "trips": [{"trip_id": "T1", "route_id": "R1", "service_id": "WK"},
                  {"trip_id": "T2", "route_id": "R1", "service_id": "WK"},
                  {"trip_id": "T3", "route_id": "R2", "service_id": "WK"},
                  {"trip_id": "T4", "route_id": "R4", "service_id": "WK"}],
        "stop_times": [call("T1", "A", 1, "6:00:00"), call("T1", "B", 2, "6:20:00"),
                       call("T2", "B", 1, "10:00:00"), call("T2", "A", 2, "10:20:00"),
                       call("T3", "A", 1, "23:50:00"), call("T3", "B", 2, ""),
                       call("T3", "C", 3, "25:10:00"), call("T4", "A", 1, None)],
        "frequencies": [{"trip_id": "T1", "start_time": "6:00:00", "end_time": "7:00:00",
                         "headway_secs": "600"},
                        {"trip_id": "T1", "start_time": "9:00:00", "end_time": "10:00:00",
                         "headway_secs": "1200"},
                        {"trip_id": "T3", "start_time": "23:00:00", "end_time": "24:00:00",
                         "headway_secs": "1000"}],
    })
