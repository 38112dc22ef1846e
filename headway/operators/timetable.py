"""Trip-level timetable analytics over conformed stop times.

Most jobs here look at the calls of one trip in ``stop_sequence`` order. The
shared building block :func:`trip_calls` hash-partitions distinct calls by
(feed_id, trip_id) once; deduplication, every per-trip window and every
per-trip aggregate after it reuse that partitioning, so a job pays one
shuffle of the call table. A trip is a bounded group (its calls), so per-trip
windows never hold an unbounded group; hot *stops* only ever appear as
grouping keys of partial aggregates.

Clock seconds: a conformed time of exactly three integer parts ``h:m:s`` is
``3600h + 60m + s``; anything else is unknown (null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import clock_seconds, format_clock
from headway.operators.conform import Feed

FEED = "feed_id"
TRIP = [FEED, "trip_id"]


def trip_calls(feed: Feed, trips: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Distinct stop_times rows with clock seconds and per-trip sequence flags.

    Adds ``arr_secs``, ``dep_secs``, ``seq_null`` (the trip has a call with a
    null stop_sequence) and ``seq_repeated`` (two distinct rows of the trip
    share a stop_sequence). ``trips`` (feed_id, trip_id) restricts the calls to
    those of some trips. With ``columns``, stop_sequence among them, only these
    are moved and kept beside the trip, and rows that agree in them are one.
    """
    calls = feed.stop_times if trips is None else feed.stop_times.join(trips, TRIP, "left_semi")
    if columns:
        calls = calls.select(*TRIP, *columns)
    calls = calls.repartition(FEED, "trip_id").dropDuplicates()
    per_trip = Window.partitionBy(*TRIP)
    clocks = {"arr_secs": "arrival_time", "dep_secs": "departure_time"}
    return (calls
            .withColumns({secs: clock_seconds(c) for secs, c in clocks.items() if c in calls.columns})
            .withColumn("seq_null", F.max(F.col("stop_sequence").isNull()).over(per_trip))
            .withColumn("seq_repeated",
                        F.count(F.lit(1)).over(per_trip)
                        != F.size(F.collect_set("stop_sequence").over(per_trip))
                        + F.count_if(F.col("stop_sequence").isNull()).over(per_trip)))


def clean_trip_calls(feed: Feed) -> DataFrame:
    """Calls of trips whose stop_sequence values are all present and distinct."""
    return trip_calls(feed).where(~F.col("seq_null") & ~F.col("seq_repeated"))


def segments(feed: Feed) -> DataFrame:
    """Consecutive call pairs of clean trips, one row per occurrence.

    Columns: feed_id, trip_id, from_stop_id, to_stop_id, from_sequence,
    run_secs (next arrival, else departure, minus this departure, else arrival).
    """
    order = Window.partitionBy(*TRIP).orderBy("stop_sequence")
    calls = clean_trip_calls(feed)
    return (calls
            .withColumn("to_stop_id", F.lead("stop_id").over(order))
            .withColumn("next_sequence", F.lead("stop_sequence").over(order))
            .withColumn("next_secs", F.lead(F.coalesce("arr_secs", "dep_secs")).over(order))
            .where(F.col("next_sequence").isNotNull())
            .select(FEED, "trip_id", F.col("stop_id").alias("from_stop_id"), "to_stop_id",
                    F.col("stop_sequence").alias("from_sequence"),
                    (F.col("next_secs") - F.coalesce("dep_secs", "arr_secs")).alias("run_secs")))


def stop_segments(feed: Feed) -> DataFrame:
    """Scheduled run times between consecutive stops, aggregated per stop pair."""
    return (segments(feed)
            .groupBy(FEED, "from_stop_id", "to_stop_id")
            .agg(F.count(F.lit(1)).alias("n_segments"),
                 F.count("run_secs").alias("n_timed"),
                 F.min("run_secs").alias("min_run_secs"),
                 F.max("run_secs").alias("max_run_secs"),
                 F.avg("run_secs").alias("mean_run_secs")))


def check_stop_time_order(feed: Feed) -> DataFrame:
    """Calls whose times run backwards.

    ``departure_before_arrival``: both known and departure < arrival.
    ``time_decreases``: the call's first known time is earlier than the last
    known time of the nearest earlier call of the trip that has one. Trips
    with a repeated stop_sequence are skipped; null sequences are ignored.
    """
    calls = trip_calls(feed).where(F.col("stop_sequence").isNotNull() & ~F.col("seq_repeated"))
    earlier = (Window.partitionBy(*TRIP).orderBy("stop_sequence")
               .rowsBetween(Window.unboundedPreceding, -1))
    last_known = F.last(F.coalesce("dep_secs", "arr_secs"), ignorenulls=True).over(earlier)
    flagged = (calls.withColumn("prev_secs", last_known)
               .withColumn("first_secs", F.coalesce("arr_secs", "dep_secs")))
    before = flagged.where(F.col("dep_secs") < F.col("arr_secs")).select(
        FEED, "trip_id", "stop_sequence", F.lit("departure_before_arrival").alias("problem"))
    decreases = flagged.where(F.col("first_secs") < F.col("prev_secs")).select(
        FEED, "trip_id", "stop_sequence", F.lit("time_decreases").alias("problem"))
    return before.unionByName(decreases).distinct()


def trip_times(feed: Feed) -> DataFrame:
    """Scheduled start and end of every trip from its first and last call.

    Over distinct calls with a non-null stop_sequence: start is the departure
    of the least sequence, end the arrival of the greatest (smallest and
    largest values if several rows share it). Columns: feed_id, trip_id,
    n_calls, start_secs, end_secs, duration_secs.
    """
    calls = (feed.stop_times.where(F.col("stop_sequence").isNotNull())
             .select(FEED, "trip_id", "stop_sequence",
                     clock_seconds("departure_time").alias("dep"),
                     clock_seconds("arrival_time").alias("arr"))
             .repartition(FEED, "trip_id"))
    per_call = (calls.groupBy(FEED, "trip_id", "stop_sequence")
                .agg(F.min("dep").alias("dep"), F.max("arr").alias("arr")))
    return (per_call.groupBy(FEED, "trip_id")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.min_by("dep", "stop_sequence").alias("start_secs"),
                 F.max_by("arr", "stop_sequence").alias("end_secs"))
            .withColumn("duration_secs", F.col("end_secs") - F.col("start_secs")))


def trip_durations(feed: Feed) -> DataFrame:
    """Scheduled start, end and duration of every trip with at least one call."""
    return trip_times(feed)


def _trip_keys(feed: Feed, *cols: str) -> DataFrame:
    return feed.trips.select(FEED, "trip_id", *cols).distinct()


def service_hours_per_route(feed: Feed) -> DataFrame:
    """Scheduled revenue hours per route and service from trip durations.

    Every distinct (trip, route, service) counts as a trip; only known,
    non-negative durations add hours.
    """
    trips = _trip_keys(feed, "route_id", "service_id").where(
        F.col("route_id").isNotNull() & F.col("service_id").isNotNull())
    times = trip_times(feed).select(FEED, "trip_id", "duration_secs")
    counted = F.when(F.col("duration_secs") >= 0, F.col("duration_secs"))
    return (trips.join(times, TRIP, "left")
            .groupBy(FEED, "route_id", "service_id")
            .agg(F.count_distinct("trip_id").alias("n_trips"),
                 (F.coalesce(F.sum(counted), F.lit(0)) / 3600.0).alias("service_hours")))


def vehicles_in_service(feed: Feed) -> DataFrame:
    """Peak number of trips running at once per service, and when the peak starts.

    A sweep over start (+1) and end (-1) events: events are first summed per
    instant (a partial aggregate), then a running sum over the distinct
    instants of one service gives the number of trips running from each one.
    """
    trips = _trip_keys(feed, "service_id")
    times = trip_times(feed).where(
        F.col("start_secs").isNotNull() & F.col("end_secs").isNotNull()
        & (F.col("start_secs") <= F.col("end_secs")))
    spans = trips.join(times, TRIP)
    events = (spans.select(FEED, "service_id", F.explode(F.array(
        F.struct(F.col("start_secs").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("end_secs").alias("t"), F.lit(-1).alias("d")))).alias("e"))
        .groupBy(FEED, "service_id", F.col("e.t").alias("t")).agg(F.sum("e.d").alias("d")))
    order = Window.partitionBy(FEED, "service_id").orderBy("t").rowsBetween(
        Window.unboundedPreceding, 0)
    running = events.withColumn("running", F.sum("d").over(order))
    # The greatest (running, -t) picks the highest count at its earliest instant.
    peak = F.max(F.struct(F.col("running").alias("r"), (-F.col("t")).alias("neg_t")))
    return (running.groupBy(FEED, "service_id").agg(peak.alias("peak"))
            .select(FEED, "service_id", F.col("peak.r").cast("bigint").alias("peak_trips"),
                    (-F.col("peak.neg_t")).cast("bigint").alias("peak_start_secs")))


def block_chains(feed: Feed) -> DataFrame:
    """Trips of each vehicle block in start order, with layovers between them."""
    trips = _trip_keys(feed, "block_id", "service_id").where(F.col("block_id").isNotNull())
    times = trip_times(feed).where(F.col("start_secs").isNotNull()).select(
        FEED, "trip_id", "start_secs", "end_secs")
    order = Window.partitionBy(FEED, "block_id", "service_id").orderBy("start_secs", "trip_id")
    return (trips.join(times, TRIP)
            .withColumn("position", F.row_number().over(order).cast("bigint"))
            .withColumn("layover_secs", F.col("start_secs") - F.lag("end_secs").over(order))
            .select(FEED, "block_id", "service_id", "trip_id", "position", "start_secs", "end_secs",
                    "layover_secs"))


def interpolate_stop_times(feed: Feed) -> DataFrame:
    """Fill untimed intermediate calls by linear interpolation within the trip.

    Calls are indexed 0, 1, ... by stop_sequence. A call is timed when its
    arrival or departure is known (a missing one copies the other). An untimed
    call between timed calls p and n gets
    ``floor(dep_p + (arr_n - dep_p) * (i - p) / (n - p))``; untimed calls
    before the first or after the last timed call stay null.
    """
    order = Window.partitionBy(*TRIP).orderBy("stop_sequence")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    calls = (clean_trip_calls(feed)
             .withColumn("i", F.row_number().over(order) - 1)
             .withColumn("arr", F.coalesce("arr_secs", "dep_secs"))
             .withColumn("dep", F.coalesce("dep_secs", "arr_secs"))
             .withColumn("timed", F.col("arr").isNotNull()))
    prev = F.last(F.when(F.col("timed"), F.struct(F.col("i").alias("i"), F.col("dep").alias("t"))),
                  ignorenulls=True).over(before)
    nxt = F.first(F.when(F.col("timed"), F.struct(F.col("i").alias("i"), F.col("arr").alias("t"))),
                  ignorenulls=True).over(after)
    filled = calls.withColumn("p", prev).withColumn("n", nxt)
    guess = F.floor(F.col("p.t") + (F.col("n.t") - F.col("p.t")) * (F.col("i") - F.col("p.i"))
                    / (F.col("n.i") - F.col("p.i"))).cast("bigint")
    interpolated = ~F.col("timed") & F.col("p").isNotNull() & F.col("n").isNotNull()
    return filled.select(
        FEED, "trip_id", "stop_sequence", "stop_id",
        F.when(F.col("timed"), F.col("arr")).when(interpolated, guess).alias("arrival_secs"),
        F.when(F.col("timed"), F.col("dep")).when(interpolated, guess).alias("departure_secs"),
        interpolated.alias("interpolated"))


def route_patterns(feed: Feed) -> DataFrame:
    """Distinct ordered stop sequences each route runs, with how many trips use each.

    Trips with a null or repeated stop_sequence or a null stop_id are skipped,
    as are trip_ids listed with two different routes or directions.
    """
    calls = clean_trip_calls(feed)
    pattern = (calls.groupBy(*TRIP)
               .agg(F.count_if(F.col("stop_id").isNull()).alias("null_stops"),
                    F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id"))).alias("calls"))
               .where(F.col("null_stops") == 0)
               .select(FEED, "trip_id", F.col("calls.stop_id").alias("stop_ids")))
    trips = (_trip_keys(feed, "route_id", "direction_id")
             .groupBy(*TRIP)
             .agg(F.count(F.lit(1)).alias("n"), F.first("route_id").alias("route_id"),
                  F.first("direction_id").alias("direction_id"))
             .where(F.col("n") == 1).drop("n"))
    return (pattern.join(trips, TRIP)
            .groupBy(FEED, "route_id", "direction_id", "stop_ids")
            .agg(F.count_distinct("trip_id").alias("n_trips")))


def departures_per_stop_hour(feed: Feed) -> DataFrame:
    """Scheduled departures at each stop per clock hour (24 and beyond after midnight).

    Rows with an unknown departure are grouped under a null hour and dropped
    by their zero count after the aggregate; filtering them first would push
    the clock parse into the scan a second time.
    """
    dep = clock_seconds("departure_time")
    return (feed.stop_times.where(F.col("stop_id").isNotNull())
            .select(FEED, "stop_id", dep.alias("t"))
            .groupBy(FEED, "stop_id", F.floor(F.col("t") / 3600).cast("bigint").alias("hour"))
            .agg(F.count("t").alias("n_departures"))
            .where(F.col("n_departures") > 0))


def stop_first_last_departure(feed: Feed) -> DataFrame:
    """First and last scheduled departure text at each stop, and its number of calls."""
    return (feed.stop_times.where(F.col("stop_id").isNotNull())
            .groupBy(FEED, "stop_id")
            .agg(F.min("departure_time").alias("first_departure"),
                 F.max("departure_time").alias("last_departure"),
                 F.count(F.lit(1)).alias("n_calls")))


def stop_headways(feed: Feed) -> DataFrame:
    """Timetable headways per stop, route, direction and service.

    Distinct departure seconds are taken per group first (a partial
    aggregate, bounded by the seconds of a service day), then gaps between
    neighbours come from a window over that small set. Unknown departures
    ride along as nulls (sorted first, so they never make a gap) and groups
    without a known departure are dropped after the aggregate.
    """
    key = [FEED, "stop_id", "route_id", "direction_id", "service_id"]
    trips = feed.trips.select(FEED, "trip_id", "route_id", "direction_id", "service_id")
    deps = (feed.stop_times.select(FEED, "trip_id", "stop_id",
                                   clock_seconds("departure_time").alias("t"))
            .join(trips, TRIP)
            .select(*key, "t").distinct())
    order = Window.partitionBy(*key).orderBy(F.col("t").asc_nulls_first())
    gaps = deps.withColumn("gap", F.col("t") - F.lag("t").over(order))
    return (gaps.groupBy(*key)
            .agg(F.count("t").alias("n_departures"),
                 F.min("gap").alias("min_headway_secs"),
                 F.max("gap").alias("max_headway_secs"),
                 F.avg("gap").alias("mean_headway_secs"))
            .where(F.col("n_departures") > 0))


def expand_frequency_departures(feed: Feed) -> DataFrame:
    """Expand headway windows into the trip departures they stand for (end excluded)."""
    f = feed.frequencies.select(FEED, "trip_id", clock_seconds("start_time").alias("s"),
                                clock_seconds("end_time").alias("e"), F.col("headway_secs").alias("h"))
    valid = f.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("h") > 0)
                    & (F.col("s") < F.col("e")))
    return (valid.select(FEED, "trip_id", F.explode(F.sequence("s", F.col("e") - 1, "h"))
                         .alias("departure_secs"))
            .distinct()
            .withColumn("departure_time", format_clock("departure_secs")))


def frequency_window_overlaps(feed: Feed, bucket_secs: int = 3600) -> DataFrame:
    """Headway windows of one trip whose half-open time intervals intersect.

    A range join on time buckets: the earlier-starting window is listed under
    every bucket it covers, the other only under its start bucket, so the
    equi-join meets exactly the pairs where one starts inside the other,
    without pairing every window of a trip with every other.
    """
    w = (feed.frequencies.dropDuplicates()
         .select(FEED, "trip_id", clock_seconds("start_time").alias("s"),
                 clock_seconds("end_time").alias("e"), F.col("headway_secs").alias("h"))
         .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") < F.col("e")))
         .distinct())
    covering = w.select(FEED, "trip_id", F.col("s").alias("s1"), F.col("e").alias("e1"),
                        F.col("h").alias("h1"),
                        F.explode(F.sequence(F.floor(F.col("s") / bucket_secs),
                                             F.floor((F.col("e") - 1) / bucket_secs))).alias("b"))
    starting = w.select(FEED, "trip_id", F.col("s").alias("s2"), F.col("e").alias("e2"),
                        F.col("h").alias("h2"), F.floor(F.col("s") / bucket_secs).alias("b"))
    pairs = (covering.join(starting, [FEED, "trip_id", "b"])
             .where((F.col("s1") <= F.col("s2")) & (F.col("s2") < F.col("e1"))))
    # Null headways order first.
    first = F.struct(F.col("s1").alias("s"), F.col("e1").alias("e"),
                     F.coalesce("h1", F.lit(-(2 ** 62))).alias("h"))
    second = F.struct(F.col("s2").alias("s"), F.col("e2").alias("e"),
                      F.coalesce("h2", F.lit(-(2 ** 62))).alias("h"))
    ordered = pairs.where(first != second).select(
        FEED, "trip_id",
        F.when(first < second, F.struct(F.col("s1").alias("s"), F.col("e1").alias("e")))
        .otherwise(F.struct(F.col("s2").alias("s"), F.col("e2").alias("e"))).alias("a"),
        F.when(first < second, F.struct(F.col("s2").alias("s"), F.col("e2").alias("e")))
        .otherwise(F.struct(F.col("s1").alias("s"), F.col("e1").alias("e"))).alias("b"),
        F.least(first, second).alias("ka"), F.greatest(first, second).alias("kb"))
    return (ordered.dropDuplicates([FEED, "trip_id", "ka", "kb"])
            .select(FEED, "trip_id", F.col("a.s").alias("start_a"), F.col("a.e").alias("end_a"),
                    F.col("b.s").alias("start_b"), F.col("b.e").alias("end_b"),
                    ((F.col("a.s") == F.col("b.s")) & (F.col("a.e") == F.col("b.e"))).alias("same_window")))


# --- Expected results as DuckDB SQL -------------------------------------------

def _sql_secs(col: str) -> str:
    pattern = r"^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$"
    parts = [f"CAST(regexp_extract({col}, '{pattern}', {i}) AS BIGINT)" for i in (1, 2, 3)]
    return (f"(CASE WHEN regexp_full_match({col}, '{pattern}') "
            f"THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END)")


_SQL_CLEAN_CALLS = f"""
  SELECT *, {_sql_secs('arrival_time')} AS arr_secs, {_sql_secs('departure_time')} AS dep_secs
  FROM (SELECT DISTINCT * FROM conform_stop_times) c
  WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT * FROM conform_stop_times) d
    WHERE d.feed_id = c.feed_id AND d.trip_id IS NOT DISTINCT FROM c.trip_id
    GROUP BY d.feed_id, d.trip_id
    HAVING count(*) FILTER (WHERE d.stop_sequence IS NULL) > 0
        OR count(d.stop_sequence) > count(DISTINCT d.stop_sequence))"""

STOP_SEGMENTS_SQL = f"""
WITH calls AS ({_SQL_CLEAN_CALLS}),
seg AS (
  SELECT feed_id, stop_id AS from_stop_id,
         lead(stop_id) OVER w AS to_stop_id, lead(stop_sequence) OVER w AS next_seq,
         lead(coalesce(arr_secs, dep_secs)) OVER w - coalesce(dep_secs, arr_secs) AS run_secs
  FROM calls WINDOW w AS (PARTITION BY feed_id, trip_id ORDER BY stop_sequence))
SELECT feed_id, from_stop_id, to_stop_id, count(*) AS n_segments, count(run_secs) AS n_timed,
       min(run_secs) AS min_run_secs, max(run_secs) AS max_run_secs,
       avg(run_secs) AS mean_run_secs
FROM seg WHERE next_seq IS NOT NULL
GROUP BY feed_id, from_stop_id, to_stop_id
"""

TRIP_DURATIONS_SQL = f"""
WITH c AS (
  SELECT feed_id, trip_id, stop_sequence, min({_sql_secs('departure_time')}) AS dep,
         max({_sql_secs('arrival_time')}) AS arr
  FROM conform_stop_times WHERE stop_sequence IS NOT NULL
  GROUP BY feed_id, trip_id, stop_sequence),
m AS (SELECT feed_id, trip_id, count(*) AS n_calls, min(stop_sequence) AS lo, max(stop_sequence) AS hi
      FROM c GROUP BY feed_id, trip_id)
SELECT m.feed_id, m.trip_id, m.n_calls, s.dep AS start_secs, e.arr AS end_secs,
       e.arr - s.dep AS duration_secs
FROM m
JOIN c s ON s.feed_id = m.feed_id AND s.trip_id IS NOT DISTINCT FROM m.trip_id AND s.stop_sequence = m.lo
JOIN c e ON e.feed_id = m.feed_id AND e.trip_id IS NOT DISTINCT FROM m.trip_id AND e.stop_sequence = m.hi
"""

DEPARTURES_PER_STOP_HOUR_SQL = f"""
SELECT feed_id, stop_id, CAST(floor({_sql_secs('departure_time')} / 3600) AS BIGINT) AS hour,
       count(*) AS n_departures
FROM conform_stop_times
WHERE stop_id IS NOT NULL AND {_sql_secs('departure_time')} IS NOT NULL
GROUP BY ALL
"""

STOP_FIRST_LAST_DEPARTURE_SQL = """
SELECT feed_id, stop_id, min(departure_time) AS first_departure,
       max(departure_time) AS last_departure, count(*) AS n_calls
FROM conform_stop_times WHERE stop_id IS NOT NULL GROUP BY feed_id, stop_id
"""

STOP_HEADWAYS_SQL = f"""
WITH d AS (
  SELECT DISTINCT st.feed_id, st.stop_id, t.route_id, t.direction_id, t.service_id,
         {_sql_secs('st.departure_time')} AS t
  FROM conform_stop_times st JOIN conform_trips t ON t.feed_id = st.feed_id AND t.trip_id = st.trip_id
  WHERE {_sql_secs('st.departure_time')} IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY feed_id, stop_id, route_id, direction_id, service_id
                                 ORDER BY t) AS gap FROM d)
SELECT feed_id, stop_id, route_id, direction_id, service_id, count(*) AS n_departures,
       min(gap) AS min_headway_secs, max(gap) AS max_headway_secs, avg(gap) AS mean_headway_secs
FROM g GROUP BY feed_id, stop_id, route_id, direction_id, service_id
"""

EXPAND_FREQUENCY_DEPARTURES_SQL = f"""
WITH f AS (
  SELECT feed_id, trip_id, {_sql_secs('start_time')} AS s, {_sql_secs('end_time')} AS e,
         headway_secs AS h FROM conform_frequencies),
x AS (SELECT DISTINCT feed_id, trip_id, unnest(range(s, e, h)) AS departure_secs
      FROM f WHERE s IS NOT NULL AND e IS NOT NULL AND h > 0 AND s < e)
SELECT feed_id, trip_id, departure_secs,
       printf('%02d:%02d:%02d', departure_secs // 3600, (departure_secs % 3600) // 60,
              departure_secs % 60) AS departure_time
FROM x
"""

SERVICE_HOURS_PER_ROUTE_SQL = f"""
WITH tt AS ({TRIP_DURATIONS_SQL}),
t AS (SELECT DISTINCT feed_id, trip_id, route_id, service_id FROM conform_trips
      WHERE route_id IS NOT NULL AND service_id IS NOT NULL)
SELECT t.feed_id, t.route_id, t.service_id, count(DISTINCT t.trip_id) AS n_trips,
       coalesce(sum(CASE WHEN tt.duration_secs >= 0 THEN tt.duration_secs END), 0) / 3600.0
         AS service_hours
FROM t LEFT JOIN tt ON tt.feed_id = t.feed_id AND tt.trip_id = t.trip_id
GROUP BY t.feed_id, t.route_id, t.service_id
"""

BLOCK_CHAINS_SQL = f"""
WITH tt AS ({TRIP_DURATIONS_SQL}),
t AS (SELECT DISTINCT feed_id, trip_id, block_id, service_id FROM conform_trips
      WHERE block_id IS NOT NULL)
SELECT t.feed_id, t.block_id, t.service_id, t.trip_id,
       row_number() OVER w AS position, tt.start_secs, tt.end_secs,
       tt.start_secs - lag(tt.end_secs) OVER w AS layover_secs
FROM t JOIN tt ON tt.feed_id = t.feed_id AND tt.trip_id = t.trip_id
WHERE tt.start_secs IS NOT NULL
WINDOW w AS (PARTITION BY t.feed_id, t.block_id, t.service_id ORDER BY tt.start_secs, t.trip_id)
"""

CHECK_STOP_TIME_ORDER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM conform_stop_times),
bad AS (SELECT feed_id, trip_id FROM d WHERE stop_sequence IS NOT NULL
        GROUP BY feed_id, trip_id HAVING count(*) > count(DISTINCT stop_sequence)),
c AS (
  SELECT feed_id, trip_id, stop_sequence, {_sql_secs('arrival_time')} AS a, {_sql_secs('departure_time')} AS dp
  FROM d WHERE stop_sequence IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.feed_id = d.feed_id
                    AND bad.trip_id IS NOT DISTINCT FROM d.trip_id)),
w AS (
  SELECT *, last_value(coalesce(dp, a) IGNORE NULLS) OVER (
           PARTITION BY feed_id, trip_id ORDER BY stop_sequence
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM c)
SELECT DISTINCT feed_id, trip_id, stop_sequence, 'departure_before_arrival' AS problem FROM w WHERE dp < a
UNION
SELECT DISTINCT feed_id, trip_id, stop_sequence, 'time_decreases' FROM w WHERE coalesce(a, dp) < prev
"""

VEHICLES_IN_SERVICE_SQL = f"""
WITH tt AS ({TRIP_DURATIONS_SQL}),
s AS (SELECT DISTINCT t.feed_id, t.trip_id, t.service_id, tt.start_secs, tt.end_secs
      FROM conform_trips t JOIN tt ON tt.feed_id = t.feed_id AND tt.trip_id = t.trip_id
      WHERE tt.start_secs IS NOT NULL AND tt.end_secs IS NOT NULL AND tt.start_secs <= tt.end_secs),
e AS (SELECT feed_id, service_id, t, sum(d) AS d FROM (
        SELECT feed_id, service_id, start_secs AS t, 1 AS d FROM s
        UNION ALL SELECT feed_id, service_id, end_secs, -1 FROM s) GROUP BY ALL),
r AS (SELECT *, sum(d) OVER (PARTITION BY feed_id, service_id ORDER BY t
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM e)
SELECT feed_id, service_id, CAST(max(running) AS BIGINT) AS peak_trips,
       CAST(arg_min(t, -running * 1e12 + t) AS BIGINT) AS peak_start_secs
FROM r GROUP BY feed_id, service_id
"""
