"""Feed-level overviews: one row per archive, and changes between archives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.dates import service_date
from headway.operators.conform import Feed

FEED = "feed_id"


def feed_summary(feed: Feed) -> DataFrame:
    """Publisher, table sizes and service window of every feed archive."""
    archives = feed.members.groupBy(FEED).agg(F.first("publisher").alias("publisher"),
                                              F.first("fetched_at").alias("fetched_at"))
    counts = [
        feed.agency.groupBy(FEED).agg(F.count(F.lit(1)).alias("n_agencies")),
        feed.routes.groupBy(FEED).agg(F.count_distinct("route_id").alias("n_routes")),
        feed.stops.groupBy(FEED).agg(F.count_distinct("stop_id").alias("n_stops")),
        feed.trips.groupBy(FEED).agg(F.count_distinct("trip_id").alias("n_trips")),
        feed.stop_times.groupBy(FEED).agg(F.count(F.lit(1)).alias("n_stop_times")),
    ]
    dates = (feed.calendar.select(FEED, F.explode(F.array(service_date("start_date"),
                                                          service_date("end_date"))).alias("d"))
             .unionByName(feed.calendar_dates.select(FEED, service_date("date").alias("d")))
             .groupBy(FEED).agg(F.min("d").alias("first_service_date"),
                                F.max("d").alias("last_service_date")))
    out = reduce(lambda a, b: a.join(b, FEED, "left"), counts + [dates], archives)
    return out.select(
        FEED, "publisher", "fetched_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_agencies", "n_routes", "n_stops", "n_trips", "n_stop_times")],
        "first_service_date", "last_service_date")


def feed_diff(feed: Feed) -> DataFrame:
    """IDs added, removed and kept per table between consecutive archives of a publisher.

    Each archive is compared with the previous archive (by fetched_at, then
    feed_id) of its publisher. IDs are tagged old/new through the archive
    pairs, so each ID row is joined once, whatever the number of archives.
    """
    archives = feed.members.select(FEED, "publisher", "fetched_at").distinct()
    order = Window.partitionBy("publisher").orderBy("fetched_at", FEED)
    pairs = (archives.withColumn("old_feed_id", F.lag(FEED).over(order))
             .where(F.col("old_feed_id").isNotNull())
             .select("publisher", "old_feed_id", F.col(FEED).alias("new_feed_id")))
    frames = []
    for table, col in (("routes", "route_id"), ("stops", "stop_id"), ("trips", "trip_id")):
        ids = feed.table(table).where(F.col(col).isNotNull()).select(FEED, F.col(col).alias("id")).distinct()
        new = ids.join(pairs, ids[FEED] == pairs["new_feed_id"]).select(
            "publisher", "old_feed_id", "new_feed_id", "id", F.lit(1).alias("in_new"), F.lit(0).alias("in_old"))
        old = ids.join(pairs, ids[FEED] == pairs["old_feed_id"]).select(
            "publisher", "old_feed_id", "new_feed_id", "id", F.lit(0).alias("in_new"), F.lit(1).alias("in_old"))
        flags = (new.unionByName(old)
                 .groupBy("publisher", "old_feed_id", "new_feed_id", "id")
                 .agg(F.max("in_new").alias("b"), F.max("in_old").alias("a")))
        per_pair = (flags.groupBy("publisher", "old_feed_id", "new_feed_id")
                    .agg(F.count_if((F.col("b") == 1) & (F.col("a") == 0)).alias("n_added"),
                         F.count_if((F.col("a") == 1) & (F.col("b") == 0)).alias("n_removed"),
                         F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("n_kept")))
        frames.append(pairs.join(per_pair, ["publisher", "old_feed_id", "new_feed_id"], "left")
                      .select("publisher", "old_feed_id", "new_feed_id", F.lit(table).alias("table_name"),
                              *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("n_added", "n_removed", "n_kept")]))
    return reduce(lambda a, b: a.unionByName(b), frames)


FEED_SUMMARY_SQL = """
WITH a AS (SELECT feed_id, any_value(publisher) AS publisher, any_value(fetched_at) AS fetched_at
           FROM feed_members GROUP BY feed_id),
d AS (SELECT feed_id, min(x) AS lo, max(x) AS hi FROM (
        SELECT feed_id, unnest([start_date, end_date]) AS s FROM conform_calendar
        UNION ALL SELECT feed_id, date FROM conform_calendar_dates) u,
      LATERAL (SELECT CASE WHEN regexp_full_match(s, '[0-9]{8}')
                           THEN TRY_CAST(TRY_STRPTIME(s, '%Y%m%d') AS DATE) END AS x)
      GROUP BY feed_id)
SELECT a.feed_id, a.publisher, a.fetched_at,
       coalesce((SELECT count(*) FROM conform_agency x WHERE x.feed_id = a.feed_id), 0) AS n_agencies,
       coalesce((SELECT count(DISTINCT route_id) FROM conform_routes x WHERE x.feed_id = a.feed_id), 0) AS n_routes,
       coalesce((SELECT count(DISTINCT stop_id) FROM conform_stops x WHERE x.feed_id = a.feed_id), 0) AS n_stops,
       coalesce((SELECT count(DISTINCT trip_id) FROM conform_trips x WHERE x.feed_id = a.feed_id), 0) AS n_trips,
       coalesce((SELECT count(*) FROM conform_stop_times x WHERE x.feed_id = a.feed_id), 0) AS n_stop_times,
       d.lo AS first_service_date, d.hi AS last_service_date
FROM a LEFT JOIN d ON d.feed_id = a.feed_id
"""
