"""The five analytical schedule queries over conformed feeds.

All joins match within one ``feed_id`` and compare identifiers exactly. Each
query counts or aggregates the large side (trips or stop_times) per join key
*before* joining the smaller dimension, because Catalyst does not push an
aggregate below a join: the partial aggregate runs map-side, so only one row
per trip or stop crosses the shuffle, however hot a stop is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.conform import Feed, route_type_lookup

FEED = "feed_id"


def trips_per_route(feed: Feed) -> DataFrame:
    """Trips per route with the route's mode label, most trips first.

    Routes whose mode code is null or not in the lookup are dropped; routes
    with no trips are kept with 0. Each route row is its own join row, so a
    repeated route row counts its trips again.
    """
    trips = (feed.trips.where(F.col("route_id").isNotNull())
             .groupBy(FEED, "route_id").agg(F.count("trip_id").alias("n")))
    modes = F.broadcast(route_type_lookup(feed.spark))
    routes = feed.routes.select(FEED, "route_id", "route_long_name", "route_type")
    return (
        routes.join(modes, routes.route_type == modes.route_type_id)
        .join(trips, [FEED, "route_id"], "left")
        .groupBy(FEED, "route_id", "route_long_name", F.col("description").alias("route_type"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_trips"))
        .orderBy(F.col(FEED), F.col("num_trips").desc(), F.col("route_id").asc_nulls_first())
    )


def busiest_stops(feed: Feed, top: int = 5) -> DataFrame:
    """The ``top`` stops of each feed with the most scheduled calls.

    Every stop_times row counts, timed or not. Ties are broken by stop_id,
    then stop_name, ascending. The per-feed cut uses a row-number window that
    Spark limits map-side, so only ``top`` candidates per task are shuffled.
    """
    calls = (feed.stop_times.where(F.col("stop_id").isNotNull())
             .groupBy(FEED, "stop_id").agg(F.count(F.lit(1)).alias("n")))
    stops = feed.stops.select(FEED, "stop_id", "stop_name")
    counted = (calls.join(stops, [FEED, "stop_id"])
               .groupBy(FEED, "stop_id", "stop_name")
               .agg(F.sum("n").cast("bigint").alias("scheduled_stops")))
    rank = Window.partitionBy(FEED).orderBy(
        F.col("scheduled_stops").desc(), F.col("stop_id").asc_nulls_first(),
        F.col("stop_name").asc_nulls_first())
    return (counted.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= top)
            .orderBy(FEED, "rank")
            .drop("rank"))


def _route_calls(feed: Feed) -> DataFrame:
    """(feed_id, route_id, stop_id) for every stop_times row joined to its trip rows."""
    trips = feed.trips.select(FEED, "trip_id", "route_id")
    return feed.stop_times.select(FEED, "trip_id", "stop_id").join(trips, [FEED, "trip_id"])


def stops_per_route(feed: Feed) -> DataFrame:
    """Exact number of distinct stops each route serves, most first.

    The call → route join is first reduced to the distinct (route, stop)
    incidence, which is bounded by routes × stops rather than by calls.
    """
    incidence = _route_calls(feed).select(FEED, "route_id", "stop_id").distinct()
    routes = feed.routes.select(FEED, "route_id", "route_long_name").distinct()
    return (
        incidence.join(routes, [FEED, "route_id"])
        .groupBy(FEED, "route_id", "route_long_name")
        .agg(F.count("stop_id").alias("stops_served"))
        .orderBy(F.col(FEED), F.col("stops_served").desc(), F.col("route_id"))
    )


def route_service_span(feed: Feed) -> DataFrame:
    """Earliest departure and latest arrival per route, pooled over service days.

    Clock texts are compared as text, which is time order because hours are
    zero-padded. Times are reduced per trip map-side before the route join.
    """
    per_trip = (feed.stop_times.groupBy(FEED, "trip_id")
                .agg(F.min("departure_time").alias("dep"), F.max("arrival_time").alias("arr")))
    trips = feed.trips.select(FEED, "trip_id", "route_id")
    per_route = (per_trip.join(trips, [FEED, "trip_id"])
                 .groupBy(FEED, "route_id")
                 .agg(F.min("dep").alias("first_departure"), F.max("arr").alias("last_arrival")))
    routes = feed.routes.select(FEED, "route_id", "route_long_name")
    return (
        per_route.join(routes, [FEED, "route_id"])
        .groupBy(FEED, "route_id", "route_long_name")
        .agg(F.min("first_departure").alias("first_departure"),
             F.max("last_arrival").alias("last_arrival"))
        .orderBy(F.col("first_departure").asc_nulls_first(), F.col(FEED), F.col("route_id"))
    )


def route_avg_headway(feed: Feed) -> DataFrame:
    """Plain mean headway per route in minutes, rounded half away from zero to 0.1.

    The mean is over joined frequency rows (not weighted by window length) and
    skips null headways; routes without frequency rows are absent.
    """
    per_trip = (feed.frequencies.groupBy(FEED, "trip_id")
                .agg(F.sum("headway_secs").alias("s"), F.count("headway_secs").alias("c")))
    trips = feed.trips.select(FEED, "trip_id", "route_id")
    routes = feed.routes.select(FEED, "route_id", "route_long_name")
    return (
        per_trip.join(trips, [FEED, "trip_id"])
        .join(routes, [FEED, "route_id"])
        .groupBy(FEED, "route_id", "route_long_name")
        .agg(F.try_divide(F.sum("s").cast("double"), F.sum("c")).alias("avg_secs"))
        .select(FEED, "route_id", "route_long_name",
                F.round(F.col("avg_secs") / 60.0, 1).alias("avg_headway_minutes"))
        .orderBy(F.col("avg_headway_minutes").asc_nulls_first(), F.col(FEED), F.col("route_id"))
    )
