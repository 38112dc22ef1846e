"""Approximate aggregates for very large feeds: distinct counts, heavy hitters, quantiles.

All of these are one-pass, mergeable aggregates: each task builds a small
summary of its rows and only the summaries are shuffled, so their cost does
not depend on how skewed the keys are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.conform import Feed
from headway.operators.schedule import _route_calls

FEED = "feed_id"


def approx_stops_per_route(feed: Feed, rsd: float = 0.01) -> DataFrame:
    """Distinct stops per route estimated with HyperLogLog sketches (relative error ``rsd``).

    Unlike the exact version, the call → route join is not reduced to a
    distinct incidence first: each task keeps one sketch per route. A sketch
    begins as a short list and grows with the stops it has seen, so the many
    routes with few stops take little memory.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = (_route_calls(feed).groupBy(FEED, "route_id")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("stop_id", size)).alias("stops_served")))
    routes = feed.routes.select(FEED, "route_id", "route_long_name").distinct()
    return (sketch.join(routes, [FEED, "route_id"])
            .select(FEED, "route_id", "route_long_name", F.col("stops_served").cast("bigint"))
            .orderBy(F.col(FEED), F.col("stops_served").desc(), F.col("route_id")))


def approx_busiest_stops(feed: Feed, share: float = 0.01) -> DataFrame:
    """Stops carrying at least ``share`` of all scheduled calls, with their call counts.

    Counts per (feed, stop) come from a partial aggregate (one row per stop per
    task), which is as cheap as a sketch and exact; the total number of calls
    is one scalar read by the driver to set the threshold.
    """
    calls = feed.stop_times.where(F.col("stop_id").isNotNull())
    total = feed.stop_times.count()
    counts = calls.groupBy(FEED, "stop_id").agg(F.count(F.lit(1)).alias("n_calls"))
    return counts.where(F.col("n_calls") >= F.lit(share * total))


def headway_quantiles(feed: Feed, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile headway per feed (rank error 1/accuracy)."""
    return (feed.frequencies.where(F.col("headway_secs").isNotNull())
            .groupBy(FEED)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("headway_secs", [0.5, 0.9], accuracy).alias("q"))
            .select(FEED, "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))
