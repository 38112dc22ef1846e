"""How the routes, stops and trips of a publisher changed from archive to archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.conform import Feed

FEED = "feed_id"


def _contents(rows: DataFrame, entry: str) -> DataFrame:
    """A 128-bit hash of each entry's set of distinct rows in a feed.

    Whether a value is null is hashed along with it, as hashing skips nulls.
    """
    values = [x for c in rows.columns if c != FEED for x in (F.col(c), F.col(c).isNull())]
    hashes = rows.where(F.col(entry).isNotNull()).select(
        FEED, F.col(entry).alias("entry_id"), F.xxhash64(F.lit(1), *values).alias("h1"), F.xxhash64(F.lit(2), *values).alias("h2"))
    return hashes.distinct().groupBy(FEED, "entry_id").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))


def publication_history(feed: Feed) -> DataFrame:
    """Versions of every publisher's routes, stops and trips, with the time each was valid.

    A version is a longest run of successive archives that hold the entry
    unchanged; a trip's calls are part of it. ``valid_to`` is the time of the
    archive after the run, null for what is still valid.
    """
    order = Window.partitionBy("publisher").orderBy("fetched_at", FEED)
    archives = (feed.members.select("publisher", FEED, "fetched_at").distinct()
                .withColumn("place", F.row_number().over(order))
                .withColumn("next_at", F.lead("fetched_at").over(order)))
    calls = _contents(feed.stop_times, "trip_id").withColumnsRenamed({"h1": "c1", "h2": "c2"})
    trips = _contents(feed.trips, "trip_id").join(calls, [FEED, "entry_id"], "left")
    entries = [_contents(feed.routes, "route_id").withColumn("table_name", F.lit("routes")),
               _contents(feed.stops, "stop_id").withColumn("table_name", F.lit("stops")),
               trips.withColumn("table_name", F.lit("trips"))]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), entries)
    key = ["publisher", "table_name", "entry_id"]
    content = F.struct("h1", "h2", F.coalesce("c1", F.lit(0)).alias("c1"), F.coalesce("c2", F.lit(0)).alias("c2"))
    by_place = Window.partitionBy(*key).orderBy("place")
    last = F.lag(F.struct((F.col("place") + 1).alias("place"), F.col("content"))).over(by_place)
    runs = (found.join(archives, FEED).withColumn("content", content)
            .withColumn("new", F.coalesce(last != F.struct("place", "content"), F.lit(True)))
            .withColumn("run", F.count_if("new").over(by_place)))
    ends = lambda f: f(F.struct("place", FEED, "fetched_at", "next_at"))
    return (runs.groupBy(*key, "run").agg(ends(F.min).alias("first"), ends(F.max).alias("last"), F.count(F.lit(1)).alias("n_archives"))
            .select(*key, F.col(f"first.{FEED}").alias("first_feed_id"), F.col("first.fetched_at").alias("valid_from"),
                    F.col("last.next_at").alias("valid_to"), "n_archives"))
