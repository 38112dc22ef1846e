"""Fares attached to routes and to travel between fare zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.conform import Feed

FEED = "feed_id"


def route_fares(feed: Feed) -> DataFrame:
    """Price range and currencies of the fares that rules attach to each route."""
    rules = feed.fare_rules.where(F.col("route_id").isNotNull()).select(FEED, "route_id", "fare_id")
    fares = feed.fare_attributes.select(FEED, "fare_id", "price", "currency_type")
    return (rules.join(fares, [FEED, "fare_id"])
            .groupBy(FEED, "route_id")
            .agg(F.count_distinct("fare_id").alias("n_fares"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.array_sort(F.collect_set("currency_type")).alias("currencies")))


def fare_zone_pairs(feed: Feed) -> DataFrame:
    """Fares for travel between fare zones, from zone-based fare rules.

    A fare with several attribute rows takes the least price and the smallest
    currency text.
    """
    rules = (feed.fare_rules
             .where(F.col("origin_id").isNotNull() & F.col("destination_id").isNotNull())
             .select(FEED, "origin_id", "destination_id", "fare_id").distinct())
    fares = (feed.fare_attributes.groupBy(FEED, "fare_id")
             .agg(F.min("price").alias("price"), F.min("currency_type").alias("currency_type")))
    return rules.join(fares, [FEED, "fare_id"]).select(
        FEED, "origin_id", "destination_id", "fare_id", "price", "currency_type")


ROUTE_FARES_SQL = """
SELECT r.feed_id, r.route_id, count(DISTINCT r.fare_id) AS n_fares, min(a.price) AS min_price,
       max(a.price) AS max_price,
       coalesce(list_sort(list_distinct(list(a.currency_type) FILTER (WHERE a.currency_type IS NOT NULL))), [])
         AS currencies
FROM conform_fare_rules r JOIN conform_fare_attributes a ON a.feed_id = r.feed_id AND a.fare_id = r.fare_id
WHERE r.route_id IS NOT NULL
GROUP BY r.feed_id, r.route_id
"""

FARE_ZONE_PAIRS_SQL = """
SELECT DISTINCT r.feed_id, r.origin_id, r.destination_id, r.fare_id, a.price, a.currency_type
FROM conform_fare_rules r
JOIN (SELECT feed_id, fare_id, min(price) AS price, min(currency_type) AS currency_type
      FROM conform_fare_attributes GROUP BY feed_id, fare_id) a
  ON a.feed_id = r.feed_id AND a.fare_id = r.fare_id
WHERE r.origin_id IS NOT NULL AND r.destination_id IS NOT NULL
"""
