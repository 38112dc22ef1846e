"""Raw feed tables: all-string columns named by each member's header.

A raw feed is the set of parsed members of one or many archives. Each table
carries ``feed_id`` (bigint) for the archive its row came from; every other
column is the field text as read. The member listing (``feed_members``)
records, per archive, each member's path and header line, the publisher and
when the archive was fetched and landed.

Raw tables can come from Parquet (the form an ingest job stores them in), from
unpacked CSV folders (:mod:`headway.sources.csv_folders`) or straight from zip
archives (:mod:`headway.sources.archives`).
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schema import FEED_TABLES

MEMBERS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])


class RawFeed:
    """The raw tables of one or many feeds, keyed by table name.

    Tables are read lazily; a table with no stored data is an empty frame
    with ``feed_id`` and the schema's columns, all strings.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame],
                 members: DataFrame | None = None):
        self.spark = spark
        self._tables = dict(tables)
        self._members = members

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "RawFeed":
        """Open raw tables stored as ``<path>/<table>.parquet``."""
        tables = {}
        for name in list(FEED_TABLES) + ["feed_members"]:
            p = os.path.join(path, f"{name}.parquet")
            if _exists(spark, p):
                tables[name] = spark.read.parquet(p)
        members = tables.pop("feed_members", None)
        return cls(spark, tables, members)

    @property
    def members(self) -> DataFrame:
        if self._members is None:
            return self.spark.createDataFrame([], MEMBERS_SCHEMA)
        return self._members

    @property
    def has_listing(self) -> bool:
        return self._members is not None

    def has(self, name: str) -> bool:
        return name in self._tables

    def table(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        spec = FEED_TABLES[name]
        schema = T.StructType([T.StructField("feed_id", T.LongType())]
                              + [T.StructField(c, T.StringType()) for c in spec.column_names])
        return self.spark.createDataFrame([], schema)

    def with_tables(self, tables: Mapping[str, DataFrame], members: DataFrame | None = None) -> "RawFeed":
        merged = {**self._tables, **tables}
        return RawFeed(self.spark, merged, self._members if members is None else members)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    return _exists(spark, path)


def member_table_name(member_path: Column) -> Column:
    """Table a member holds: the stem of its last path segment, if it ends in ``.txt``."""
    last = F.element_at(F.split(member_path, "/"), -1)
    return F.when(member_path.endswith(".txt"), F.regexp_replace(last, r"\.txt$", ""))


def header_columns(header: Column) -> Column:
    """Column names of a header line: split on ',', BOM and leading spaces removed."""
    names = F.split(F.regexp_replace(header, "^\ufeff", ""), ",", -1)
    return F.transform(names, lambda n: F.regexp_replace(n, "^[ \ufeff]+", ""))


def listing(headers: DataFrame) -> DataFrame:
    """Member listing of feeds read from storage, from ``feed_id``, ``table_name`` and the header's ``names``."""
    known = {"feed_id": F.col("feed_id"), "member_path": F.concat("table_name", F.lit(".txt")),
             "header": F.when(F.col("names").isNotNull(), F.concat_ws(",", "names"))}
    return headers.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MEMBERS_SCHEMA])


def table_members(members: DataFrame) -> DataFrame:
    """One row per distinct listed table member: feed_id, table_name, header, columns."""
    return (
        members
        .select("feed_id", member_table_name(F.col("member_path")).alias("table_name"), "header")
        .where(F.col("table_name").isNotNull())
        .distinct()
        .withColumn("columns", header_columns(F.col("header")))
    )


def raw_fingerprints(raw: RawFeed) -> DataFrame:
    """A fingerprint of each listed feed (feed_id, fingerprint): equal if its rows and members are, in any order."""
    tables = {"feed_members": raw.members.select("feed_id", "member_path", "header")}
    tables |= {name: raw.table(name) for name in FEED_TABLES if raw.has(name)}
    sums = []
    for name, table in tables.items():
        columns = sorted(c for c in table.columns if c != "feed_id")
        # A null leaves a hash as it is, so each value is hashed with its column's name.
        row = [F.when(F.col(c).isNotNull(), F.struct(F.lit(c), c)) for c in columns]
        sums.append(table.select("feed_id", F.xxhash64(*row).alias("a"), F.xxhash64(F.lit(1), *row).alias("b"))
                    .groupBy("feed_id").agg(F.concat_ws(":", F.lit(name), F.count(F.lit(1)), F.sum(F.col("a").cast("decimal(20,0)")),
                                                        F.sum(F.col("b").cast("decimal(20,0)"))).alias("sums")))
    together = reduce(DataFrame.unionByName, sums)
    listed = raw.members.select("feed_id").distinct()
    return (together.join(listed, "feed_id", "left_semi").groupBy("feed_id")
            .agg(F.sha2(F.array_join(F.sort_array(F.collect_list("sums")), "\n"), 256).alias("fingerprint")))
