"""Conform raw feed tables into the typed schema.

Each table is conformed by a single ``select`` generated from its spec:

* every field loses its leading spaces and missing-value markers become null;
* integer columns keep only whole numbers (``'3.0'`` → 3, ``'3.5'`` → null);
* real columns keep only plain decimals (``'oops'``, ``'1,5'`` → null);
* clock columns have their hour zero-padded (``'6:00:00'`` → ``'06:00:00'``);
* columns the raw table lacks become null, extra raw columns are dropped, and
  the output columns follow the schema's order.

``stop_times`` additionally recovers the drop-off column that some feeds
mislabel ``drop_off_time``: when a feed's ``stop_times`` header has
``drop_off_time`` but no ``drop_off_type``, the former is used.

Rows are never deduplicated or dropped here; checks report bad rows instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.clock import pad_clock
from headway.functions.values import clean_text, to_bigint, to_double
from headway.schema import (
    CLOCK, EXCEPTION_TYPE_SCHEMA, EXCEPTION_TYPES, FEED_TABLES, INT, REAL, ROUTE_TYPE_SCHEMA,
    ROUTE_TYPES, TableSpec,
)
from headway.sources.raw import RawFeed, table_members


def _typed(expr: Column, kind: str) -> Column:
    if kind == INT:
        return to_bigint(expr)
    if kind == REAL:
        return to_double(expr)
    if kind == CLOCK:
        return pad_clock(expr)
    return expr


def drop_off_from_time(members: DataFrame) -> DataFrame:
    """Feeds whose stop_times header names ``drop_off_time`` but not ``drop_off_type``."""
    return (
        table_members(members)
        .where(F.col("table_name") == "stop_times")
        .groupBy("feed_id")
        .agg(F.bool_or(F.array_contains("columns", "drop_off_type")).alias("has_type"),
             F.bool_or(F.array_contains("columns", "drop_off_time")).alias("has_time"))
        .where(~F.col("has_type") & F.col("has_time"))
        .select("feed_id", F.lit(True).alias("use_drop_off_time"))
    )


def conform_table(raw: DataFrame, spec: TableSpec, members: DataFrame | None = None) -> DataFrame:
    """Type one raw table by its spec. ``members`` is needed only for stop_times."""
    present = set(raw.columns)

    def source(name: str) -> Column:
        if name in present:
            return clean_text(F.col(name))
        return F.lit(None).cast("string")

    if spec.name == "stop_times" and "drop_off_time" in present and members is not None:
        flags = drop_off_from_time(members)
        raw = raw.join(flags, "feed_id", "left")
        drop_off = F.when(F.col("use_drop_off_time"), source("drop_off_time")).otherwise(
            source("drop_off_type"))
    else:
        drop_off = None

    # Two projections: the cleaned text of each field is computed once and then
    # typed. Catalyst keeps them apart because the cleaned value is referenced
    # several times by the parsers, which keeps the generated code small.
    cleaned = [F.col("feed_id").cast("bigint").alias("feed_id")]
    for name, _ in spec.columns:
        cleaned.append((drop_off if name == "drop_off_type" and drop_off is not None
                        else source(name)).alias(name))
    typed = [F.col("feed_id")] + [_typed(F.col(name), kind).alias(name) for name, kind in spec.columns]
    return raw.select(*cleaned).select(*typed)


class Feed:
    """Conformed tables of a raw feed, built lazily and shared by all queries.

    ``feed.stop_times`` is the conformed ``stop_times`` DataFrame; nothing is
    computed until an action runs, and Catalyst prunes unused columns back to
    the raw scan.
    """

    def __init__(self, raw: RawFeed):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "Feed":
        return cls(RawFeed.from_parquet(spark, path))

    @property
    def members(self) -> DataFrame:
        return self.raw.members

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = FEED_TABLES[name]
            self._cache[name] = conform_table(self.raw.table(name), spec, self.raw.members)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def route_type(self) -> DataFrame:
        return route_type_lookup(self.spark)

    @property
    def exception_type(self) -> DataFrame:
        return exception_type_lookup(self.spark)


def route_type_lookup(spark: SparkSession) -> DataFrame:
    """The seeded route_type lookup: mode code → label."""
    return spark.createDataFrame(ROUTE_TYPES, ROUTE_TYPE_SCHEMA)


def exception_type_lookup(spark: SparkSession) -> DataFrame:
    """The seeded exception_type lookup: 1 added, 2 removed."""
    return spark.createDataFrame(EXCEPTION_TYPES, EXCEPTION_TYPE_SCHEMA)


def open_feed(spark: SparkSession, path: str) -> Feed:
    """Conformed view of raw feed tables stored as Parquet under ``path``."""
    return Feed.from_parquet(spark, path)


# --- Expected results as DuckDB SQL: conformed tables -----------------------
#
# The same conform rules written as DuckDB SQL over the raw tables: an
# independent statement of what each conformed table holds, used by the tests.

_SQL_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"))
_SQL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _sql_clean(col: str) -> str:
    return f"(CASE WHEN ltrim({col}, ' ') IN ({_SQL_MARKERS}) THEN NULL ELSE ltrim({col}, ' ') END)"


def _sql_typed(expr: str, kind: str) -> str:
    trimmed = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    if kind == INT:
        dbl = f"TRY_CAST({trimmed} AS DOUBLE)"
        return (f"(CASE WHEN regexp_full_match({expr}, '{_SQL_NUMBER}') THEN "
                f"(CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) "
                f"WHEN {dbl} = floor({dbl}) THEN TRY_CAST({dbl} AS BIGINT) END) END)")
    if kind == REAL:
        return f"(CASE WHEN regexp_full_match({expr}, '{_SQL_NUMBER}') THEN TRY_CAST({trimmed} AS DOUBLE) END)"
    if kind == CLOCK:
        parts = f"string_split({expr}, ':')"
        hour = f"regexp_replace({parts}[1], '^\\s+|\\s+$', '', 'g')"
        digits = f"coalesce(nullif(regexp_replace({hour}, '^[+-]?0*', ''), ''), '0')"
        hour_text = (f"(CASE WHEN starts_with({hour}, '-') AND {digits} <> '0' THEN '-' || {digits} "
                     f"WHEN length({digits}) < 2 THEN lpad({digits}, 2, '0') ELSE {digits} END)")
        return (f"(CASE WHEN len({parts}) = 3 AND regexp_full_match({hour}, '[+-]?[0-9]+') "
                f"THEN {hour_text} || ':' || {parts}[2] || ':' || {parts}[3] ELSE {expr} END)")
    return expr


_SQL_DROP_OFF_FLAGS = """(
  SELECT feed_id FROM (
    SELECT feed_id,
           bool_or(list_contains(cols, 'drop_off_type')) AS has_type,
           bool_or(list_contains(cols, 'drop_off_time')) AS has_time
    FROM (SELECT feed_id,
                 list_transform(string_split(regexp_replace(header, '^' || chr(65279), ''), ','),
                                lambda x: regexp_replace(x, '^[ ' || chr(65279) || ']+', '')) AS cols
          FROM feed_members
          WHERE member_path LIKE '%.txt'
            AND regexp_replace(string_split(member_path, '/')[-1], '\\.txt$', '') = 'stop_times')
    GROUP BY feed_id)
  WHERE NOT has_type AND has_time)"""


def conformed_sql(spec: TableSpec) -> str:
    """DuckDB SELECT producing the conformed table from its raw view."""
    cols = []
    for name, kind in spec.columns:
        if spec.name == "stop_times" and name == "drop_off_type":
            src = (f"(CASE WHEN r.feed_id IN {_SQL_DROP_OFF_FLAGS} THEN {_sql_clean('r.drop_off_time')} "
                   f"ELSE {_sql_clean('r.drop_off_type')} END)")
        else:
            src = _sql_clean(f"r.{name}")
        cols.append(f"{_sql_typed(src, kind)} AS {name}")
    return f"SELECT CAST(r.feed_id AS BIGINT) AS feed_id, {', '.join(cols)} FROM {spec.name} r"


# Conformed feed tables as DuckDB CTE bodies, by CTE name.
CONFORMED_SQL: dict[str, str] = {f"conform_{n}": conformed_sql(s) for n, s in FEED_TABLES.items()}
CONFORMED_SQL["lookup_route_type"] = (
    "SELECT * FROM (VALUES " + ", ".join(f"({c}::BIGINT, '{d}')" for c, d in ROUTE_TYPES)
    + ") AS t(route_type_id, description)")
CONFORMED_SQL["lookup_exception_type"] = (
    "SELECT * FROM (VALUES " + ", ".join(f"({c}::BIGINT, '{d}')" for c, d in EXCEPTION_TYPES)
    + ") AS t(exception_type_id, description)")


def with_conformed(body: str) -> str:
    """Prefix a DuckDB query over ``conform_<table>`` names with the CTEs it uses."""
    used = [name for name in CONFORMED_SQL if name in body]
    if not used:
        return body
    ctes = ",\n".join(f"{name} AS ({CONFORMED_SQL[name]})" for name in used)
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:]}"
    return f"WITH {ctes}\n{body}"
