"""Data-quality checks over conformed feeds.

Parquet tables enforce no keys or constraints, so each rule of the schema is
a distributed job that returns its violations as rows instead of failing on
the first one. Every check groups within ``feed_id``.

Scale notes: every rule is an aggregation whose partial step runs before the
shuffle (so a hot stop or trip sends one row per task, not one per call), and
foreign keys are checked with an anti join of the *distinct* child values
against the distinct parent keys, never with the raw child rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import bad_clock
from headway.operators.conform import Feed, exception_type_lookup, route_type_lookup
from headway.schema import CLOCK, FEED_TABLES, FOREIGN_KEYS, REQUIRED_MEMBERS
from headway.sources.raw import table_members

FEED = "feed_id"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _feed_ids(feed: Feed) -> DataFrame:
    return feed.members.select(FEED).distinct()


# --- primary keys --------------------------------------------------------------

def _key_groups(feed: Feed, name: str) -> DataFrame:
    spec = FEED_TABLES[name]
    df = feed.table(name)
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
    return (df.where(complete)
            .groupBy(FEED, *spec.key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(FEED, F.lit(name).alias("table_name"),
                    F.array(*[F.col(k).cast("string") for k in spec.key]).alias("key_values"),
                    "n_rows"))


def check_primary_keys(feed: Feed) -> DataFrame:
    """Every primary-key value held by more than one row, per feed.

    Rows with a null key part never collide and are skipped. Keys compare after
    conforming, so ``6:00:00`` and ``06:00:00`` are the same frequency start.
    """
    return _union([_key_groups(feed, n) for n in FEED_TABLES])


# --- not null ------------------------------------------------------------------

def _null_counts(feed: Feed, name: str) -> DataFrame | None:
    spec = FEED_TABLES[name]
    if not spec.not_null:
        return None
    counts = (feed.table(name).groupBy(FEED)
              .agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null]))
    return (counts.unpivot(FEED, list(spec.not_null), "column_name", "n_rows")
            .where(F.col("n_rows") > 0)
            .select(FEED, F.lit(name).alias("table_name"), "column_name",
                    F.col("n_rows").cast("bigint").alias("n_rows")))


def check_not_null(feed: Feed) -> DataFrame:
    """Null counts of the columns declared NOT NULL, per feed and column (one pass per table)."""
    return _union([df for n in FEED_TABLES if (df := _null_counts(feed, n)) is not None])


# --- domains -------------------------------------------------------------------

def check_domains(feed: Feed) -> DataFrame:
    """Weekday flags and direction values outside 0 and 1; null passes."""
    frames = []
    for name, spec in FEED_TABLES.items():
        if not spec.flags:
            continue
        long = feed.table(name).select(FEED, *spec.flags).unpivot(
            FEED, list(spec.flags), "column_name", "value")
        frames.append(long.where(F.col("value").isNotNull() & ~F.col("value").isin(0, 1))
                      .groupBy(FEED, "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(FEED, F.lit(name).alias("table_name"), "column_name",
                              F.col("value").cast("bigint"), "n_rows"))
    return _union(frames)


# --- clocks --------------------------------------------------------------------

def _clock_columns() -> list[tuple[str, str]]:
    return [(n, c) for n, s in FEED_TABLES.items() for c, k in s.columns if k == CLOCK]


def check_clock_format(feed: Feed) -> DataFrame:
    """Clock values of three ':'-parts whose hour is not an integer (cannot be padded).

    The clock columns of one table are checked in one pass over it.
    """
    frames = []
    for name, spec in FEED_TABLES.items():
        cols = [c for c, k in spec.columns if k == CLOCK]
        if not cols:
            continue
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                    for c in cols])).alias("p")
        frames.append(feed.table(name).select(FEED, pairs)
                      .where(bad_clock(F.col("p.value")))
                      .groupBy(FEED, F.col("p.column_name").alias("column_name"),
                               F.col("p.value").alias("value"))
                      .agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(FEED, F.lit(name).alias("table_name"), "column_name", "value", "n_rows"))
    return _union(frames)


# --- foreign keys --------------------------------------------------------------

_LOOKUPS = {"route_type": ("route_type_id", route_type_lookup),
            "exception_type": ("exception_type_id", exception_type_lookup)}


def orphans(feed: Feed) -> DataFrame:
    """(feed_id, child_table, child_column, value, n_rows) for child values with no parent.

    Each child table is read once: its foreign-key columns are unpivoted into
    (column, value) pairs and counted per distinct value (a partial
    aggregate), then anti-joined in one join with the distinct parent keys of
    all its per-feed foreign keys, tagged by column. Codes checked against the
    two seeded lookups are anti-joined with the broadcast lookup instead.
    """
    frames = []
    for child in dict.fromkeys(c for c, _ in FOREIGN_KEYS):
        fks = [fk for c, fk in FOREIGN_KEYS if c == child]
        pairs = F.explode(F.array(*[F.struct(F.lit(fk.column).alias("column"),
                                             F.col(fk.column).cast("string").alias("key"))
                                    for fk in fks])).alias("p")
        values = (feed.table(child).select(FEED, pairs)
                  .select(FEED, "p.column", "p.key").where(F.col("key").isNotNull())
                  .groupBy(FEED, "column", "key").agg(F.count(F.lit(1)).alias("n_rows")))
        per_feed = [fk for fk in fks if fk.parent not in _LOOKUPS]
        lookups = [fk for fk in fks if fk.parent in _LOOKUPS]
        if per_feed:
            parents = _union([
                feed.table(fk.parent).where(F.col(fk.parent_column).isNotNull())
                .select(FEED, F.lit(fk.column).alias("column"),
                        F.col(fk.parent_column).cast("string").alias("key")).distinct()
                for fk in per_feed])
            frames.append(values.where(F.col("column").isin(*[fk.column for fk in per_feed]))
                          .join(parents, [FEED, "column", "key"], "left_anti")
                          .select(FEED, F.lit(child).alias("child_table"),
                                  F.col("column").alias("child_column"), F.col("key").alias("value"),
                                  "n_rows"))
        for fk in lookups:
            id_col, lookup = _LOOKUPS[fk.parent]
            codes = F.broadcast(lookup(feed.spark).select(F.col(id_col).cast("string").alias("key")))
            frames.append(values.where(F.col("column") == fk.column)
                          .join(codes, "key", "left_anti")
                          .select(FEED, F.lit(child).alias("child_table"),
                                  F.col("column").alias("child_column"), F.col("key").alias("value"),
                                  "n_rows"))
    return _union(frames)


def audit_foreign_keys(feed: Feed) -> DataFrame:
    """Every orphan reference across the eleven foreign keys, per feed."""
    return orphans(feed)


# --- row counts ----------------------------------------------------------------

def table_row_counts(feed: Feed) -> DataFrame:
    """Row count of each conformed table per feed, 0 for absent or empty members."""
    counts = _union([
        feed.table(n).groupBy(FEED).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(FEED, F.lit(n).alias("table_name"), "n_rows")
        for n in FEED_TABLES])
    grid = _feed_ids(feed).select(FEED, F.explode(F.array(*[F.lit(n) for n in FEED_TABLES]))
                                  .alias("table_name"))
    return (grid.join(counts, [FEED, "table_name"], "left")
            .select(FEED, "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


# --- members -------------------------------------------------------------------

def check_required_files(feed: Feed) -> DataFrame:
    """Missing required members, zero-byte members and missing clock columns, per feed."""
    members = table_members(feed.members)
    present = members.select(FEED, "table_name").distinct()
    required = _feed_ids(feed).select(
        FEED, F.explode(F.array(*[F.lit(n) for n in REQUIRED_MEMBERS])).alias("table_name"))
    missing = (required.join(present, [FEED, "table_name"], "left_anti")
               .select(FEED, "table_name", F.lit("missing_member").alias("problem"),
                       F.lit(None).cast("string").alias("column_name")))
    empty = (members.where(F.col("header").isNull())
             .select(FEED, "table_name", F.lit("empty_member").alias("problem"),
                     F.lit(None).cast("string").alias("column_name")))
    with_rows = feed.frequencies.select(FEED).distinct().withColumn("has_rows", F.lit(True))
    frames = []
    for name, spec in FEED_TABLES.items():
        if not spec.clock_header:
            continue
        listed = members.where((F.col("table_name") == name) & F.col("header").isNotNull())
        if name == "frequencies":
            listed = listed.join(with_rows, FEED)
        for col in spec.clock_header:
            frames.append(listed.where(~F.array_contains("columns", col))
                          .select(FEED, "table_name", F.lit("missing_column").alias("problem"),
                                  F.lit(col).alias("column_name")))
    return _union([missing, empty] + frames).distinct()


# --- all rules -----------------------------------------------------------------

def _row_violations(feed: Feed, name: str) -> DataFrame:
    """Broken key, not-null, domain and clock rules of a table, from one pass over it.

    Rows are counted for each key value, together with the rules they break;
    a second, much smaller aggregate adds the counts up for each feed.
    """
    spec = FEED_TABLES[name]
    rules = [("not_null", c, F.col(c).isNull()) for c in spec.not_null]
    rules += [("domain", c, ~F.col(c).isin(0, 1)) for c in spec.flags]
    rules += [("clock", c, bad_clock(c)) for c, kind in spec.columns if kind == CLOCK]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
    keys = feed.table(name).groupBy(FEED, *spec.key).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(broken).alias(f"__{i}") for i, (_, _, broken) in enumerate(rules)])
    sums = keys.groupBy(FEED).agg(
        F.sum(F.when(complete & (F.col("__rows") > 1), F.col("__rows"))).alias("__key"),
        *[F.sum(f"__{i}").alias(f"__{i}") for i in range(len(rules))])
    found = [("primary_key", ",".join(spec.key), "__key")] + [(rule, c, f"__{i}") for i, (rule, c, _) in enumerate(rules)]
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(columns).alias("columns"), F.col(total).alias("n_rows"))
                               for rule, columns, total in found])).alias("x")
    return sums.select(FEED, F.lit(name).alias("table_name"), each).select(FEED, "table_name", "x.*").where("n_rows > 0")


def feed_violations(feed: Feed) -> DataFrame:
    """Every constraint violation of every feed in one schema (report-only validation).

    Columns: feed_id, table_name, rule, columns, n_rows.
    """
    frames = [_row_violations(feed, name) for name in FEED_TABLES]
    frames.append(orphans(feed).groupBy(FEED, "child_table", "child_column")
                  .agg(F.sum("n_rows").alias("n_rows"))
                  .select(FEED, F.col("child_table").alias("table_name"),
                          F.lit("foreign_key").alias("rule"), F.col("child_column").alias("columns"),
                          "n_rows"))
    frames.append(check_required_files(feed).select(
        FEED, "table_name", F.col("problem").alias("rule"),
        F.coalesce("column_name", F.lit("")).alias("columns"), F.lit(1).cast("bigint").alias("n_rows")))
    return _union(frames).select(FEED, "table_name", "rule", "columns",
                                 F.col("n_rows").cast("bigint").alias("n_rows"))


# --- usage ---------------------------------------------------------------------

def unused_entities(feed: Feed) -> DataFrame:
    """Stops, routes, services and shapes that nothing else in their feed names."""
    pairs = [
        ("stops", "stop_id", "stop_times", "stop_id"),
        ("routes", "route_id", "trips", "route_id"),
        ("calendar", "service_id", "trips", "service_id"),
        ("shapes", "shape_id", "trips", "shape_id"),
    ]
    frames = []
    for table, col, user, ucol in pairs:
        ids = feed.table(table).where(F.col(col).isNotNull()).select(FEED, F.col(col).alias("id")).distinct()
        used = feed.table(user).where(F.col(ucol).isNotNull()).select(FEED, F.col(ucol).alias("id")).distinct()
        frames.append(ids.join(used, [FEED, "id"], "left_anti")
                      .select(FEED, F.lit(table).alias("table_name"), "id"))
    return _union(frames)


# --- Expected results as DuckDB SQL -------------------------------------------

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _sql_bad_clock(col: str) -> str:
    parts = f"string_split({col}, ':')"
    return (f"({col} IS NOT NULL AND len({parts}) = 3 AND NOT regexp_full_match("
            f"regexp_replace({parts}[1], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+'))")


CHECK_PRIMARY_KEYS_SQL = _sql_union([
    f"SELECT feed_id, '{n}' AS table_name, "
    f"[{', '.join(f'CAST({k} AS VARCHAR)' for k in s.key)}] AS key_values, COUNT(*) AS n_rows "
    f"FROM conform_{n} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in s.key)} "
    f"GROUP BY feed_id, {', '.join(s.key)} HAVING COUNT(*) > 1"
    for n, s in FEED_TABLES.items()])

CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT feed_id, '{n}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_rows "
    f"FROM conform_{n} WHERE {c} IS NULL GROUP BY feed_id"
    for n, s in FEED_TABLES.items() for c in s.not_null])

CHECK_DOMAINS_SQL = _sql_union([
    f"SELECT feed_id, '{n}' AS table_name, '{c}' AS column_name, {c} AS value, COUNT(*) AS n_rows "
    f"FROM conform_{n} WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1) GROUP BY feed_id, {c}"
    for n, s in FEED_TABLES.items() for c in s.flags])

CHECK_CLOCK_FORMAT_SQL = _sql_union([
    f"SELECT feed_id, '{n}' AS table_name, '{c}' AS column_name, {c} AS value, COUNT(*) AS n_rows "
    f"FROM conform_{n} WHERE {_sql_bad_clock(c)} GROUP BY feed_id, {c}"
    for n, c in _clock_columns()])


def _sql_orphans(child: str, col: str, parent: str, pcol: str) -> str:
    if parent in ("route_type", "exception_type"):
        exists = f"SELECT 1 FROM lookup_{parent} p WHERE p.{pcol} = c.{col}"
    else:
        exists = f"SELECT 1 FROM conform_{parent} p WHERE p.feed_id = c.feed_id AND p.{pcol} = c.{col}"
    return (f"SELECT c.feed_id, '{child}' AS child_table, '{col}' AS child_column, "
            f"CAST(c.{col} AS VARCHAR) AS value, COUNT(*) AS n_rows FROM conform_{child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS ({exists}) GROUP BY c.feed_id, c.{col}")


AUDIT_FOREIGN_KEYS_SQL = _sql_union([
    _sql_orphans(child, fk.column, fk.parent, fk.parent_column) for child, fk in FOREIGN_KEYS])

TABLE_ROW_COUNTS_SQL = (
    "SELECT f.feed_id, t.table_name, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows "
    "FROM (SELECT DISTINCT feed_id FROM feed_members) f "
    "CROSS JOIN (VALUES " + ", ".join(f"('{n}')" for n in FEED_TABLES) + ") AS t(table_name) "
    "LEFT JOIN (" + _sql_union([
        f"SELECT feed_id, '{n}' AS table_name, COUNT(*) AS n_rows FROM conform_{n} GROUP BY feed_id"
        for n in FEED_TABLES]) + ") c ON c.feed_id = f.feed_id AND c.table_name = t.table_name")

_SQL_MEMBERS = """(SELECT DISTINCT feed_id,
        regexp_replace(string_split(member_path, '/')[-1], '\\.txt$', '') AS table_name, header,
        list_transform(string_split(regexp_replace(header, '^' || chr(65279), ''), ','),
                       lambda x: regexp_replace(x, '^[ ' || chr(65279) || ']+', '')) AS cols
   FROM feed_members WHERE member_path LIKE '%.txt')"""

CHECK_REQUIRED_FILES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT f.feed_id, r.table_name, 'missing_member' AS problem, CAST(NULL AS VARCHAR) AS column_name
  FROM (SELECT DISTINCT feed_id FROM feed_members) f
  CROSS JOIN (VALUES {', '.join(f"('{n}')" for n in REQUIRED_MEMBERS)}) AS r(table_name)
  WHERE NOT EXISTS (SELECT 1 FROM {_SQL_MEMBERS} m
                    WHERE m.feed_id = f.feed_id AND m.table_name = r.table_name)
  UNION ALL
  SELECT feed_id, table_name, 'empty_member', NULL FROM {_SQL_MEMBERS} m WHERE header IS NULL
  UNION ALL
  SELECT m.feed_id, m.table_name, 'missing_column', c.col
  FROM {_SQL_MEMBERS} m
  JOIN (VALUES ('stop_times', 'arrival_time'), ('stop_times', 'departure_time'),
               ('frequencies', 'start_time'), ('frequencies', 'end_time')) AS c(tbl, col)
    ON c.tbl = m.table_name
  WHERE m.header IS NOT NULL AND NOT list_contains(m.cols, c.col)
    AND (m.table_name <> 'frequencies'
         OR EXISTS (SELECT 1 FROM frequencies fr WHERE fr.feed_id = m.feed_id))
)"""

FEED_VIOLATIONS_SQL = f"""
SELECT feed_id, table_name, rule, columns, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT feed_id, table_name, 'primary_key' AS rule,
         CASE table_name {' '.join(f"WHEN '{n}' THEN '{','.join(s.key)}'" for n, s in FEED_TABLES.items())} END
           AS columns,
         SUM(n_rows) AS n_rows
  FROM ({CHECK_PRIMARY_KEYS_SQL}) GROUP BY feed_id, table_name
  UNION ALL
  SELECT feed_id, table_name, 'not_null', column_name, n_rows FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL
  SELECT feed_id, table_name, 'domain', column_name, SUM(n_rows) FROM ({CHECK_DOMAINS_SQL})
  GROUP BY feed_id, table_name, column_name
  UNION ALL
  SELECT feed_id, table_name, 'clock', column_name, SUM(n_rows) FROM ({CHECK_CLOCK_FORMAT_SQL})
  GROUP BY feed_id, table_name, column_name
  UNION ALL
  SELECT feed_id, child_table, 'foreign_key', child_column, SUM(n_rows) FROM ({AUDIT_FOREIGN_KEYS_SQL})
  GROUP BY feed_id, child_table, child_column
  UNION ALL
  SELECT feed_id, table_name, problem, coalesce(column_name, ''), 1 FROM ({CHECK_REQUIRED_FILES_SQL})
)"""

UNUSED_ENTITIES_SQL = _sql_union([
    f"SELECT DISTINCT feed_id, '{t}' AS table_name, {c} AS id FROM conform_{t} x "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM conform_{u} y "
    f"WHERE y.feed_id = x.feed_id AND y.{uc} = x.{c})"
    for t, c, u, uc in [("stops", "stop_id", "stop_times", "stop_id"),
                        ("routes", "route_id", "trips", "route_id"),
                        ("calendar", "service_id", "trips", "service_id"),
                        ("shapes", "shape_id", "trips", "shape_id")]])
