"""Secret scanning over a ledger of texts that were scanned before.

A text is filed under the hash of its content, however many documents or
versions hold it. The ledger keeps the findings of every text and rule
version, so a run scans only texts that are new to it or to the current rules,
once each, and joins the findings back to all documents with that content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.session import scratch_path, stored


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the fewest characters that a group of it must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 20)
HEX = Rule("hex", r"[0-9a-f]{24,}", 0, 24)
BASE_RULES = [ASSIGN, ACCESS, HEX]
RULES = [
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
]
FINDINGS = "array<struct<start:int,place:int,end:int,kind:string>>"


def rule_version(rules: list[Rule]) -> str:
    """A name for a set of rules that changes with any of them."""
    import hashlib

    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def findings_of(text: Column, rule: Rule, place: int) -> Column:
    """Where a rule matches: start and end (exclusive) in characters.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    lengths = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                           F.transform(found, F.length).alias("size"),
                           F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"))
    spans = F.aggregate(
        lengths, F.expr(f"named_struct('at', 0, 'found', cast(array() as {FINDINGS}))"),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(x["part"] >= rule.least, F.concat(done["found"], F.array(F.struct(
                (done["at"] + x["gap"]).alias("start"), F.lit(place).alias("place"),
                (done["at"] + x["gap"] + x["size"]).alias("end"), F.lit(rule.kind).alias("kind")))))
            .otherwise(done["found"]).alias("found")))["found"]
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.expr(f"cast(array() as {FINDINGS})"))


def scan(texts: DataFrame, text: str, rules: list[Rule]) -> Column:
    """All findings of a text column, by start and then in the order of the rules."""
    return F.array_sort(F.concat(*[findings_of(texts[text], rule, i) for i, rule in enumerate(rules)]))


def find_secrets(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
                 rules: list[Rule] | None = None) -> DataFrame:
    """Secrets of every document, with the ledger at the path ``ledger`` brought up to date.

    The result has a row for each distinct key and content: the key, the
    ``blob`` (SHA-256 of the text, null as empty) and its ``findings``. The
    ledger folder is created by the first run; a run that was interrupted can
    be repeated, as texts that it had filed are not scanned again. Reading the
    result fails if the ledger has lost a text, which would else look clean.
    """
    spark = docs.sparkSession
    rules = rules or RULES
    version = rule_version(rules)
    address = F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256)
    versions = stored(docs.select(key, address.alias("blob")).distinct(), "versions")
    filed = spark.read.schema(f"blob string, rule_version string, findings {FINDINGS}")
    known = filed.parquet(ledger) if _exists(spark, ledger) else spark.createDataFrame([], f"blob string, rule_version string, findings {FINDINGS}")
    unseen = (versions.groupBy("blob").agg(F.min(key).alias(key))
              .join(known.where(F.col("rule_version") == version).select("blob"), "blob", "left_anti"))
    texts = docs.select(F.col(key).alias("__key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("content"))
    texts = texts.join(unseen, F.col("__key").eqNullSafe(F.col(key)) & (F.sha2("content", 256) == F.col("blob")))
    (texts.select("blob", F.lit(version).alias("rule_version"), scan(texts, "content", rules).alias("findings"))
     .write.mode("append").parquet(ledger))
    current = filed.parquet(ledger).where(F.col("rule_version") == version).select("blob", "findings").distinct()
    unscanned = F.raise_error(F.concat(F.lit("the ledger lacks a text that was to be scanned: "), "blob")).cast(FINDINGS)
    return versions.join(current, "blob", "left").select(key, "blob", F.coalesce("findings", unscanned).alias("findings"))


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def document_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans as text."""
    found = find_secrets(read_table(spark, path, "documents"), scratch_path(spark, "secret-ledger"))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint")
    base = F.filter("findings", lambda x: x["place"] < len(BASE_RULES))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("findings")).alias("spans"))


def without_secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Put ``[secret]`` in the place of every secret; documents without one stay as they are."""
    found = (find_secrets(docs, scratch_path(spark, "secret-ledger")).where(F.size("findings") > 0)
             .select("doc_id", F.col("blob").alias("__blob"), F.col("findings").alias("__findings")))
    clean = F.aggregate(
        "__findings", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, x: F.when(x["end"] <= done["at"], done).otherwise(F.struct(
            x["end"].alias("at"), F.concat(
                done["text"], F.substring(F.col("text"), done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0))),
                F.when(x["start"] >= done["at"], F.lit("[secret]")).otherwise(F.lit(""))).alias("text"))),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    joined = docs.join(found.withColumnRenamed("doc_id", "__id"), F.col("doc_id").eqNullSafe(F.col("__id")) & (
        F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("__blob")), "left")
    joined = joined.withColumn("text", F.when(F.col("__findings").isNotNull(), clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("__findings").isNotNull(), F.length("text")).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)
