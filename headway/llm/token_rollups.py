"""Token totals by source, language and tokenizer, kept up to date by changes.

Totals are sums, so they follow from the differences alone: a new document
adds its tokens, a deleted one takes them away, and a revised one does both.
Each batch of changes is summed and committed once, under its own name. A
repeated commit of a batch changes nothing, and a failed one leaves no trace
in the totals, because readers only count folders that were written to the end.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.byte_bpe import encoder_of, ranks_file, read_ranks
from headway.llm.tables import read_table
from headway.llm.text import Block, map_texts
from headway.session import scratch_path

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def count_tokens(docs: DataFrame, ranks: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add the number of tokens of every whole text, ``n_tokens`` (null: none)."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def start():
        encoder = encoder_of(shared.value)

        def compute(block: Block) -> list[pa.Array]:
            return [pa.array(encoder.encode(block)[1].astype(np.int64))]
        return compute

    return map_texts(docs, text, keep, "n_tokens bigint", start)


def changes(added: DataFrame | None, removed: DataFrame | None) -> DataFrame:
    """Signed sums of counted documents; a revised document is removed as it was and added as it is."""
    sides = [df.select(*GROUP, F.lit(sign).cast("bigint").alias("n_docs"), (sign * F.col("n_tokens")).alias("n_tokens"))
             for df, sign in ((added, 1), (removed, -1)) if df is not None]
    both = sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])
    return both.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


def _committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """The complete folder of each batch; of two that were written at once, the first by name."""
    top = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = top.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")) or []
    paths = sorted((str(x.getPath().getParent().toString()) for x in found), reverse=True)
    return {p.rsplit("/", 1)[-1].rsplit(".", 1)[0]: p for p in paths}


def commit(batch: str, delta: DataFrame, folder: str) -> bool:
    """Add a batch of changes to the totals in ``folder``; False if it was there already."""
    if batch in _committed(delta.sparkSession, folder):
        return False
    delta.write.parquet(f"{folder}/{batch}.{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each group after all committed batches; empty groups are left out."""
    paths = list(_committed(spark, folder).values())
    rows = spark.read.schema(TOTALS).parquet(*paths) if paths else spark.createDataFrame([], TOTALS)
    return (rows.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0)))


def corpus_token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Token totals of the corpus, committed as the first batch of a new set of totals."""
    ranks = ranks_file()
    name = ranks.rsplit("/", 1)[-1].rsplit(".", 1)[0]
    counted = count_tokens(read_table(spark, path, "documents"), ranks, ["source", "lang"])
    folder = scratch_path(spark, "token-totals")
    commit("documents", changes(counted.withColumn("tokenizer", F.lit(name)), None), folder)
    return totals(spark, folder)
