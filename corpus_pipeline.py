"""Preparation of a training corpus: from raw documents to token ids.

Each stage takes the documents that its predecessor kept and returns those that
it keeps, with the same columns; the last one adds the token ids. Every stage
is written to storage before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.llm.byte_bpe import with_tokens
from headway.llm.decontamination import without_benchmarks
from headway.llm.language_id import known_language
from headway.llm.near_duplicates import one_of_each_class
from headway.llm.secrets import without_secrets
from headway.llm.tables import read_table
from headway.session import stored

STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_class),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
