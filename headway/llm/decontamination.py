"""Benchmark decontamination by winnowing.

A benchmark item leaks into a document when a window of ten consecutive words
of the item occurs there. Winnowing keeps the smallest of the six 5-word
hashes inside every such window as its fingerprint, so two equal windows always
have equal fingerprints, and few values have to be compared. Documents are
read once: a fixed-size filter of the benchmark's fingerprints picks the
windows worth looking at, and only those are joined with the benchmark, on
fingerprint and on the hash of the whole window. Neighbouring hits then extend
to spans of document words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.llm.text import ALPHANUMERIC, Block, grams, lists, map_texts, row_of, signed, words_of
from headway.session import stored

WINDOW = 10
GRAM = 5
#: The filter has one bit for each value of a fingerprint's leading 22 bits: half a megabyte.
FILTER_BITS = 22


class Windows(NamedTuple):
    """Word windows of a block of texts: text, first word, words, fingerprint and hash of each."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    fingerprint: np.ndarray
    content: np.ndarray


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive hashes (the last ones see fewer)."""
    low = hashes.copy()
    for k in range(1, width):
        np.minimum(low[:-k], hashes[k:], out=low[:-k])
    return low


def windows_of(block: Block, short: list[int], whole_short: bool) -> tuple[Windows, np.ndarray]:
    """All windows of ``WINDOW`` words, those of the sizes in ``short``, and each text's word count.

    With ``whole_short`` a smaller window counts only where it is the whole text.
    """
    words = words_of(block, ALPHANUMERIC)
    count = np.diff(words.first)
    row = row_of(words.first)
    found = []
    for size in [*short, WINDOW]:
        content, inside = grams(words, size)
        if size < WINDOW and whole_short:
            inside = inside & (count[row] == size)
        low = winnow(grams(words, GRAM)[0], WINDOW - GRAM + 1) if size == WINDOW else content
        at = np.flatnonzero(inside)
        found.append((row[at], at - words.first[row[at]], np.full(len(at), size), low[at], content[at]))
    return Windows(*map(np.concatenate, zip(*found))), count


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of every item: item, size, fingerprint and window hash.

    An item of fewer words than a window is one window; one without words has none.
    """
    def start():
        def compute(block: Block) -> list[pa.Array]:
            found, _ = windows_of(block, list(range(1, WINDOW)), whole_short=True)
            order = np.argsort(found.row, kind="stable")
            values = pa.StructArray.from_arrays(
                [pa.array(found.size[order], pa.int32()), pa.array(signed(found.fingerprint[order])),
                 pa.array(signed(found.content[order]))], ["size", "fingerprint", "content"])
            return [lists(values, np.bincount(found.row, minlength=block.size))]
        return compute

    found = map_texts(items, text, [item], "windows array<struct<size:int,fingerprint:bigint,content:bigint>>", start)
    return found.select(F.col(item).cast("string").alias("item_id"), F.inline("windows")).distinct()


def possible_leaks(docs: DataFrame, windows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word count of every document and its windows that pass the filter of benchmark fingerprints."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS).cast("int")
    used = windows.select("size", slot.alias("slot")).distinct().toArrow()
    short = sorted(set(used["size"].to_pylist()) - {WINDOW})
    filters = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    slots = used["slot"].to_numpy()
    np.bitwise_or.at(filters, slots >> 3, (1 << (slots & 7)).astype(np.uint8))
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def start():
        bits = shared.value

        def compute(block: Block) -> list[pa.Array]:
            found, count = windows_of(block, short, whole_short=False)
            slots = (found.fingerprint >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            hit = np.flatnonzero(bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1)
            hit = hit[np.argsort(found.row[hit], kind="stable")]
            values = pa.StructArray.from_arrays(
                [pa.array(found.start[hit], pa.int32()), pa.array(found.size[hit], pa.int32()),
                 pa.array(signed(found.fingerprint[hit])), pa.array(signed(found.content[hit]))],
                ["start", "size", "fingerprint", "content"])
            return [pa.array(count, pa.int64()), lists(values, np.bincount(found.row[hit], minlength=block.size))]
        return compute

    return map_texts(docs, text, [key],
                     "n_words bigint, windows array<struct<start:int,size:int,fingerprint:bigint,content:bigint>>",
                     start)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document: ``n_words``, the ``spans`` (start, end) of words in a leaked window, and ``items``.

    Null and empty texts have no words, spans or items. Repeated rows of a
    key count as one document. Words are compared by 64-bit hashes.
    """
    windows = stored(benchmark_windows(items), "benchmark-windows")
    found = stored(possible_leaks(docs, windows, key, text), "possible-leaks")
    hits = (found.where(F.size("windows") > 0).select(key, F.inline("windows"))
            .join(windows, ["fingerprint", "size", "content"])
            .groupBy(key).agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
                              .alias("hits"), F.array_sort(F.collect_set("item_id")).alias("items")))
    # Merge overlapping windows: a span begins where no earlier window reaches.
    spans = F.aggregate("hits", F.expr("cast(array() as array<struct<start:int,end:int>>)"), lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1),
                 F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    leaks = hits.select(key, spans.alias("spans"), "items")
    return (found.groupBy(key).agg(F.max("n_words").alias("n_words")).join(leaks, key, "left")
            .select(key, "n_words", F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)"))
                    .alias("spans"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    leaks = find_leaks(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return leaks.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "spans")


def without_benchmarks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop the documents that hold a window of any benchmark item.

    Each text is judged by itself, so missing or repeated ids do no harm.
    """
    keyed = docs.withColumn("__text_id", F.sha2(F.coalesce("text", F.lit("")), 256))
    leaks = find_leaks(keyed, read_table(spark, path, "benchmark"), "__text_id")
    return keyed.join(leaks.where(F.size("spans") > 0).select("__text_id"), "__text_id", "left_anti").select(*docs.columns)
