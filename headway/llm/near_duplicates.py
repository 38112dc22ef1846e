"""Near-duplicate documents by a chosen-path similarity join.

A text is the set of its 5-word shingles. Each run samples a few shingles of
every set, by hashes that all sets share, and puts the set into the bucket of
each. Similar sets share most shingles and so meet in a bucket. A bucket that
grew too large, such as that of a licence line, is split again by further
sampled shingles: sets that only share the line part, similar ones stay
together. What is small enough is compared directly, and runs are repeated
until a similar pair is missed with at most the stated probability.

Equal sets count once. No pair is written out: a comparison returns the
number of links of each set and one edge to the root of its linked neighbours,
so a group of near copies costs rows in proportion to its size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.llm.text import SPACED, Block, grams, lists, map_texts, mix, row_of, signed, words_of
from headway.operators.components import connected_components
from headway.session import stored

SHINGLE = 5
SIMILARITY = 0.8
#: Shingles that a set is expected to sample at each level, and how often a bucket can be split.
SAMPLED = 2.0
LEVELS = 3
MISSED = 0.001
#: Sets that are compared directly; larger buckets are split, and at the last level compared in parts.
SMALL = 4000
TOKENS_A_PART = 4_000_000
_TOKEN_BITS = 44


def runs_needed(similarity: float = SIMILARITY, missed: float = MISSED) -> int:
    """Runs after which a pair of that similarity is missed with probability ``missed`` at most."""
    survives = (1 - math.exp(-SAMPLED * similarity)) ** LEVELS
    return math.ceil(math.log(missed) / math.log(1 - survives))


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, and how many each has; a short text is one shingle."""
    words = words_of(block, SPACED)
    row = row_of(words.first)
    count = np.diff(words.first)
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for size in range(1, SHINGLE + 1):
        if size == SHINGLE or (count == size).any():
            hashes, inside = grams(words, size)
            at = np.flatnonzero(inside & ((count[row] == size) | (size == SHINGLE)))
            found.append((row[at], hashes[at]))
    row, hashes = map(np.concatenate, zip(*found))
    keys = np.sort(row.astype(np.uint64) << np.uint64(_TOKEN_BITS) | hashes >> np.uint64(64 - _TOKEN_BITS))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    row = (keys >> np.uint64(_TOKEN_BITS)).astype(np.int64)
    return keys & np.uint64((1 << _TOKEN_BITS) - 1), np.bincount(row, minlength=block.size)


def set_ids(tokens: np.ndarray, count: np.ndarray) -> pa.Array:
    """A 64-bit hash of each set, whatever the order of its shingles."""
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=total[1:])
    ends = np.cumsum(count)
    return pa.array(signed(total[ends] - total[ends - count]))


def sampled_shingles(docs: DataFrame, key: str, text: str, runs: int) -> DataFrame:
    """For every document the identity of its shingle set, its size, and the shingles each run and level samples."""
    seeds = np.random.default_rng(7).integers(1, 1 << 63, runs * LEVELS, np.uint64) * np.uint64(2) + np.uint64(1)

    def start():
        def compute(block: Block) -> list[pa.Array]:
            tokens, count = shingle_sets(block)
            row = np.repeat(np.arange(block.size), count)
            limit = (np.minimum(SAMPLED / np.maximum(count, 1), 1.0) * (2.0**64 - 2048)).astype(np.uint64)[row]
            at = [np.flatnonzero(tokens * seed <= limit) for seed in seeds]
            which = np.repeat(np.arange(len(seeds)), [len(x) for x in at])
            at = np.concatenate(at)
            order = np.argsort(row[at], kind="stable")
            at, which = at[order], which[order]
            picks = pa.StructArray.from_arrays(
                [pa.array(which // LEVELS, pa.int32()), pa.array(which % LEVELS, pa.int32()),
                 pa.array(tokens[at].astype(np.int64))], ["run", "level", "token"])
            return [set_ids(tokens, count), pa.array(count, pa.int64()),
                    lists(picks, np.bincount(row[at], minlength=block.size))]
        return compute

    return map_texts(docs, text, [key], "set_id bigint, n_shingles bigint, "
                     "picks array<struct<run:int,level:int,token:bigint>>", start)


def buckets_of(sets: DataFrame) -> DataFrame:
    """Buckets of two or more sets: ``set_id``, ``bucket`` and the number of ``parts`` to compare it in.

    Buckets of the same sets are one bucket.
    """
    at_level = lambda level: F.filter("picks", lambda x: x["level"] == level)
    members = (sets.select("set_id", "n_shingles", F.explode(at_level(0)).alias("pick"))
               .select("set_id", "n_shingles", "pick.run", F.xxhash64("pick.run", "pick.token").alias("path")))
    done = None
    for level in range(1, LEVELS + 1):
        sizes = (members.groupBy("path").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("tokens"),
            F.bit_xor(F.xxhash64("set_id")).alias("who")).where("n > 1"))
        members = stored(members.join(sizes, "path"), "members")
        final = members if level == LEVELS else members.where(F.col("n") <= SMALL)
        final = final.select("set_id", F.xxhash64("who", "n").alias("bucket"), F.greatest(
            F.ceil(F.col("n") / SMALL), F.ceil(F.col("tokens") / TOKENS_A_PART)).cast("int").alias("parts"))
        done = final if done is None else done.unionByName(final)
        if level < LEVELS:
            members = (members.where(F.col("n") > SMALL).select("set_id", "n_shingles", "run", "path")
                       .join(sets.select("set_id", at_level(level).alias("picks")), "set_id")
                       .withColumn("pick", F.explode(F.filter("picks", lambda x: x["run"] == F.col("run"))))
                       .select("set_id", "n_shingles", "run", F.xxhash64("path", "pick.token").alias("path")))
    return done.groupBy("set_id", "bucket").agg(F.max("parts").alias("parts"))


def _overlap(a: pa.Array, b: pa.Array) -> np.ndarray:
    """How many values each list of ``a`` shares with each list of ``b``."""
    values = np.concatenate([a.flatten().to_numpy(), b.flatten().to_numpy()])
    rows = np.repeat(np.arange(len(a) + len(b)), np.concatenate([a.value_lengths(), b.value_lengths()]))
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[column] > 1)
    _, column = np.unique(column[shared], return_inverse=True)
    rows, width = rows[shared], int(column.max(initial=-1)) + 1
    out = np.zeros((len(a), len(b)), np.float32)
    step = max(1, 4_000_000 // (len(a) + len(b)))
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for begin in range(0, width, step):
        one, two = np.searchsorted(column, [begin, begin + step])
        table = np.zeros((len(a) + len(b), min(step, width - begin)), np.float32)
        table[rows[one:two], column[one:two] - begin] = 1
        out += table[:len(a)] @ table[len(a):].T
    return out


def _linkable(tokens: pa.Array, similarity: float) -> np.ndarray:
    """The sets that have enough shingles in common with all others together to be similar to one of them."""
    size = tokens.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(tokens)), size)
    _, column = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    left = np.ones(len(tokens), bool)
    while True:
        here = left[row]
        row, column = row[here], column[here]
        shared = np.bincount(column)[column] > 1 if len(column) else np.empty(0, bool)
        enough = left & (np.bincount(row[shared], minlength=len(tokens)) >= similarity * size - 1e-4)
        if (enough == left).all():
            return np.flatnonzero(left)
        left = enough


def _compare(similarity: float, group: pa.Table) -> pa.Table:
    """Links of the sets in one bucket, or between two of its parts, that no earlier bucket has counted."""
    group = group.combine_chunks()
    _, one_each = np.unique(group["set_id"].to_numpy(), return_index=True)
    group = group.take(one_each)
    bucket, i, j = (group[c][0].as_py() for c in ("bucket", "i", "j"))
    group = group.take(_linkable(group["tokens"].combine_chunks(), similarity))
    part = group["part"].to_numpy()
    left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
    column = lambda name, rows: group[name].combine_chunks().take(pa.array(rows))
    if not len(left) or not len(right):
        return pa.table({"set_id": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    shared = _overlap(column("tokens", left), column("tokens", right))
    size = group["tokens"].combine_chunks().value_lengths().to_numpy()
    linked = shared >= similarity * (size[left][:, None] + size[right][None, :] - shared) - 1e-4
    linked &= left[:, None] != right[None, :]
    ids = group["set_id"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    if linked.any():
        earlier = [x[x < bucket] for x in map(np.asarray, group["buckets"].to_pylist())]
        earlier = pa.array(earlier, pa.list_(pa.int64()))
        new = linked & (_overlap(earlier.take(pa.array(left)), earlier.take(pa.array(right))) == 0)
        links[left] += new.sum(1)
        if i != j:
            links[right] += new.sum(0)
        while True:  # the smallest member that links lead to
            before = root.copy()
            np.minimum.at(root, left, np.where(linked, root[right][None, :], len(ids)).min(1))
            np.minimum.at(root, right, np.where(linked, root[left][:, None], len(ids)).min(0))
            if (root == before).all():
                break
    out = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
    return pa.table({"set_id": ids[out], "root": ids[root[out]], "links": links[out]})


def similar_sets(docs: DataFrame, sets: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """Links of sets: ``set_id``, ``root`` (a set in the same class) and the number of new ``links``."""
    places = (buckets_of(sets).groupBy("set_id")
              .agg(F.collect_list(F.struct("bucket", "parts")).alias("places")))
    wanted = sets.select("set_id", "example").join(places, "set_id").select("places", F.col("example").alias(key))

    def start():
        def compute(block: Block) -> list[pa.Array]:
            tokens, count = shingle_sets(block)
            return [set_ids(tokens, count),
                    lists(pa.array(tokens.astype(np.uint32).view(np.int32)), count)]
        return compute

    found = map_texts(docs.select(key, text).join(wanted, key), text, ["places"], "set_id bigint, tokens array<int>", start)
    own = F.pmod(F.xxhash64("set_id"), F.col("place.parts")).cast("int")
    rows = (found.withColumn("place", F.explode("places")).withColumn("part", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.parts") - 1)))
            .select("place.bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                    "part", "set_id", F.col("places.bucket").alias("buckets"), "tokens"))
    return rows.groupBy("bucket", "i", "j").applyInArrow(
        lambda group: _compare(similarity, group), "set_id bigint, root bigint, links bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document and its links.

    ``class_id`` is the smallest key of the documents linked to it, over any
    number of steps; ``n_links`` counts the other shingle sets of at least
    that Jaccard similarity; ``n_copies`` counts the documents with the same
    set. A null or wordless text is in a class of its own. Repeated rows of a
    key count as one document, with the smallest of its sets.
    """
    found = sampled_shingles(docs.where(F.col(key).isNotNull()), key, text, runs_needed(similarity))
    found = stored(found, "shingles")
    documents = stored(found.groupBy(key).agg(F.min(F.struct("set_id", "n_shingles")).alias("x"))
                       .select(key, "x.set_id", "x.n_shingles"), "set-ids")
    worded = documents.where("n_shingles > 0")
    sets = (worded.groupBy("set_id").agg(F.min(key).alias("example"), F.count(F.lit(1)).alias("n_copies"))
            .withColumnRenamed("example", key))
    sets = stored(sets.join(found, [key, "set_id"]).withColumnRenamed(key, "example")
                  .dropDuplicates(["set_id"]), "sets")
    links = stored(similar_sets(docs, sets, key, text, similarity), "links")
    classes = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    sets = stored(sets.select("set_id", "example", "n_copies")
                  .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .join(totals, "set_id", "left")
                  .withColumn("component", F.coalesce("component", "set_id")), "classes")
    names = sets.groupBy("component").agg(F.min("example").alias("class_id"))
    of_set = sets.join(names, "component").select("set_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return (worded.select(key, "set_id").join(of_set, "set_id").select(key, "class_id", "n_links", "n_copies")
            .unionByName(documents.where("n_shingles = 0").select(
                key, F.col(key).alias("class_id"), F.lit(0).cast("bigint").alias("n_links"),
                F.lit(1).cast("bigint").alias("n_copies"))))


def document_classes(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate class and links of every document."""
    return near_duplicates(read_table(spark, path, "documents"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Rows with the same id and text are one document, of which one row stays.
    Different texts with the same id are different documents, and one without
    an id stays only if its class has no other.
    """
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    keyed = docs.withColumn("__document", document)
    extra = near_duplicates(keyed, "__document").where(F.col("__document") != F.col("class_id")).select("__document")
    kept = keyed.join(extra, "__document", "left_anti")
    repeated = stored(keyed.groupBy("__document").count().where("count > 1").select("__document"), "repeated-rows")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "__document", "left_anti").unionByName(
            kept.join(repeated, "__document", "left_semi").dropDuplicates(["__document"]))
    return kept.select(*docs.columns)
