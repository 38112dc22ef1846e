"""Language-model scores of whole documents.

The words of the training texts are counted exactly, by a hash of each word.
The most frequent ones form the vocabulary of a gated recurrent model, which
several tasks train on their own share of the texts and whose weights are then
averaged. All other words are rare to the model: it gives the probability that
some rare word follows, and the counts say which.

Counts of frequent words go to every task in a table of fixed size. Words
beyond it are joined with their counts in a shuffle, so nothing that grows with
the corpus is broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import gru
from headway.llm.tables import read_table
from headway.llm.text import SPACED, Block, lists, map_texts, signed, words_of
from headway.session import stored

#: Words whose counts every task holds, and words that the model tells apart.
TABLE_WORDS = 400_000
MODEL_WORDS = 2048
TEXTS_A_LEARNER = 4000
#: Weights that travel together when those of all tasks are averaged.
SLICE = 256
_END = np.uint64(1)


class Vocabulary(NamedTuple):
    """Hashes of frequent words in order, with their counts and model ids (``rare`` for those without one)."""

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    rare: int
    end: int


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end token after each, and how many each text has."""
    words = words_of(block, SPACED)
    return np.insert(words.hashes, words.first[1:], _END), np.diff(words.first) + 1


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often each token (by hash) occurs in all texts: ``word`` and ``n``."""
    def start():
        def compute(block: Block) -> list[pa.Array]:
            words, count = np.unique(tokens_of(block)[0], return_counts=True)
            values = pa.StructArray.from_arrays([pa.array(signed(words)), pa.array(count, pa.int64())], ["word", "n"])
            return [lists(values, np.append(len(words), np.zeros(block.size - 1, int)))]
        return compute

    found = map_texts(docs, text, [], "words array<struct<word:bigint,n:bigint>>", start)
    return found.select(F.inline("words")).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The words that occur most often, at most ``TABLE_WORDS``, and the model's among them."""
    scale = F.floor(F.log2("n") * 8).cast("int")
    left, least = TABLE_WORDS, None
    for r in sorted(counts.groupBy(scale.alias("scale")).count().collect(), reverse=True):
        left -= r["count"]
        if left < 0:
            break
        least = r.scale
    table = counts.where(scale >= least if least is not None else F.lit(False)).toArrow()
    hashes, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, n = hashes[order], n[order]
    top = np.lexsort((hashes, -n, hashes != _END))[:MODEL_WORDS]  # the end token is always among them
    top = top[np.lexsort((hashes[top], -n[top]))]
    rare = -(-len(top) // gru.WIDTH) * gru.WIDTH
    ids = np.full(len(hashes), rare, np.int32)
    ids[top] = np.arange(len(top))
    end = ids[np.searchsorted(hashes, _END)] if len(hashes) and (hashes == _END).any() else rare
    return Vocabulary(hashes, n, ids, rare, int(end))


def look_up(vocabulary: Vocabulary, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Model id and count of each word, and whether the table has it."""
    if not len(vocabulary.hashes):
        return np.full(len(words), vocabulary.rare), np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    distinct, place = np.unique(words, return_inverse=True)
    at = np.minimum(np.searchsorted(vocabulary.hashes, distinct), len(vocabulary.hashes) - 1)
    there = vocabulary.hashes[at] == distinct
    return (np.where(there, vocabulary.ids[at], vocabulary.rare)[place],
            np.where(there, vocabulary.counts[at], 0)[place], there[place])


def train_model(docs: DataFrame, text: str, vocabulary: Vocabulary, n_texts: int, rare: int) -> gru.Weights:
    """Train on all texts, each task on its own share of them, and average the weights."""
    spark = docs.sparkSession
    words = spark.sparkContext.broadcast(vocabulary)

    def start():
        def compute(block: Block) -> list[pa.Array]:
            tokens, sizes = tokens_of(block)
            return [lists(pa.array(look_up(words.value, tokens)[0], pa.int32()), sizes)]
        return compute

    learners = max(1, round(n_texts / TEXTS_A_LEARNER))
    texts = stored(map_texts(docs, text, [], "words array<int>", start).repartition(learners), "training-words")
    own = np.zeros(vocabulary.rare)
    named = vocabulary.ids < vocabulary.rare
    own[vocabulary.ids[named]] = vocabulary.counts[named]
    weights = gru.initial(own, rare)
    size = sum(x.size for x in weights.values())
    n_slices = -(-size // SLICE)
    schema = "slice int, weights array<float>"

    def slices(at: np.ndarray, flat: np.ndarray) -> pa.RecordBatch:
        values = lists(pa.array(flat, pa.float32()), np.full(len(at), SLICE))
        return pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), values], names=["slice", "weights"])

    def average(batches):
        total, n = np.zeros((n_slices, SLICE)), np.zeros(n_slices)
        for b in batches:
            at = b.column(0).to_numpy()
            np.add.at(total, at, b.column(1).flatten().to_numpy().reshape(-1, SLICE))
            np.add.at(n, at, 1)
        at = np.flatnonzero(n)
        yield slices(at, (total[at] / n[at, None]).ravel())

    shared = spark.sparkContext.broadcast(weights)

    def learn(batches):
        streams = [b.column(0).flatten().to_numpy() for b in batches]
        if streams and sum(map(len, streams)):
            trained = gru.train(shared.value, np.concatenate(streams), words.value.end)
            flat = np.concatenate([trained[k].ravel() for k in sorted(trained)])
            yield slices(np.arange(n_slices), np.pad(flat, (0, n_slices * SLICE - len(flat))))

    mean = texts.mapInArrow(learn, schema).repartition("slice").mapInArrow(average, schema).toArrow()
    if mean.num_rows:
        flat = np.empty((n_slices, SLICE), np.float32)
        flat[mean["slice"].to_numpy()] = mean["weights"].combine_chunks().flatten().to_numpy().reshape(-1, SLICE)
        flat = flat.ravel()[:size]
        ends = np.cumsum([weights[k].size for k in sorted(weights)])
        weights = {k: x.reshape(weights[k].shape) for k, x in zip(sorted(weights), np.split(flat, ends[:-1]))}
    return weights


def score_texts(docs: DataFrame, training: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under word counts alone and under the model.

    Adds ``n_tokens``, ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` and ``score``. Null counts as an empty text: its end alone.
    """
    counts = stored(count_words(training, text), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words"),
                       F.coalesce(F.max(F.when(F.col("word") == int(_END), F.col("n"))), F.lit(0)).alias("texts")).first()
    vocabulary = frequent_words(counts)
    named = vocabulary.ids < vocabulary.rare
    rare = total.tokens - int(vocabulary.counts[named].sum()) + total.words - int(named.sum()) + 1
    weights = train_model(training, text, vocabulary, total.texts, rare)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def start():
        vocabulary, weights = shared.value

        def compute(block: Block) -> list[pa.Array]:
            tokens, sizes = tokens_of(block)
            ids, n, there = look_up(vocabulary, tokens)
            row = np.repeat(np.arange(block.size), sizes)
            weight = np.log10(n + 1.0)
            summed = lambda x: np.bincount(row, x, block.size)
            unnamed = ids == vocabulary.rare
            model = gru.score(weights, ids, sizes, vocabulary.end) / np.log(10)
            model += summed(weight * unnamed) - summed(unnamed) * np.log10(rare)
            return [pa.array(sizes, pa.int64()), pa.array(summed(there).astype(np.int64)), pa.array(summed(weight)),
                    pa.array(model), lists(pa.array(signed(tokens[~there])), np.bincount(row[~there], minlength=block.size))]
        return compute

    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    keep = [c for c in keep if c not in added]
    found = map_texts(docs, text, keep, "__tokens bigint, __known bigint, __base double, __model double, __others array<bigint>",
                      start, limit=1 << 23)
    found = stored(found.withColumn("__row", F.monotonically_increasing_id()), "scores")
    others = (found.select("__row", F.explode("__others").alias("word")).join(counts, "word").groupBy("__row")
              .agg(F.count(F.lit(1)).alias("__more"), F.sum(F.log10(F.col("n") + 1)).alias("__weight")))
    weight = F.coalesce("__weight", F.lit(0.0))
    return found.join(others, "__row", "left").select(
        *keep, F.col("__tokens").alias("n_tokens"), (F.col("__known") + F.coalesce("__more", F.lit(0))).alias("n_known"),
        F.lit(total.tokens).cast("bigint").alias("train_tokens"),
        (F.col("__base") + weight - F.col("__tokens") * float(np.log10(total.tokens + total.words + 1))).alias("base_score"),
        (F.col("__model") + weight).alias("score"))


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them; ``held_out`` marks the others."""
    docs = read_table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return (score_texts(docs, docs.where(~held_out), ["doc_id"]).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
