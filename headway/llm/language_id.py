"""Language identification by naive Bayes over hashed character n-grams.

A multinomial model holds one log-probability per language and n-gram bucket.
It is fitted on labelled texts with one distributed count, is a small matrix
whatever the corpus size, and goes to the tasks as a broadcast. Scoring reads
each text once, in numpy, without a shuffle.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.llm.text import Block, map_texts

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Labelled texts that a model is fitted on at most; a hash of the key picks them.
TRAINING_TEXTS = 10_000
#: Prior probability that a document is in no learned language; so small that a few rare words don't decide.
UNKNOWN = 1e-12
_SPACE = 32


class LanguageModel(NamedTuple):
    """Log-probabilities by n-gram bucket and language; the last row, for no n-gram, is zero."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of every letter's code point; all others count as a space."""
    fold = np.full(0x110000, _SPACE, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            fold[ord(c)] = ord(c.lower()[0])
    return fold


def letter_grams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all texts, where each text begins in them, and its number of letters.

    Texts become lower-case letters with one space between words. Their
    n-grams are all pairs, and all triples that don't span two words.
    """
    codes = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=lead[1:])
    starts = lead[block.bounds] + np.arange(block.size + 1)
    text = np.full(len(codes) + block.size + 3, _SPACE, np.uint32)
    own = np.ones(len(text), bool)
    own[starts] = False
    own[-2:] = False
    text[own] = _letters()[codes]
    keep = (text != _SPACE) | np.concatenate([[True], text[:-1] != _SPACE])
    keep[starts] = True
    keep[-2:] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    letters = np.concatenate([[0], np.cumsum(text != _SPACE)])
    text = text[keep]
    a, b, c = text[:-2], text[1:-1], text[2:]
    pair = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B)
    triple = (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE35) + c * np.uint32(0x27D4EB2F)
    buckets = np.empty((len(a), 2), np.int32)
    buckets[:, 0] = np.where((a == _SPACE) & (b == _SPACE), BUCKETS, pair >> np.uint32(16))
    buckets[:, 1] = np.where(b == _SPACE, BUCKETS, triple >> np.uint32(16))
    return buckets, place[starts], np.diff(letters[starts])


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Count the n-grams of each language in up to about ``max_texts`` labelled texts.

    Rows without a text or language are skipped. With none left the model has
    no language, and every text is undetermined.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    total = labelled.count()
    if total > max_texts:
        labelled = labelled.where(F.pmod(F.xxhash64(F.col(key)), F.lit(total)) < max_texts)

    def start():
        def count(block: Block) -> list[pa.Array]:
            buckets, first, _ = letter_grams(block)
            rows, sizes = [], []
            for begin, end in zip(first[:-1], first[1:]):
                found = np.bincount(buckets[begin:end].ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                used = np.flatnonzero(found)
                rows.append(used << 32 | found[used])
                sizes.append(len(used))
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))]
        return count

    counts = map_texts(labelled, text, [lang], "grams array<bigint>", start)
    gram = F.explode("grams").alias("gram")
    table = (counts.select(F.col(lang).alias("language"), gram)
             .groupBy("language", F.shiftright("gram", 32).alias("bucket"))
             .agg(F.sum(F.col("gram").bitwiseAND(0xFFFFFFFF)).alias("n")).toArrow())
    languages = sorted(set(table["language"].to_pylist()))
    n = np.zeros((BUCKETS, len(languages)))
    place = {x: i for i, x in enumerate(languages)}
    n[table["bucket"].to_numpy(), [place[x] for x in table["language"].to_pylist()]] = table["n"].to_numpy()
    log_prob = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    log_prob[:BUCKETS] = np.log((n + 0.5) / (n.sum(0) + 0.5 * BUCKETS))
    return LanguageModel(languages, np.zeros(len(languages)), log_prob)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text",
                       unknown: float = 0.0) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability, 0 to 1) to the columns in ``keep``.

    A text that is null or has no letter gets the language ``und`` and score 0.
    With ``unknown``, the prior probability of a text in no learned language,
    so does one whose n-grams would be likelier if all were equally frequent.
    A model of few texts knows too little to find one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)

        def predict(block: Block) -> list[pa.Array]:
            buckets, first, letters = letter_grams(block)
            if not model.languages:
                return [pa.array([UNDETERMINED] * block.size, pa.string()), pa.array(np.zeros(block.size))]
            each = model.log_prob[buckets[:, 0]] + model.log_prob[buckets[:, 1]]
            total = np.add.reduceat(each, np.minimum(first[:-1], len(each) - 1), axis=0, dtype=np.float64)
            total += model.log_prior
            odds = np.exp(total - total.max(1, keepdims=True))
            known = letters > 0
            if unknown:
                n = np.add.reduceat((buckets < BUCKETS).sum(1), np.minimum(first[:-1], len(each) - 1))
                known &= total.max(1) >= np.log(unknown) - n * np.log(BUCKETS)
            best = np.where(known, total.argmax(1), len(model.languages))
            score = np.where(known, odds.max(1) / odds.sum(1), 0.0)
            return [pa.array(names[best], pa.string()), pa.array(score)]
        return predict

    return map_texts(docs, text, keep, "lang_pred string, score double", start)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that the model never saw, for measuring it.
    """
    docs = read_table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    return (identify_languages(docs, model, ["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def known_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the documents written in a language that the labelled ones teach.

    Texts without a letter go, and so do those in other languages or of
    encoded data. A low score only says that a short text fits several
    languages, so it is no reason to reject a document. If no document has a
    label, all with a letter stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, docs.columns, unknown=UNKNOWN)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)
