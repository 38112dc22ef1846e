"""Whole texts as byte arrays: the shared base of the operators that scan text in numpy.

Spark hands a task its texts in Arrow batches. An Arrow string column is one
byte buffer with row boundaries, so words, n-grams and their hashes can be
computed for thousands of texts at once without a Python loop over rows. A
batch is cut into blocks of about a megabyte, which bounds the memory of a
task however long the texts are (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
TEXT = "__text"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Consecutive texts: their UTF-8 bytes and where each begins (one more entry than texts)."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Block(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def map_texts(docs: DataFrame, text: str, keep: list[str], added: str,
              start: Callable[[], Callable[[Block], list[pa.Array]]], limit: int = BLOCK_BYTES) -> DataFrame:
    """Add columns computed from whole texts, in one pass without a shuffle.

    ``start`` runs once per task and returns the function that turns a block
    into the ``added`` columns (a DDL string). ``keep`` names the columns to
    carry along; one with the name of an added column gives way to it.
    """
    new = T._parse_datatype_string(added)
    keep = [c for c in keep if c not in new.names]
    free_name = TEXT + "_" * max(map(len, keep), default=0)
    source = docs.select(*keep, F.col(text).cast("string").alias(free_name))
    schema = T.StructType([source.schema[c] for c in keep] + new.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(len(keep)), limit):
                kept = [batch.column(i).slice(row, block.size) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + compute(block), names=schema.names)
                row += block.size

    return source.mapInArrow(run, schema)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        return np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]).cumprod(dtype=np.uint64)

    return table(_BASE), table(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range of ``values`` (all above zero), equal for equal content.

    The hash is a polynomial in the values; differences of its running sum
    give every range without a loop.
    """
    size = 1 << max(BLOCK_BYTES.bit_length(), int(len(values)).bit_length())
    powers, inverse = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_table(separators: bytes) -> np.ndarray:
    """A value for every byte: 0 if it separates words, else one that ignores the case of A-Z."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


SPACES = bytes([32, *range(9, 14)])
#: Words end at white space only.
SPACED = word_table(SPACES)
#: Words are letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of a block: hash and byte range of each, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(block: Block, table: np.ndarray) -> Words:
    """Find and hash the words of every text."""
    values = table[block.data]
    inside = np.zeros(len(values) + 2, bool)
    inside[1:-1] = values > 0
    cut = np.zeros(len(values) + 1, bool)
    cut[block.bounds] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(hash_ranges(values, starts, ends), starts, ends, np.searchsorted(starts, block.bounds))


def row_of(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each word on, and whether they all lie in its text."""
    total = len(words.hashes)
    count = max(0, total - n + 1)
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = h * np.uint64(_BASE) + words.hashes[k:k + count]
    hashes = np.zeros(total, np.uint64)
    hashes[:count] = mix(h)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(total)
    return hashes, left >= n


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the ranges (start, size), one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """An Arrow list column whose rows take ``sizes`` of the values in turn."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def signed(h: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the bigint that Spark stores."""
    return h.view(np.int64)
