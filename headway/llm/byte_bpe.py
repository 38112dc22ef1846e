"""Byte-level BPE encoding and decoding of whole texts with the tokenizers library.

The library's model works on printable characters, one for each byte. Its
vocabulary and merges come from a file of token ranks. A text falls into
pieces (a word with its leading space, a number, punctuation, white space)
that are encoded on their own, and the same pieces return again and again. So
a task finds the pieces of a whole block in numpy, has the library encode
those it has not met yet, and strings their ids together.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from headway.llm.tables import read_table
from headway.llm.text import Block, gather, hash_ranges, lists, map_texts

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Encoded pieces that a task keeps at most before it starts afresh.
PIECES_KEPT = 1 << 20
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    spare = iter(range(256, 512))
    return [chr(b) if b in _PRINTED else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The bytes of every token, by id."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return tuple(tokens[i] for i in range(len(tokens)))


def build_tokenizer(tokens: tuple[bytes, ...]) -> Tokenizer:
    """A tokenizer for single pieces; two tokens merge wherever their union is a token, lowest id first."""
    character = byte_characters()
    vocabulary = {"".join(character[b] for b in token): i for i, token in enumerate(tokens)}
    merges = [(token[:k], token[k:]) for token in vocabulary for k in range(1, len(token))
              if token[:k] in vocabulary and token[k:] in vocabulary]
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or another character, as the library has it."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for first in range(0, len(kinds), 1 << 14):  # the library returns objects, so a part at a time
        points = np.array([c for c in range(first, first + (1 << 14)) if not 0xD800 <= c < 0xE000])
        text = "".join(map(chr, points))
        for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            found = np.ones(len(points), bool)
            for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text):
                found[start:end] = False
            kinds[points[found]] = kind
    return kinds


def piece_starts(block: Block) -> np.ndarray:
    """Byte positions where the pieces of a block begin.

    A piece is a run of letters, numbers or other characters with the space
    before it; white space before that, or at the end of a text; or an English
    contraction ('s, 't, 're, 've, 'm, 'll, 'd) that follows no space.
    """
    text = block.data.tobytes().decode("utf-8")
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((block.data & 0xC0) != 0x80)
    first = np.zeros(len(codes) + 1, bool)
    first[np.searchsorted(lead, block.bounds)] = True
    kind = character_kinds()[codes]
    new = first[:-1].copy()
    new[1:] |= kind[1:] != kind[:-1]
    start = new.copy()
    spaced = np.zeros(len(codes), bool)  # a word whose piece begins with the space before it
    spaced[1:] = new[1:] & ~first[1:-1] & (kind[1:] != _SPACE) & (codes[:-1] == 32)
    start &= ~spaced
    before = np.flatnonzero(new[1:] & ~first[1:-1] & (kind[:-1] == _SPACE))
    start[before] = True  # the last of several spaces stands apart from them
    quotes = np.flatnonzero(new & (codes == ord("'")) & ~spaced)
    if len(quotes):
        ahead = np.concatenate([codes, np.zeros(3, np.uint32)])
        ends = np.concatenate([first, np.ones(3, bool)])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        pair = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & ~ends[quotes + 2]
        single = np.isin(one, [ord(c) for c in "stmd"])
        for found, size in ((single, 2), (pair & ~single, 3)):
            at = quotes[found & ~ends[quotes + 1]]
            start[at + 1] = False
            after = at + size
            start[after[after < len(codes)]] = True
    return lead[start]


class Encoder:
    """Token ids of whole blocks; keeps the pieces it has encoded."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.tokenizer = build_tokenizer(tokens)
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Encode new pieces and file them under their hashes."""
        new = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in new])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate([self.ids, np.concatenate(new).astype(np.int32)])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block, and how many belong to each text."""
        if not len(block.data):
            return np.empty(0, np.int32), np.zeros(block.size, np.int64)
        starts = piece_starts(block)
        ends = np.append(starts[1:], len(block.data))
        hashes = hash_ranges(block.data + np.uint64(1), starts, ends)
        distinct, example, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > PIECES_KEPT:
            self.forget()
        place = np.searchsorted(self.keys, distinct)
        unknown = np.ones(len(distinct), bool)
        there = place < len(self.keys)
        unknown[there] = self.keys[place[there]] != distinct[there]
        if unknown.any():
            raw = block.data.tobytes()
            at = example[unknown]
            self.learn(distinct[unknown], [raw[a:b].decode("utf-8") for a, b in zip(starts[at], ends[at])])
            place = np.searchsorted(self.keys, distinct)
        place = place[piece]
        sizes = self.sizes[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[gather(self.starts[place], sizes)], np.diff(total[np.searchsorted(starts, block.bounds)])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in turn, and how many each has."""
        sizes = self.token_sizes[ids]
        return self.token_bytes[gather(self.token_starts[ids], sizes)], sizes


@lru_cache(maxsize=2)
def encoder_of(tokens: tuple[bytes, ...]) -> Encoder:
    """One encoder for all tasks of a Python process."""
    return Encoder(tokens)


def encode_texts(docs: DataFrame, ranks: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add the token ``ids`` of every whole text and their ``offsets``.

    An offset is the character at which a token begins; a token that begins
    inside a character has that character's offset. Null counts as empty, and
    an empty text has no tokens. ``ranks`` is a file that the driver can read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def start():
        encoder = encoder_of(shared.value)

        def compute(block: Block) -> list[pa.Array]:
            ids, count = encoder.encode(block)
            sizes = encoder.token_sizes[ids]
            lead = np.cumsum((block.data & 0xC0) != 0x80) - 1
            begin = lead[np.cumsum(sizes) - sizes] if len(ids) else np.empty(0, np.int64)
            own = np.repeat(np.append(lead, -1)[block.bounds[:-1]] if len(lead) else np.zeros(block.size, int), count)
            return [lists(pa.array(ids, pa.int32()), count), lists(pa.array(begin - own, pa.int32()), count)]
        return compute

    return map_texts(docs, text, keep, "ids array<int>, offsets array<int>", start)


def decode_ids(encoded: DataFrame, ranks: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """Add the ``bytes`` that the token ids stand for (null: none).

    Tokens are joined before anything reads them as characters, so a character
    split over several tokens comes back whole: ``bytes`` cast to string.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    keep = [c for c in keep if c != "bytes"]
    source = encoded.select(*keep, F.coalesce(F.col(ids), F.expr("cast(array() as array<int>)")).alias("__ids"))
    schema = encoded.select(*keep, F.lit(b"").alias("bytes")).schema

    def run(batches):
        encoder = encoder_of(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                column = part.column(len(keep))
                values, sizes = encoder.decode(column.flatten().to_numpy())
                bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
                ends = np.concatenate([[0], np.cumsum(sizes)])[bounds].astype(np.int64)
                text = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                             [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values.tobytes())])
                kept = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, text.cast(pa.binary())], names=schema.names)

    return source.mapInArrow(run, schema)


def ranks_file(folder: str | None = None) -> str:
    """The rank file in a folder of vocabularies, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def tokenized_documents(spark: SparkSession, path: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text they decode to."""
    ranks = ranks_file()
    encoded = encode_texts(read_table(spark, path, "documents"), ranks, ["doc_id"]).drop("offsets")
    decoded = decode_ids(encoded, ranks, ["doc_id", "ids"])
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def with_tokens(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The documents with the token ids of their texts, ready for training."""
    return encode_texts(docs, ranks_file(), docs.columns).drop("offsets")
