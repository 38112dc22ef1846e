"""Packing documents into training sequences of several lengths.

A document of more tokens than the longest window fills whole windows of that
length first. Its rest, like every shorter document, is routed to the shortest
window length (tier) that holds it. From the longest tier down, each such
piece opens a window, and shorter pieces fill the gap to the last token. What
finds no such partner is laid end to end and cut where a window of the longest
tier is full. So windows of the short tiers are always full and documents are
seldom cut.

Each task packs its own documents, some million tokens at a time, and nothing
is shuffled. Only the last few hundred tokens of each task remain over; these
are packed together in a second step. The windows of a tier are dealt to step
groups whose attention cost, the sum of squared piece lengths, is about equal.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from headway.llm.byte_bpe import Encoder
from headway.llm.tables import read_table
from headway.llm.text import gather, text_blocks
from headway.session import stored

TOKENIZER = "byte_bpe_50k.json"
#: Window lengths in tokens, longest first.
TIERS = (1024, 512, 256, 128)
#: The token that ends each document.
END = 0
#: Tokens that a task gathers before it packs them.
TOKENS_AT_ONCE = 1 << 21
#: Windows that one training step takes.
STEP_WINDOWS = 8

PIECE = ("start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tier int, "
         "step_group bigint, ids binary")


class FileEncoder(Encoder):
    """Token ids by a byte-level tokenizer file; names of special tokens in a text are ordinary text."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()


@lru_cache(maxsize=1)
def _encoder_of(description: str) -> FileEncoder:
    """One encoder for all tasks of a Python process."""
    return FileEncoder(description)


def _partners(supply: np.ndarray, gap: int) -> tuple[int, ...]:
    """One or two lengths in supply that fill the gap exactly, or none."""
    if supply[gap]:
        return (gap,)
    low = np.arange(1, gap // 2 + 1)
    pairs = low[(supply[low] > 0) & (supply[gap - low] > (2 * low == gap))]
    return (gap - int(pairs[0]), int(pairs[0])) if len(pairs) else ()


def plan_windows(sizes: np.ndarray, tiers: tuple[int, ...] = TIERS) -> tuple[np.ndarray, ...]:
    """Place items of the given lengths in windows; any item may be cut.

    Returns the pieces, those of a window in turn: item, start in it, length,
    window and the tier of the window. The last window may be incomplete; it has tier 0.
    """
    longest = tiers[0]
    item, start, length, window, tier = [], [], [], [], []
    n_windows = 0

    def put(pieces: list[tuple[int, int, int]], kind: int) -> None:
        nonlocal n_windows
        for i, s, n in pieces:
            item.append(i)
            start.append(s)
            length.append(n)
            window.append(n_windows)
            tier.append(kind)
        n_windows += 1

    for i in np.flatnonzero(sizes >= longest).tolist():
        for s in range(0, int(sizes[i]) - longest + 1, longest):
            put([(i, s, longest)], longest)
    rest = sizes % longest
    order = np.argsort(rest, kind="stable")
    supply = np.bincount(rest, minlength=longest + 1)
    supply[0] = 0
    ends = np.searchsorted(rest[order], np.arange(longest + 1), "right")

    def take(size: int) -> tuple[int, int, int]:
        supply[size] -= 1
        ends[size] -= 1
        i = int(order[ends[size]])
        return i, int(sizes[i]) - size, size

    loose = []
    for size in range(longest - 1, 0, -1):
        goal = min(t for t in tiers if t >= size)
        while supply[size]:
            opener = take(size)
            partners = () if goal == size else _partners(supply, goal - size)
            if partners or goal == size:
                put([opener, *map(take, partners)], goal)
            else:
                loose.append(opener)
    current, room = [], longest
    for i, s, n in loose:
        while n:
            part = min(n, room)
            current.append((i, s, part))
            s, n, room = s + part, n - part, room - part
            if not room:
                put(current, longest)
                current, room = [], longest
    if current:
        put(current, 0)
    return tuple(np.array(x, np.int64) for x in (item, start, length, window, tier))


def step_groups(cost: np.ndarray, tier: np.ndarray) -> np.ndarray:
    """Deal windows of the same tier to groups of at most STEP_WINDOWS with about the same cost."""
    group, n_groups = np.zeros(len(cost), np.int64), 0
    for t in np.unique(tier):
        own = np.flatnonzero(tier == t)
        own = own[np.argsort(-cost[own], kind="stable")]
        count = -(-len(own) // STEP_WINDOWS)
        turn, place = np.divmod(np.arange(len(own)), count)
        group[own] = n_groups + np.where(turn % 2, count - 1 - place, place)
        n_groups += count
    return group


class _Items:
    """Pieces of documents that wait for a window: their kept columns, place in the document and token ids."""

    def __init__(self, kept: pa.Table, start: np.ndarray, doc_tokens: np.ndarray, ids: np.ndarray, sizes: np.ndarray):
        self.kept, self.start, self.doc_tokens, self.ids, self.sizes = kept, start, doc_tokens, ids, sizes

    @classmethod
    def joined(cls, parts: list[_Items]) -> _Items:
        return cls(pa.concat_tables([p.kept for p in parts]),
                   *(np.concatenate([getattr(p, x) for p in parts]) for x in ("start", "doc_tokens", "ids", "sizes")))


def _arrow(values: np.ndarray | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def _binary(ids: np.ndarray, length: np.ndarray) -> pa.Array:
    """The bytes of ``length`` ids in turn, as a column."""
    bounds = np.concatenate([[0], np.cumsum(4 * length)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])


def _packed(parts: Iterator[_Items], schema: T.StructType, tiers: tuple[int, ...], at_once: int,
            last: bool) -> Iterator[pa.RecordBatch]:
    """Pack items as they come; the incomplete window at the end has a number only if this is the ``last`` step."""
    base = (TaskContext.get().partitionId() * 2 + last) << 33
    n_windows = n_groups = 0
    waiting: list[_Items] = []
    held, more = 0, True
    while more:
        part = next(parts, None)
        more = part is not None
        if more:
            waiting.append(part)
            held += len(part.ids)
        if not waiting or (more and held < at_once):
            continue
        items = _Items.joined(waiting)
        item, start, length, window, tier = plan_windows(items.sizes, tiers)
        first = np.cumsum(items.sizes) - items.sizes
        begin = first[item] + start
        if more:  # an incomplete window waits for further documents
            open_ = tier == 0
            rest = item[open_]
            waiting = [_Items(items.kept.take(pa.array(rest)), items.start[rest] + start[open_], items.doc_tokens[rest],
                              items.ids[gather(begin[open_], length[open_])], length[open_])] if len(rest) else []
            held = int(length[open_].sum())
            item, start, length, window, tier, begin = (x[~open_] for x in (item, start, length, window, tier, begin))
        if not len(item):
            continue
        opens = np.flatnonzero(np.diff(window, prepend=-1))
        before = np.cumsum(length) - length
        offset = before - np.repeat(before[opens], np.diff(np.append(opens, len(window))))
        tier = np.where(tier == 0, tiers[0], tier) if last else tier
        group = step_groups(np.add.reduceat(np.square(length), opens), tier[opens])[window]
        columns = {
            "start": items.start[item] + start, "length": length, "doc_tokens": items.doc_tokens[item],
            "sequence_id": pa.array(base + n_windows + window, mask=tier == 0), "offset": offset,
            "tier": tier.astype(np.int32), "step_group": base + n_groups + group,
            "ids": _binary(items.ids[gather(begin, length)].astype("<u4"), length)}
        kept = items.kept.take(pa.array(item))
        table = pa.table([*kept.columns, *map(_arrow, columns.values())], names=schema.names)
        n_windows += int(window[-1]) + 1
        n_groups += int(group.max()) + 1
        yield from table.combine_chunks().to_batches(max_chunksize=10_000)


def pack_documents(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text",
                   tiers: tuple[int, ...] = TIERS, keep_ids: bool = True, at_once: int = TOKENS_AT_ONCE) -> DataFrame:
    """Pack all whole texts; returns a row for each piece of a document.

    ``tokenizer`` is a byte-level tokenizer file that the driver can read,
    ``tiers`` are window lengths, longest first, and ``at_once`` is the number
    of tokens that a task gathers before it packs them. Each document ends with the
    token END, so a null or empty text has that token alone. To the ``keep``
    columns come:

    * ``start`` and ``length``: the tokens of the document before the piece and in it; ``doc_tokens``: all it has;
    * ``sequence_id`` and ``offset``: the window and the piece's place in it, without gaps;
    * ``tier``: the window's length; only a window that is not full needs padding, a few among all;
    * ``step_group``: windows of one tier for one training step;
    * ``ids``: the tokens as little-endian 32-bit numbers (left out without ``keep_ids``), and their ``ids_crc32``.
    """
    added = T._parse_datatype_string(PIECE)
    names = [*added.names, "ids_crc32"]
    keep = [c for c in keep if c not in names]
    source = docs.select(*keep, F.col(text).cast("string").alias("__text"))
    schema = T.StructType([source.schema[c] for c in keep] + added.fields)
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[_Items]:
        encoder = _encoder_of(shared.value)
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(len(keep))):
                ids, count = encoder.encode(block)
                ids = np.insert(ids, np.cumsum(count), END)
                kept = pa.table(batch.columns[:len(keep)], names=keep).slice(row, block.size)
                yield _Items(kept, np.zeros(block.size, np.int64), count + 1, ids, count + 1)
                row += block.size

    def left_over(batches: Iterable[pa.RecordBatch]) -> Iterator[_Items]:
        for batch in batches:
            start, length, doc_tokens, ids = batch.columns[len(keep):]
            yield _Items(pa.table(batch.columns[:len(keep)], names=keep), start.to_numpy(), doc_tokens.to_numpy(),
                         np.frombuffer(b"".join(ids.to_pylist()), "<u4"), length.to_numpy())

    def checked(packed: DataFrame) -> DataFrame:
        ids = F.col("ids") if keep_ids else F.when(F.col("sequence_id").isNull(), F.col("ids"))
        return packed.withColumn("ids_crc32", F.crc32("ids")).withColumn("ids", ids)

    first = stored(checked(source.mapInArrow(lambda batches: _packed(encoded(batches), schema, tiers, at_once, False), schema)), "packed")
    rest = first.where(F.col("sequence_id").isNull()).select(*keep, "start", "length", "doc_tokens", "ids")
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    together = (rest.repartition(-(-tokens // at_once) or 1)
                .mapInArrow(lambda batches: _packed(left_over(batches), schema, tiers, at_once, True), schema))
    both = first.where(F.col("sequence_id").isNotNull()).unionByName(checked(together))
    return both if keep_ids else both.drop("ids")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens, with a checksum of each piece's token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack_documents(read_table(spark, path, "documents"), tokenizer, ["doc_id"], keep_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group")
