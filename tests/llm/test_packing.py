import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headway.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
TOKENIZER = Tokenizer.from_file(FILE)
TOKENIZER.encode_special_tokens = True


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [packing.END]


def check_windows(rows):
    """Pieces lie in their windows without gaps; returns the padding of each tier."""
    windows = defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append(r)
    padding = defaultdict(int)
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert len({(p.tier, p.step_group) for p in pieces}) == 1
        used = sum(p.length for p in pieces)
        assert used <= pieces[0].tier
        padding[pieces[0].tier] += pieces[0].tier - used
    return padding


@pytest.mark.parametrize("at_once", [1 << 21, 3000])
def test_every_token_lies_in_one_piece(spark, at_once):
    draw = random.Random(5)
    words = ["stop", "l'arrêt", "<|endoftext|>", "42", "\n\n", "到", "don't", "  "]
    texts = [" ".join(draw.choices(words, k=int(draw.paretovariate(0.6)) % 3000)) for _ in range(300)]
    texts += [None, "", "same words " * 40, "same words " * 40, "long " * 20000] + ["copy of a text"] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("offset", F.lit("clash"))
    rows = packing.pack_documents(docs.repartition(3), FILE, ["doc_id", "offset"], at_once=at_once).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(range(len(texts)))
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.start)
        ids = ids_of(texts[doc])
        assert [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()] == ids
        for r in own:
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    padding = check_windows(rows)
    assert all(padding[t] == 0 for t in packing.TIERS[1:]) and padding[packing.TIERS[0]] < packing.TIERS[0]


def test_short_documents_fill_gaps_uncut():
    sizes = np.array([1000, 24, 600, 400, 24, 500, 12, 128, 100, 28])
    item, start, length, window, tier = packing.plan_windows(sizes)
    whole = sorted((int(tier[window == w][0]), *sizes[item[window == w]].tolist()) for w in set(window.tolist()))
    assert whole == [(128, 100, 28), (128, 128), (512, 500, 12), (1024, 600, 400, 24), (1024, 1000, 24)]
    assert (length == sizes[item]).all() and not start.any()


def test_step_groups_have_similar_costs():
    draw = np.random.default_rng(1)
    cost, tier = draw.integers(1, 1_000_000, 803), draw.choice([1024, 512], 803)
    group = packing.step_groups(cost, tier)
    assert np.bincount(group).max() <= packing.STEP_WINDOWS
    for t in (1024, 512):
        own = np.unique(group[tier == t])
        assert not set(own) & set(group[tier != t])
        sums = np.bincount(group, cost)[own]
        full = sums[np.bincount(group)[own] == packing.STEP_WINDOWS]
        assert full.max() < 1.3 * full.min()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert packing.pack_documents(docs, FILE, ["doc_id"]).count() == 0
