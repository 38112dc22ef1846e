import hashlib
import random

import tiktoken
from pyspark.sql import functions as F

from headway.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(byte_bpe.ranks_file()))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_offsets_and_round_trip(spark):
    draw = random.Random(3)
    parts = ["a", "aa", "the", " ", "  ", "\n", "　", "\t", "é", "é", "1", "²", "!!", "'", "'s", "'re", "'ll", "'x",
             "的", "\U0001f600", "<|endoftext|>", "THING", "\x85", "\x1c"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(4000)]
    texts += [None, "", " ", "'s", "don't they'll 've", " 's", "word " * 100000, "a" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("ids", F.lit("clash"))
    ranks = byte_bpe.ranks_file()
    encoded = byte_bpe.encode_texts(docs, ranks, ["doc_id", "ids"])
    expected = reference()
    rows = byte_bpe.decode_ids(encoded, ranks, ["doc_id", "ids", "offsets"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == expected.encode_ordinary(text), repr(text[:200])
        assert bytes(r.bytes) == text.encode()
        assert r.offsets == (expected.decode_with_offsets(r.ids)[1] if r.ids else [])


def test_every_character_falls_into_the_same_pieces(spark):
    texts = [" ".join(f"a{chr(c)} {chr(c)}b{chr(c)}" for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000)
             for start in range(0, 0x32000, 4096)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    expected = reference()
    for r in byte_bpe.encode_texts(docs, byte_bpe.ranks_file(), ["doc_id"]).collect():
        assert r.ids == expected.encode_ordinary(texts[r.doc_id]), hex(4096 * r.doc_id)


def test_digests_of_documents(spark, tmp_path):
    texts = {1: "Some words, twice. Some words.", 2: None}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in byte_bpe.tokenized_documents(spark, str(tmp_path)).collect():
        ids = reference().encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert byte_bpe.encode_texts(docs, byte_bpe.ranks_file(), ["doc_id"]).count() == 0
