import hashlib
import re

import pytest

from headway.llm import secrets

# Credentials made up for the test.
ODD_TEXTS = ["", None, 'é password = "hunter2hunter2" and token=abc', "token=token : abcdefg", "API_KEY:'aaaaaa' AKIA" + "B" * 16,
             "AKIAAKIA" + "C" * 12 + "d", "0123456789abcdef01234567 " * 3, "x" + "a" * 23 + "A" + "f" * 30, "ſecret=aaaaaaa SECRET  :  aaaaaaa",
             "\U0001f600 passwd=aaaaaaaa", "-----BEGIN RSA PRIVATE KEY----- secret=secret=12", "plain " * 50000 + "secret='a.b/c=d+e'"]


def expected(text):
    kinds = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}", kind) for i, (kind, (pattern, group, least)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return sorted(found)


def test_spans_equal_regular_expressions(spark, tmp_path):
    spark.createDataFrame(list(enumerate(ODD_TEXTS * 2)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for r in rows:
        found = expected(ODD_TEXTS[r.doc_id % len(ODD_TEXTS)])
        spans = ",".join(x[2] for x in found)
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), (ODD_TEXTS[r.doc_id % len(ODD_TEXTS)], r.spans, spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x[3] == k for x in found) for k in ("assign", "access", "hex"))
        assert set(filter(None, spans.split(","))) <= set(r.spans.split(","))


def test_ledger_scans_only_new_texts_and_rules(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    docs = spark.createDataFrame([(1, "secret=abcdef"), (2, "secret=abcdef"), (3, "clean")], "doc_id int, text string")
    filed = lambda: spark.read.parquet(ledger).groupBy("rule_version").count().orderBy("count").collect()
    assert [len(r.findings) for r in secrets.find_secrets(docs, ledger).orderBy("doc_id").collect()] == [1, 1, 0]
    more = docs.union(spark.createDataFrame([(3, "passwd: 123456"), (4, "clean")], docs.schema))
    found = secrets.find_secrets(more, ledger).orderBy("doc_id", "blob").collect()
    assert sorted((r.doc_id, len(r.findings)) for r in found) == [(1, 1), (2, 1), (3, 0), (3, 1), (4, 0)]
    assert [r["count"] for r in filed()] == [3]
    secrets.find_secrets(docs, ledger, rules=secrets.BASE_RULES).count()
    assert [r["count"] for r in filed()] == [2, 3]


def test_secrets_are_masked(spark):
    docs = spark.createDataFrame([(1, "a secret=abcdef b", 17, "x"), (2, None, None, None), (3, "clean", 5, None)],
                                 "doc_id bigint, text string, n_chars bigint, findings string")
    kept = secrets.without_secrets(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "text", "n_chars").collect()) == [(1, "a [secret] b", 12), (2, None, None), (3, "clean", 5)]


def test_a_text_lost_from_the_ledger_is_not_clean(spark, tmp_path):
    docs = spark.createDataFrame([(1, "secret=abcdef")], "doc_id int, text string")  # made up for the test
    found = secrets.find_secrets(docs, str(tmp_path / "ledger"))
    for file in (tmp_path / "ledger").glob("part-*"):
        file.unlink()
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not exist|lacks a text"):
        found.collect()
