import csv
import io
import zipfile

import pytest
from headway import jobs
from headway.schema import FEED_TABLES

# Names made up for the test: quotes, separators, line ends, trailing spaces and two forms of one letter.
NAMES = ['say "hi"', "a,b", "two\r\nlines", "one\nline", "tail  ", "café", "café", " x", '"', "\U0001f68c", "'", "\\", "a\tb"]


def test_valid_rows_of_stored_feeds_are_exported(spark, sf001):
    kept = {(r.feed_id, r.table_name): r.n_kept for r in jobs.load_valid_rows(spark, sf001).collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.export_clean_feeds(spark, sf001).collect()}
    for (feed_id, table), n in kept.items():
        assert max(found[feed_id, table, c][0] for c in FEED_TABLES[table].column_names) <= n
        for c in FEED_TABLES[table].not_null:
            assert found[feed_id, table, c][0] == n
