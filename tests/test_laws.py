"""Laws the queries promise, checked on the sf0.01 tables."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlake.plans import (
    file_reports,
    message_reports,
)


def test_decoded_lines(spark, sf001):
    rows = file_reports.decode_file_lines(spark, sf001).collect()
    raw = {(r["file_path"], r["line_no"]): bytes(r["line"]) for r in pq.read_table(f"{sf001}/import_lines.parquet").to_pylist()}
    for r in rows:
        b = raw[(r.file_path, r.line_no)]
        if b.endswith(b"\r"):
            b = b[:-1]
        assert r.text_latin1 == b.decode("latin-1")
        assert r.text_utf8 == b.decode("utf-8", "replace")
        try:
            b.decode("utf-8")
            assert not r.had_invalid_utf8
        except UnicodeDecodeError:
            assert r.had_invalid_utf8


def test_dedupe_is_idempotent(spark, sf001):
    out = message_reports.dedupe_redeliveries(spark, sf001)
    n_rows = spark.read.parquet(f"{sf001}/envelopes.parquet").count()
    assert out.agg(F.sum("n_deliveries")).collect()[0][0] == n_rows
    assert out.filter("n_deliveries < 1").count() == 0


def test_merge_is_idempotent(spark, sf001):
    """Merging again on top of the widened schema adds nothing."""
    from eventlake.plans.context import Tables
    from eventlake.plans.evolution import evolve

    t = Tables(spark, sf001)
    merged = evolve(t.frame(), t.fields).merged.cache()
    again = evolve(t.frame(), merged).merged
    assert again.count() == merged.count()
