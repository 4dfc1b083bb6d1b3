"""Global ranks and prefix maxima over many partitions, and streams over tables of several files."""

import datetime as dt

import pytest
from eventlake.functions.names import is_safe_name
from eventlake.operators.conformance import conformance
from eventlake.operators.messages import UNKNOWN_FIELD, message_frame
from eventlake.plans import generate, schema_reports
from eventlake.sources.tables import read_fields, read_table
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The tables with the envelopes dealt out over several files, by a path with a scheme."""
    folder = f"file://{tmp_path_factory.mktemp('tables')}"
    read_table(spark, sf001, "envelopes").repartition(3).write.parquet(f"{folder}/envelopes.parquet")
    read_fields(spark, sf001).write.parquet(f"{folder}/table_fields.parquet")
    return folder


def test_generated_drift_is_valid_and_unknown(spark, sf001):
    fields = read_fields(spark, sf001)
    frame = message_frame(generate.generate_drift(spark, sf001, n=400, drift_rate=0.5).drop("event_type"), fields)
    assert frame.filter("not is_object").count() == 0
    statuses = {r.status: r["count"] for r in conformance(frame, fields).groupBy("status").count().collect()}
    assert set(statuses) == {"FITS", UNKNOWN_FIELD} and 120 < statuses[UNKNOWN_FIELD] < 280


def test_names_end_where_they_end(spark):
    names = spark.createDataFrame([("ok",), ("bad\n",), ("1bad",)], "name string")
    assert [r[0] for r in names.select(is_safe_name(F.col("name"))).collect()] == [True, False, False]


def test_column_order_does_not_follow_the_field_table(spark, sf001, odd):
    columns = schema_reports.conform_null_fill(spark, sf001).columns
    assert columns == schema_reports.conform_null_fill(spark, odd).columns
    assert columns[:4] == ["message_id", "EventName", "EventId", "TitleId"]
