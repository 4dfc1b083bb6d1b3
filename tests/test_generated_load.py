"""Generated load on its way through the topic, and names that messages must not bring."""

import datetime as dt
import json

from eventlake.plans.schema_reports import invalid_names
from eventlake.sources.generate import generate_batch, generate_stream, publish_stream
from eventlake.sources.tables import ENVELOPE_SCHEMA, SCHEMAS

START = dt.datetime(2026, 5, 4, 12)
FIELDS = [("lap", None, "LapMs", "FLOAT", 1, START), ("lap", None, "Pit", "RECORD", 1, START), ("lap", "Pit", "tyres", "STRING", 1, START)]


def test_a_generated_stream_fills_the_topic_with_the_rows_of_the_batch(spark, scratch):
    fields = spark.createDataFrame(FIELDS, SCHEMAS["table_fields"])
    stream = generate_stream(spark, fields, "lap", qps=40, drift_rate=0.3, source="rate-micro-batch")
    for _ in range(2):
        publish_stream(stream, f"{scratch}/topic", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    found = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/topic").collect()
    expected = generate_batch(spark, fields, "lap", n=len(found), qps=40, drift_rate=0.3).select(*found[0].asDict()).collect()
    assert len(found) >= 80 and sorted(found) == sorted(expected)


def test_names_count_whatever_their_values(spark, scratch):
    """Made-up messages whose unsafe keys hold nulls and empty objects."""
    events = [{"bad key": None, "LapMs": 1}, {"worse-key": {}, "Pit": {"no way": None, "Tyres": "soft"}}, {"bad key": 2, "lapms": 3}]
    rows = [(str(at), START, [("event_type", "lap")], bytearray(json.dumps(event).encode())) for at, event in enumerate(events)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/envelopes.parquet")
    spark.createDataFrame(FIELDS, SCHEMAS["table_fields"]).write.parquet(f"{scratch}/table_fields.parquet")
    found = {(row.scope, row.name, row.reason): row.n_messages for row in invalid_names(spark, scratch).collect()}
    assert found == {
        ("field", "bad key", "pattern"): 2,
        ("field", "worse-key", "pattern"): 1,
        ("field", "no way", "pattern"): 1,
        ("field", "Tyres", "case"): 1,
        ("field", "lapms", "case"): 1,
    }
