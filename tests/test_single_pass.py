"""Messages are read, and shapes and values tested, no more often than needed; on small made-up events."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlake.operators.infer import infer_fields
from eventlake.operators.messages import message_frame
from eventlake.operators.schema_lookup import build_lookup
from eventlake.plans.ingest import ingest_outcome
from eventlake.sources.tables import ENVELOPE_SCHEMA, SCHEMAS

START = dt.datetime(2026, 5, 4, 12)


def _fields(spark, *rows):
    return spark.createDataFrame([("lap", *row, 1, START) for row in rows], SCHEMAS["table_fields"])


def _envelopes(spark, events):
    rows = [
        (str(at), START + dt.timedelta(hours=at), [("event_type", "lap")], bytearray(json.dumps(event).encode()))
        for at, event in enumerate(events)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_good_values_are_those_that_no_other_field_can_spoil(spark):
    fields = _fields(
        spark, (None, "LapMs", "FLOAT"), (None, "Note", "STRING"), (None, "note", "STRING"), (None, "a-b", "STRING"),
        (None, "Car", "RECORD"), ("Car", "Team", "STRING"), ("LapMs", "x", "FLOAT"),
    )
    good = build_lookup(fields).select(F.explode("good")).collect()
    assert sorted(row[0] for row in good) == [
        "FLOAT.Car\0Team", "FLOAT:LapMs", "RECORD:Car", "STRING.Car\0Team", "TIMESTAMP.Car\0Team",
    ]


def test_inference_reads_the_messages_once(spark):
    fields = _fields(spark, (None, "LapMs", "FLOAT"))
    inferred = infer_fields(message_frame(_envelopes(spark, [{"LapMs": 1, "Car": {"Team": "x"}}]), fields))
    leaves = inferred._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert {leaves.apply(at).nodeName().split(" ")[0] for at in range(leaves.size())} == {"InMemoryRelation"}
    assert {(row.parent, row.field_name) for row in inferred.collect()} == {(None, "LapMs"), (None, "Car"), ("Car", "Team")}


def test_ingest_keeps_values_only_of_messages_that_do_not_fit_yet(spark):
    envelopes = _envelopes(spark, [{"Level": 3}, {"Level": 4, "Zone": "north"}])
    result = ingest_outcome(envelopes, _fields(spark, (None, "Level", "FLOAT")))
    assert [row.message_id for row in result.checked.where("cells is not null").select("message_id").collect()] == ["1"]
    outcome = result.outcome.select("message_id", "destination", F.transform("cells", lambda cell: cell["name"]).alias("names"))
    assert {row.message_id: (row.destination, row.names) for row in outcome.collect()} == {"0": ("lap", ["Level"]), "1": ("lap", ["Level", "Zone"])}
