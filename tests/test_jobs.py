"""The ingest job with real writes, on small made-up envelopes."""

import datetime as dt
import json

from pyspark.sql import functions as F

from eventlake.plans.import_job import ImportJob
from eventlake.sources.tables import ENVELOPE_SCHEMA, read_table

# Made-up events of a racing game; the second adds a record, a subfield and a plain field.
LAP = {"Track": "harbour", "LapMs": 81250, "Pit": {"tyres": "soft"}}
LONG_LAP = {"Track": "harbour", "LapMs": 90100, "Pit": {"tyres": "hard", "fuel": 12.5}, "Crash": {"corner": 4}, "Rain": "light"}


def _envelopes(spark, rows):
    data = [
        (mid, ts, [{"key": "event_type", "value": et}] if et else [], payload.encode("utf-8") if isinstance(payload, str) else payload)
        for mid, ts, et, payload in rows
    ]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def test_landing_files_are_published_once(spark, scratch, sf001):
    lines = read_table(spark, sf001, "import_lines")
    first = lines.select("file_path").orderBy("file_path").first().file_path
    job = ImportJob(spark, scratch)
    job.publish(lines.filter(F.col("file_path") == first))
    job.publish(lines)
    job.publish(lines)
    messages = job.messages()
    assert messages.count() == messages.select("message_id").distinct().count() == lines.count()
