"""Panes of drifted messages, fired by a running stream, on small made-up messages."""

import datetime as dt
import json

import pytest

from eventlake.sources.tables import ENVELOPE_SCHEMA, SCHEMAS
from eventlake.streaming.panes import drifted_panes
from eventlake.streaming.runner import run_append
from eventlake.streaming.sources import message_stream

START = dt.datetime(2026, 5, 4, 12)


@pytest.fixture()
def fields(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    # Each partition of keyed state starts a worker in every batch.
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield spark.createDataFrame([("lap", None, "LapMs", "FLOAT", 1, START)], SCHEMAS["table_fields"])
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _send(spark, topic, rows):
    data = [
        (mid, START + dt.timedelta(seconds=at), [("event_type", "lap")], bytearray(json.dumps(event).encode()))
        for mid, at, event in rows
    ]
    spark.createDataFrame(data, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def _panes(rows):
    return {(r.window_start.second, r.pane): (r.fired_at.second, r.n_messages, r.new_fields) for r in rows.collect()}


def test_panes_fire_while_the_stream_runs(spark, scratch, fields):
    topic = f"{scratch}/topic"
    _send(spark, topic, [("a", 1, {"LapMs": 1, "Rain": 2}), ("b", 1.5, {"LapMs": 1, "Wind": 2}), ("c", 3, {"LapMs": 1})])
    writer = drifted_panes(message_stream(spark, topic), fields).writeStream.format("memory").queryName("fired_panes")
    query = writer.option("checkpointLocation", f"{scratch}/checkpoint").start()
    try:
        query.processAllAvailable()
        first = {(0, "early"): (2, 2, ["Rain", "Wind"])}
        assert query.isActive and _panes(spark.table("fired_panes")) == first
        # One message again, a new one, and one that ends the window and opens the next.
        _send(spark, topic, [("a", 1, {"LapMs": 1, "Rain": 2}), ("d", 5, {"Fog": 1}), ("e", 12, {"Fog": 1})])
        query.processAllAvailable()
        second = first | {(0, "on_time"): (10, 1, ["Fog"])}
        assert _panes(spark.table("fired_panes")) == second
        # The first window has ended, so its message is late; the next one has fired early by now.
        _send(spark, topic, [("f", 6, {"Hail": 1}), ("g", 14, {"LapMs": 1})])
        query.processAllAvailable()
        assert _panes(spark.table("fired_panes")) == second | {(10, "early"): (13, 1, ["Fog"])}
    finally:
        query.stop()


def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch, fields):
    topic, folder = f"{scratch}/topic", f"{scratch}/run"

    def run():
        return _panes(run_append(drifted_panes(message_stream(spark, topic), fields), folder))

    _send(spark, topic, [("a", 1, {"Rain": 2}), ("b", 3, {"LapMs": 1})])
    assert run() == {(0, "early"): (2, 1, ["Rain"])}
    _send(spark, topic, [("a", 1, {"Rain": 2}), ("c", 3.5, {"Fog": 2}), ("d", 21, {"LapMs": 1})])
    assert run() == {(0, "early"): (2, 1, ["Rain"]), (0, "on_time"): (10, 1, ["Fog"])}
