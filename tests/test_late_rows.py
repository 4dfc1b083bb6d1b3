"""Window counts of a running stream that drops late rows, on small made-up messages."""

import datetime as dt
import json

from eventlake.sources.tables import ENVELOPE_SCHEMA, SCHEMAS
from eventlake.streaming.monitors import drifted_window_counts
from eventlake.streaming.sources import message_stream

START = dt.datetime(2026, 5, 4, 12)


def test_rows_of_ended_windows_are_dropped_and_their_state_goes(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    fields = spark.createDataFrame([("lap", None, "LapMs", "FLOAT", 1, START)], SCHEMAS["table_fields"])
    topic = f"{scratch}/topic"

    def send(*rows):
        data = [
            (mid, START + dt.timedelta(seconds=at), [("event_type", "lap")], bytearray(json.dumps({field: 1}).encode()))
            for mid, at, field in rows
        ]
        spark.createDataFrame(data, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)

    send(("a", 3, "Rain"), ("b", 4, "LapMs"), ("c", 21, "Rain"), ("c", 21, "Rain"))
    counts = drifted_window_counts(message_stream(spark, topic), fields)
    writer = counts.writeStream.format("memory").queryName("late_rows").option("checkpointLocation", f"{scratch}/checkpoint")
    query = writer.start()
    held, late = [], 0
    try:
        # The second batch holds a late row, a redelivery and a row that is older than the watermark but in time.
        for rows in ((), (("d", 5, "Rain"), ("c", 21, "Rain"), ("e", 20, "Wind")), (("f", 60, "LapMs"),)):
            if rows:
                send(*rows)
            query.processAllAvailable()
            held.append(sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]))
        late = sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])
        found = {(row.window_start.second, row.event_type): row.n_messages for row in spark.table("late_rows").collect()}
    finally:
        query.stop()
    assert found == {(0, "lap"): 1, (20, "lap"): 2}
    assert late == 1
    # Only the last message's id is left.
    assert held[-1] == 1 < held[1]
