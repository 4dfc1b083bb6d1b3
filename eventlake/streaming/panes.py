"""Early and on-time panes of drifted messages, fired while the stream runs, as the evolution step consumes them.

The drifted messages of a 10-second window and event type form a group.
Its ``early`` pane fires one second after the first message that arrives and
holds the messages published up to then; its ``on_time`` pane fires at the
window's end and holds only those that no pane held before.  A pane without
messages is not emitted.

Time is publish time: a timer fires once the stream has seen a message
published at or after it.  That keeps the panes the same however the stream is
cut into batches.  A message whose window has ended before its batch is late
and dropped.  Each group keeps its counts and the ids it has met in the
stream's state, so a message delivered again counts once, and all of that goes
when the window ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlake.operators.conformance import conformance, drop_lookup, unknown_key_paths
from eventlake.operators.messages import UNKNOWN_FIELD, decode_payload, extract_event_type, usable
from eventlake.operators.shapes import with_shape

#: State store that keeps keyed state outside the heap and supports timers.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MILLI, SECOND = 1000, 1_000_000
GROUP_STATE = "early_until bigint, fired boolean, early bigint, early_fields array<string>, later bigint, later_fields array<string>"
PANE = "window_end bigint, event_type string, pane string, fired_at bigint, n_messages bigint, new_fields array<string>"


class PaneProcessor(StatefulProcessor):
    """Collects one group, keyed by window end (microseconds) and event type, and fires its panes."""

    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", GROUP_STATE)
        self.met = handle.getMapState("met", "message_id string", "met boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        end = key[0]
        if end <= timerValues.getCurrentWatermarkInMs() * MILLI:
            return
        # Every question to the state takes longer than the rest, so a new group asks for no ids.
        group = self.group.get()
        for part in rows:
            is_new = group is None
            if is_new:
                until = int(min(part["published"].min() + self.delay, end))
                group = (until, False, 0, [], 0, [])
                self.handle.registerTimer(-(-until // MILLI))
                self.handle.registerTimer(-(-end // MILLI))
            until, fired, early, early_fields, later, later_fields = group
            part = part.drop_duplicates("message_id")
            if not is_new:
                part = part[[not self.met.containsKey((message_id,)) for message_id in part["message_id"]]]
            for message_id in part["message_id"]:
                self.met.updateValue((message_id,), (True,))
            soon = (part["published"] <= until) & (not fired)
            early_fields = sorted({*early_fields, *(name for names in part["new_fields"][soon] for name in names)})
            later_fields = sorted({*later_fields, *(name for names in part["new_fields"][~soon] for name in names)})
            group = (until, fired, early + int(soon.sum()), early_fields, later + int((~soon).sum()), later_fields)
        self.group.update(group)
        yield from ()

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        group = self.group.get()
        if group is None:
            return
        end, event_type = key
        until, fired, early, early_fields, later, later_fields = group
        panes = [] if fired else [(end, event_type, "early", until, early, list(early_fields))]
        if expiredTimerInfo.getExpiryTimeInMs() * MILLI >= end:
            panes += [(end, event_type, "on_time", end, later, list(later_fields))] if later else []
            self.group.clear()
            self.met.clear()
        else:
            self.group.update((until, True, early, early_fields, later, later_fields))
        if panes:
            yield pd.DataFrame(panes, columns=["window_end", "event_type", "pane", "fired_at", "n_messages", "new_fields"])

    def close(self) -> None:
        pass


def drifted_panes(stream: DataFrame, fields: DataFrame, width: str = "10 seconds", delay_seconds: float = 1) -> DataFrame:
    """The panes of a stream of envelopes, as a stream: ``fired_at`` is the publish time at which each fires.

    ``new_fields`` are the paths of the fields that the stored schemas lack.
    Sets the session's state store to one that supports timers.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    messages = decode_payload(extract_event_type(stream.withWatermark("publish_ts", "0 seconds"), fields))
    checked = conformance(with_shape(usable(messages)), fields).where(F.col("status") == UNKNOWN_FIELD)
    checked = drop_lookup(checked.withColumn("new_fields", unknown_key_paths(F.col("top"), F.col("sub"))))
    span = F.window("publish_ts", width)
    # Only plain numbers go on: a column with a watermark would drop messages of windows that are still open.
    rows = checked.withColumn("span", span).select(
        F.unix_micros("span.end").alias("window_end"),
        "event_type",
        "message_id",
        F.unix_micros("publish_ts").alias("published"),
        "new_fields",
    )
    panes = rows.groupBy("window_end", "event_type").transformWithStateInPandas(
        PaneProcessor(int(delay_seconds * SECOND)), PANE, "Append", "EventTime"
    )
    end = F.timestamp_micros("window_end")
    return panes.select(
        (end - F.expr(f"INTERVAL {width}")).alias("window_start"),
        end.alias("window_end"),
        "event_type",
        "pane",
        F.timestamp_micros("fired_at").alias("fired_at"),
        "n_messages",
        "new_fields",
    )
