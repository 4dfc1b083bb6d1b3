"""Synthetic load: messages whose payloads match a table's stored schema.

Values are derived from a hash of ``(seed, tick, field)``, so the same
parameters always give the same rows, in batch (``spark.range``) or as a
stream (the ``rate`` source), with no per-row Python.  FLOAT fields get JSON
numbers, TIMESTAMP fields ISO instants ending in ``Z`` and STRING fields
non-empty text that reads neither as a number nor as a date.  With
``drift_rate`` a share of messages also carries a state name or a zip code,
equally likely, in a field that the table lacks, to exercise schema drift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.typed import schema_rows

#: Field names whose generated value is fixed by the message itself.
EVENT_NAME = "EventName"
EVENT_ID = "EventId"
#: Drift fields added by the drift generator: a state name, or a five-digit zip code.
DRIFT_STATE = "State"
DRIFT_ZIP = "ZipCode"
#: US state names used for drift values.
STATES = ["Oregon", "Texas", "Ohio", "Maine", "Iowa", "Utah", "Idaho", "Nevada"]


def _h(seed: int, tick: Column, salt: str) -> Column:
    """A non-negative 62-bit hash of (seed, tick, salt)."""
    return F.pmod(F.xxhash64(F.lit(seed), tick, F.lit(salt)), F.lit(1 << 62))


def _value(kind: str, name: str, seed: int, tick: Column, start: Column) -> Column:
    h = _h(seed, tick, name)
    if kind == "FLOAT":
        return (F.pmod(h, F.lit(1_000_000)) / F.lit(100.0)).cast("double")
    if kind == "TIMESTAMP":
        ts = F.timestamp_micros(F.unix_micros(start) - F.pmod(h, F.lit(86_400_000_000)))
        return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.concat(F.lit(name.lower()[:12] + "-"), F.lower(F.hex(F.pmod(h, F.lit(1 << 40)))), F.lit("x"))


def payload_struct(rows, event_type: str, seed: int, tick: Column, start: Column) -> Column:
    """A struct with exactly the table's top-level fields (records with their subfields)."""
    subs: dict[str, list[tuple[str, str]]] = {}
    for parent, name, typ in rows:
        if parent is not None:
            subs.setdefault(parent, []).append((name, typ))
    cols = []
    for parent, name, typ in rows:
        if parent is not None:
            continue
        if name == EVENT_NAME:
            value = F.lit(event_type)
        elif name == EVENT_ID:
            value = F.concat(F.lit(f"gen-{seed}-"), tick.cast("string"))
        elif typ == "RECORD":
            inner = [_value(t, f"{name}.{n}", seed, tick, start).alias(n) for n, t in subs.get(name, [])]
            value = F.struct(*inner) if inner else F.struct(F.lit("x").alias("value"))
        else:
            value = _value(typ, name, seed, tick, start)
        cols.append(value.alias(name))
    return F.struct(*cols)


def _unstored(name: str, stored: set[str]) -> str:
    """``name``, or where the table already has that field, the first of name2, name3, ... it lacks."""
    taken = {field.lower() for field in stored}
    return next(key for key in (name, *(f"{name}{at}" for at in range(2, len(stored) + 3))) if key.lower() not in taken)


def messages_from_ticks(
    ticks: DataFrame,
    rows,
    event_type: str,
    qps: int,
    seed: int,
    start: str,
    drift_rate: float = 0.0,
) -> DataFrame:
    """Turn a frame of ticks (``value`` = 0, 1, 2, ...) into envelope rows."""
    tick = F.col("value")
    start_ts = F.to_timestamp(F.lit(start))
    payload = payload_struct(rows, event_type, seed, tick, start_ts)
    json = F.to_json(payload)
    if drift_rate > 0:
        bucket = F.pmod(_h(seed, tick, "drift"), F.lit(1_000_000)) / F.lit(1_000_000.0)
        state = F.element_at(F.array(*[F.lit(s) for s in STATES]), (F.pmod(_h(seed, tick, "state"), F.lit(len(STATES))) + 1).cast("int"))
        zip_code = F.format_string("%05d", F.pmod(_h(seed, tick, "zip"), F.lit(100_000)))
        stored = {name for _, name, _ in rows}
        state_key, zip_key = _unstored(DRIFT_STATE, stored), _unstored(DRIFT_ZIP, stored)
        extra = (
            F.when(bucket < drift_rate / 2, F.concat(F.lit(f', "{state_key}": "'), state, F.lit('"')))
            .when(bucket < drift_rate, F.concat(F.lit(f', "{zip_key}": "'), zip_code, F.lit('"')))
            .otherwise(F.lit(""))
        )
        json = F.concat(F.substring(json, F.lit(1), F.length(json) - 1), extra, F.lit("}"))
    return ticks.select(
        F.format_string("%012d", tick).alias("message_id"),
        F.timestamp_micros(F.unix_micros(start_ts) + F.floor(tick * F.lit(1_000_000) / F.lit(qps)).cast("bigint")).alias(
            "publish_ts"
        ),
        F.lit(event_type).alias("event_type"),
        F.array(F.struct(F.lit("event_type").alias("key"), F.lit(event_type).alias("value"))).alias("attributes"),
        F.encode(json, "UTF-8").alias("payload"),
    )


def generate_batch(
    spark: SparkSession,
    fields: DataFrame,
    event_type: str = "match_end",
    n: int = 100_000,
    qps: int = 1000,
    seed: int = 0,
    start: str = "2026-03-15T00:00:00Z",
    drift_rate: float = 0.0,
) -> DataFrame:
    """``n`` messages for ``event_type`` as a batch, spread over the default parallelism."""
    rows = schema_rows(fields, event_type)
    ticks = spark.range(0, n, 1, spark.sparkContext.defaultParallelism).withColumnRenamed("id", "value")
    return messages_from_ticks(ticks, rows, event_type, qps, seed, start, drift_rate)


def generate_stream(
    spark: SparkSession,
    fields: DataFrame,
    event_type: str = "match_end",
    qps: int = 1000,
    seed: int = 0,
    start: str = "2026-03-15T00:00:00Z",
    drift_rate: float = 0.0,
    source: str = "rate",
) -> DataFrame:
    """The same messages as an unbounded stream emitting ``qps`` rows per second.

    With the source ``rate-micro-batch`` each batch holds ``qps`` rows, however long it takes.
    """
    rows = schema_rows(fields, event_type)
    size = "rowsPerSecond" if source == "rate" else "rowsPerBatch"
    ticks = spark.readStream.format(source).option(size, str(qps)).load().select("value")
    return messages_from_ticks(ticks, rows, event_type, qps, seed, start, drift_rate)


def publish_stream(messages: DataFrame, topic: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append generated messages to a topic folder, from which the ingest job reads them like live events."""
    writer = messages.select("message_id", "publish_ts", "attributes", "payload").writeStream.format("parquet")
    writer = writer.option("path", topic).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
