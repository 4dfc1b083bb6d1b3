"""Game crashes by build and message, to see which fault to mend first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.typed import SPARK_TYPES, schema_rows, typed_projection
from eventlake.plans.context import Tables
from eventlake.plans.ingest import ingest_outcome

#: The fields of a crash that the report uses, and their types.
CRASH_FIELDS = {"EventId": "STRING", "GameChangelist": "FLOAT", "ErrorMessage": "STRING", "PlayerId": "STRING"}


def crash_report(spark: SparkSession, tables_dir: str, event_type: str = "client_crash") -> DataFrame:
    """Crashes and the players they hit, per build and error message.

    Messages that share an event id are one crash, that of the earliest.
    Values are those of the event table; a field that the table lacks, or
    stores under another type, is null.
    """
    t = Tables(spark, tables_dir)
    result = ingest_outcome(t.envelopes, t.fields)
    accepted = result.outcome.where(F.col("error_code").isNull() & (F.col("event_type") == event_type))
    stored = [row for row in schema_rows(result.evolution.merged, event_type) if row[0] is None and CRASH_FIELDS.get(row[1]) == row[2]]
    typed = typed_projection(accepted, stored, ["message_id", "publish_ts"])
    for name in CRASH_FIELDS.keys() - set(typed.columns):
        typed = typed.withColumn(name, F.lit(None).cast(SPARK_TYPES[CRASH_FIELDS[name]]))
    own = F.when(F.col("EventId").isNull(), F.col("message_id"))
    earliest = F.min_by(F.struct("publish_ts", "GameChangelist", "ErrorMessage", "PlayerId"), F.struct("publish_ts", "message_id"))
    crashes = typed.groupBy("EventId", own.alias("own")).agg(earliest.alias("crash")).select("crash.*")
    return crashes.groupBy(F.col("GameChangelist").alias("game_changelist"), F.col("ErrorMessage").alias("error_message")).agg(
        F.count(F.lit(1)).alias("n_crashes"),
        F.count_distinct("PlayerId").alias("n_players"),
        F.min("publish_ts").alias("first_seen"),
        F.max("publish_ts").alias("last_seen"),
    )
