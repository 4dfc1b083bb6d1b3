"""The ingest decision for a batch of messages (evolving mode).

Every message gets exactly one destination: its event type's table, or
``dead_letters`` with an error code, the first that applies:

1. MISSING_EVENT_TYPE / INVALID_NAME from the ``event_type`` attribute;
2. INVALID_JSON when the payload is not exactly one JSON object;
3. INVALID_NAME / TYPE_MISMATCH against the *widened* schema of its type
   (stored fields keep their types, new fields take their inferred type).

Drift (new fields) is not an error in this mode: the schema widens first
and the row is accepted.  The decision is a pure function of the batch and
the stored schemas, so replaying a batch gives the same outcome.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.conformance import conformance, drop_lookup
from eventlake.operators.messages import FITS, INVALID_JSON, INVALID_NAME, TYPE_MISMATCH, message_frame, with_parsed
from eventlake.operators.shapes import by_shape, join_shapes, with_shape
from eventlake.plans.evolution import Evolution, check_stored, evolve_checked

DEAD_LETTERS = "dead_letters"


@dataclass
class IngestResult:
    evolution: Evolution
    outcome: DataFrame  # message frame + stored_status, status, error_code, destination
    checked: DataFrame  # the persisted shapes of messages, checked against the stored schemas
    messages: DataFrame  # the persisted batch


def decide(frame: DataFrame, fields: DataFrame, field_count: int | None = None) -> IngestResult:
    """Evolve the schemas on ``frame``, a message frame without cells, and decide each message's destination.

    The batch is parsed once and persisted (memory, spilling to disk) with the
    shape of each message.  Schemas are widened from the shapes, and each
    shape is checked once, against the stored and the widened schema.  A shape
    that fits its stored schema also fits the widened one, since no field is
    added that equals a stored one ignoring case; so only the others are
    checked again.  ``outcome`` parses payloads anew where a parsed column of
    it is used, which takes less than keeping them.  The widened field table
    is small; it is materialised (cached and counted) so its size is known
    before it is broadcast.  Callers running jobs unpersist ``messages`` and
    ``checked`` when done.
    """
    if field_count is None:
        field_count = fields.count()
    messages = with_shape(frame).persist(StorageLevel.MEMORY_AND_DISK)
    checked = check_stored(by_shape(messages), fields, field_count)
    settled = F.coalesce(F.col("stored_status") == FITS, F.lit(False))
    checked = checked.withColumn("stored_status", F.col("status")).withColumnRenamed("detail", "stored_detail")
    checked = checked.withColumn("shape", F.col("cells")).withColumn("cells", F.when(~settled, F.col("cells")))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    evo = evolve_checked(checked, fields, field_count)
    merged = evo.merged.cache()
    merged_count = merged.count()
    evo.merged = merged
    open_type = F.when(~settled, F.col("event_type"))
    final = checked.drop("status", "has_bad_name", "has_schema").withColumn("_open_type", open_type)
    final = drop_lookup(conformance(final, merged, key="_open_type", field_count=merged_count))
    status = F.when(settled, F.lit(FITS)).otherwise(F.col("status")).alias("status")
    found = final.select("event_type", F.col("shape").alias("cells"), "stored_status", "stored_detail", status, "detail")
    final = with_parsed(join_shapes(messages, found))
    error = F.coalesce(
        F.col("type_error"),
        F.when(~F.col("is_object"), F.lit(INVALID_JSON)),
        F.when(F.col("status").isin(INVALID_NAME, TYPE_MISMATCH), F.col("status")),
    )
    final = final.withColumn("error_code", error).withColumn(
        "destination", F.when(F.col("error_code").isNull(), F.col("event_type")).otherwise(F.lit(DEAD_LETTERS))
    )
    return IngestResult(evo, final, checked, messages)


def ingest_outcome(envelopes: DataFrame, fields: DataFrame) -> IngestResult:
    """Ingest decision for envelopes (deduplicated by message id)."""
    return decide(message_frame(envelopes, fields, cells=False), fields)
