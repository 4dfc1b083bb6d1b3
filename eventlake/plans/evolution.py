"""Drift analysis and the widened (merged) schema of a batch of messages.

One pass over the message frame checks every message against its stored
schema; a single aggregation then infers both the fields that drifted
messages add to existing tables and the schemas of brand-new event types.
Only these per-field summaries (a few rows per table) are joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.conformance import conformance, drop_lookup
from eventlake.operators.infer import additions, field_observations, merge_fields, types_from_observations
from eventlake.operators.messages import UNKNOWN_FIELD, message_frame

DRIFT = "drift"
NEW_TABLE = "new"


@dataclass
class Evolution:
    """The per-message check against stored schemas and the widened field table."""

    frame: DataFrame
    checked: DataFrame
    inferred: DataFrame
    merged: DataFrame
    fields: DataFrame
    field_count: int
    observations: DataFrame | None = None

    def drift_inferred(self) -> DataFrame:
        return self.inferred.filter(F.col("_scope") == DRIFT).drop("_scope")

    def new_table_inferred(self) -> DataFrame:
        return self.inferred.filter(F.col("_scope") == NEW_TABLE).drop("_scope")


def check_stored(frame: DataFrame, fields: DataFrame, field_count: int | None = None) -> DataFrame:
    """Check every message against its stored schema.

    Adds ``status``, ``detail``, ``has_bad_name`` and ``has_schema`` (the type
    has stored fields); the per-row lookup maps are dropped again.
    """
    checked = conformance(frame, fields, field_count=field_count)
    return drop_lookup(checked.withColumn("has_schema", F.col("top").isNotNull()).withColumn("_bad_name", F.col("has_bad_name"))).withColumnRenamed(
        "_bad_name", "has_bad_name"
    )


def evolve_checked(checked: DataFrame, fields: DataFrame, field_count: int) -> Evolution:
    """Widen ``fields`` from messages already checked by :func:`check_stored`."""
    scope = (
        F.when(F.col("status") == UNKNOWN_FIELD, F.lit(DRIFT))
        .when(
            F.col("type_error").isNull() & F.col("is_object") & ~F.col("has_schema") & ~F.col("has_bad_name"),
            F.lit(NEW_TABLE),
        )
    )
    scoped = checked.withColumn("_scope", scope).filter(F.col("_scope").isNotNull())
    # Per-field summaries are small (a few rows per table and field); they feed
    # several joins below, so materialise them once instead of re-reading the batch.
    observations = field_observations(scoped, scope="_scope").cache()
    observations.count()
    inferred = types_from_observations(observations, scope="_scope")
    drift = inferred.filter(F.col("_scope") == DRIFT).drop("_scope")
    fresh = inferred.filter(F.col("_scope") == NEW_TABLE).drop("_scope")
    merged = merge_fields(fields, additions(drift, fields), fresh)
    return Evolution(checked, checked, inferred, merged, fields, field_count, observations)


def evolve(frame: DataFrame, fields: DataFrame, field_count: int | None = None) -> Evolution:
    """Check ``frame`` (a message frame with cells) against ``fields`` and widen them."""
    if field_count is None:
        field_count = fields.count()
    return evolve_checked(check_stored(frame, fields, field_count), fields, field_count)


def evolve_envelopes(envelopes: DataFrame, fields: DataFrame) -> Evolution:
    return evolve(message_frame(envelopes, fields), fields)
