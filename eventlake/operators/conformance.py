"""Does a message fit its table's stored schema?

For every message with a stored schema, the status is the first that
applies:

* INVALID_NAME - a present key (top level, or inside a record value) is not
  a safe identifier, or equals another key of the same object or a stored
  field under the same parent ignoring case but not exactly;
* TYPE_MISMATCH - a stored field holds a value of a class it cannot store;
* UNKNOWN_FIELD - a present key is not stored (a new field, a new record,
  or a new subfield of a stored record): schema drift;
* FITS.

``detail`` names the offending key path (``parent.field`` for subfields),
the smallest by text.  Everything is evaluated per row with higher-order
functions over the message's cells and its table's lookup maps, so the
check is a single map-side stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.classify import fits
from eventlake.functions.names import is_safe_name
from eventlake.operators.messages import FITS, INVALID_NAME, TYPE_MISMATCH, UNKNOWN_FIELD, fence, flat_present, present
from eventlake.operators.schema_lookup import LOOKUP_COLUMNS, attach_lookup, value_key


def _path(parent: Column, name: Column) -> Column:
    return F.concat(parent, F.lit("."), name)


def annotate(cells: Column, top: Column, sub: Column, top_lc: Column, sub_lc: Column) -> Column:
    """Present cells with lower-cased name, stored type and stored case group size.

    Record values carry their subfields likewise.  Computed once per
    message so the checks below only read struct fields (Spark shares no
    common subexpressions inside lambda functions).
    """

    def sub_cells(c: Column) -> Column:
        stored = F.try_element_at(sub, c["name"])
        groups = F.try_element_at(sub_lc, c["name"])
        return F.transform(
            present(c["subs"]),
            lambda s: F.struct(
                s["name"].alias("name"),
                F.lower(s["name"]).alias("lname"),
                s["cls"].alias("cls"),
                F.try_element_at(stored, s["name"]).alias("st"),
                F.size(F.try_element_at(groups, F.lower(s["name"]))).alias("lc_n"),
            ),
        )

    return F.transform(
        present(cells),
        lambda c: F.struct(
            c["name"].alias("name"),
            F.lower(c["name"]).alias("lname"),
            c["cls"].alias("cls"),
            F.try_element_at(top, c["name"]).alias("st"),
            F.size(F.try_element_at(top_lc, F.lower(c["name"]))).alias("lc_n"),
            F.when(c["cls"] == "RECORD", sub_cells(c)).alias("subs"),
        ),
    )


def _has_case_twins(cells: Column) -> Column:
    """Whether two keys of one object differ only by case (keys themselves are unique)."""
    lowered = F.transform(cells, lambda c: c["lname"])
    return F.size(F.array_distinct(lowered)) < F.size(lowered)


def _clashes(siblings: Column, c: Column, twins: Column) -> Column:
    """Another key of the same object equals this one ignoring case; scanned only when twins exist."""
    return F.when(twins, F.exists(siblings, lambda o: (o["lname"] == c["lname"]) & (o["name"] != c["name"]))).otherwise(
        F.lit(False)
    )


def _stored_clash(c: Column) -> Column:
    """A stored field under the same parent equals this key ignoring case but not exactly.

    The stored case group of the key's lower-cased name holds another name
    exactly when the key is not stored itself, or the group has two names.
    """
    n = F.coalesce(c["lc_n"], F.lit(0))
    return F.when(c["st"].isNull(), n > 0).otherwise(n > 1)


def offending_paths(a: Column, twins: Column):
    """(bad names, mismatched values, unknown keys) as arrays of key paths, from annotated cells ``a``.

    ``a`` and ``twins`` must be column references (each is read several times per row).
    """
    bad_top = F.transform(
        F.filter(a, lambda c: ~is_safe_name(c["name"]) | _clashes(a, c, twins) | _stored_clash(c)),
        lambda c: c["name"],
    )
    records = F.filter(a, lambda c: c["subs"].isNotNull())
    bad_sub = F.flatten(
        F.transform(
            records,
            lambda c: F.transform(
                F.filter(
                    c["subs"],
                    lambda s: ~is_safe_name(s["name"]) | _clashes(c["subs"], s, F.lit(True)) | _stored_clash(s),
                ),
                lambda s: _path(c["name"], s["name"]),
            ),
        )
    )
    stored_records = F.filter(a, lambda c: c["subs"].isNotNull() & (c["st"] == F.lit("RECORD")))
    mis_top = F.transform(F.filter(a, lambda c: c["st"].isNotNull() & ~fits(c["cls"], c["st"])), lambda c: c["name"])
    mis_sub = F.flatten(
        F.transform(
            stored_records,
            lambda c: F.transform(
                F.filter(c["subs"], lambda s: s["st"].isNotNull() & ~fits(s["cls"], s["st"])),
                lambda s: _path(c["name"], s["name"]),
            ),
        )
    )
    unk_top = F.transform(F.filter(a, lambda c: c["st"].isNull()), lambda c: c["name"])
    unk_sub = F.flatten(
        F.transform(
            stored_records,
            lambda c: F.transform(F.filter(c["subs"], lambda s: s["st"].isNull()), lambda s: _path(c["name"], s["name"])),
        )
    )
    return F.concat(bad_top, bad_sub), F.concat(mis_top, mis_sub), F.concat(unk_top, unk_sub)


def _value_keys(cells: Column) -> Column:
    """The :func:`value_key` of every present value, subfields of records included."""
    subs = F.transform(
        F.filter(cells, lambda c: c["cls"] == "RECORD"),
        lambda c: F.transform(present(c["subs"]), lambda s: value_key(s["cls"], s["name"], c["name"])),
    )
    return F.concat(F.transform(present(cells), lambda c: value_key(c["cls"], c["name"])), F.flatten(subs))


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status``, ``detail`` and ``has_bad_name`` to a frame carrying cells and lookup columns.

    Rows without a lookup (no stored schema) or without cells get null
    status; ``has_bad_name`` is the name check alone (unsafe or case-clashing
    keys), which also applies to tables without stored fields.
    """
    # Most messages hold nothing but good values, which one set difference tells; only the others are looked into.
    df = df.withColumn("_good", F.coalesce(F.size(F.array_except(_value_keys(F.col("cells")), F.col("good"))) == 0, F.lit(False)))
    annotated = annotate(F.col("cells"), F.col("top"), F.col("sub"), F.col("top_lc"), F.col("sub_lc"))
    df = df.withColumn("_a", F.when(~F.col("_good"), annotated))
    df = df.withColumn("_twins", _has_case_twins(F.col("_a")))
    bad, mis, unk = offending_paths(F.col("_a"), F.col("_twins"))
    df = df.withColumn("_bad", bad).withColumn("_mis", mis).withColumn("_unk", unk)
    applies = F.col("top").isNotNull() & F.col("cells").isNotNull()
    status = (
        F.when(~applies, F.lit(None).cast("string"))
        .when(F.col("_good"), F.lit(FITS))
        .when(F.size("_bad") > 0, F.lit(INVALID_NAME))
        .when(F.size("_mis") > 0, F.lit(TYPE_MISMATCH))
        .when(F.size("_unk") > 0, F.lit(UNKNOWN_FIELD))
        .otherwise(F.lit(FITS))
    )
    detail = (
        F.when(F.col("status") == INVALID_NAME, F.array_min("_bad"))
        .when(F.col("status") == TYPE_MISMATCH, F.array_min("_mis"))
        .when(F.col("status") == UNKNOWN_FIELD, F.array_min("_unk"))
    )
    df = df.withColumn("status", status).withColumn("detail", detail)
    df = df.withColumn("has_bad_name", F.coalesce(F.size("_bad") > 0, F.lit(False)))
    return fence(df.drop("_good", "_a", "_twins", "_bad", "_mis", "_unk"), "checked")


def conformance(frame: DataFrame, fields: DataFrame, key: str = "event_type", field_count: int | None = None) -> DataFrame:
    """Attach the schema of ``fields`` for ``frame[key]`` and compute status and detail.

    The lookup columns (``top``, ``sub``, ``top_lc``, ``sub_lc``, ``good``,
    ``max_version``) and ``has_bad_name`` are kept so callers can reuse them; :func:`drop_lookup`
    removes them.
    """
    return with_status(attach_lookup(frame, key, fields, field_count))


def drop_lookup(df: DataFrame) -> DataFrame:
    return df.drop(*LOOKUP_COLUMNS, "has_bad_name")


def unknown_key_paths(stored_top, stored_sub):
    """Sorted key paths of a message's present keys that its table does not store.

    Top-level keys and subfields of any record value ('parent.field').
    """
    flat = flat_present(F.col("cells"))
    unknown = F.filter(
        flat,
        lambda c: F.when(c["parent"].isNull(), F.try_element_at(stored_top, c["field_name"]).isNull()).otherwise(
            F.try_element_at(F.try_element_at(stored_sub, c["parent"]), c["field_name"]).isNull()
        ),
    )
    paths = F.transform(
        unknown, lambda c: F.when(c["parent"].isNull(), c["field_name"]).otherwise(F.concat(c["parent"], F.lit("."), c["field_name"]))
    )
    return F.array_sort(F.array_distinct(paths))
