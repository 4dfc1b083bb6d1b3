"""Landing-file queries: import, decoding, naming, per-file summaries and re-uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.jsontext import as_field_map, is_json_object, parse_object
from eventlake.functions.text import decode_latin1, decode_utf8, strip_one_cr, trim_json_ws
from eventlake.plans.context import Tables
from eventlake.sources.files import (
    event_type_suffix_rule,
    event_type_two_tokens,
    file_name,
    import_messages,
    line_text,
)


def import_files(spark: SparkSession, tables_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """Every landing-file line as a message with its file-derived event type."""
    lines = Tables(spark, tables_dir).read("import_lines")
    return import_messages(lines, encoding=encoding).select("file_path", "line_no", "event_type", "payload")


def decode_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line decoded as UTF-8 (with replacement) and as ISO-8859-1."""
    lines = Tables(spark, tables_dir).read("import_lines")
    raw = strip_one_cr(F.col("line"))
    return lines.select(
        "file_path",
        "line_no",
        decode_utf8(raw).alias("text_utf8"),
        decode_latin1(raw).alias("text_latin1"),
        (~F.is_valid_utf8(raw.cast("string"))).alias("had_invalid_utf8"),
    )


def event_type_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's event type under the suffix rule and the two-token rule."""
    files = Tables(spark, tables_dir).read("import_lines").select("file_path").distinct()
    return files.select(
        "file_path",
        file_name(F.col("file_path")).alias("file_name"),
        event_type_suffix_rule(F.col("file_path")).alias("event_type"),
        event_type_two_tokens(F.col("file_path")).alias("event_type_two_tokens"),
    )


def file_import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: type, line count, blank, invalid and valid lines."""
    lines = Tables(spark, tables_dir).read("import_lines")
    trimmed = trim_json_ws(line_text(F.col("line")))
    df = lines.select("file_path", "modified_ts", trimmed.alias("_t"))
    blank = F.col("_t") == ""
    valid = is_json_object(F.col("_t"), as_field_map(parse_object(F.col("_t"))))
    df = df.select("file_path", "modified_ts", blank.alias("_blank"), (~blank & valid).alias("_valid"))
    out = df.groupBy("file_path").agg(
        F.first("modified_ts").alias("modified_ts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_blank"), 1)).alias("n_blank"),
        F.count(F.when(F.col("_valid"), 1)).alias("n_valid"),
    )
    return out.select(
        "file_path",
        event_type_suffix_rule(F.col("file_path")).alias("event_type"),
        "modified_ts",
        "n_lines",
        "n_blank",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_valid")).alias("n_invalid"),
        "n_valid",
    )


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose content (line count and bytes at every line) equals another file's.

    Each file gets an order-independent 128-bit fingerprint, the XOR of two
    64-bit hashes of ``(line_no, line)``, aggregated map-side, so no file is
    ever gathered into one task.  Files sharing a fingerprint are then
    confirmed line by line against the group's original.
    """
    lines = Tables(spark, tables_dir).read("import_lines")
    per_file = lines.groupBy("file_path").agg(
        F.first("modified_ts").alias("modified_ts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64(F.lit(1), "line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "line_no", "line")).alias("h2"),
    )
    group = ["n_lines", "h1", "h2"]
    originals = per_file.groupBy(*group).agg(
        F.min(F.struct("modified_ts", "file_path")).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    candidates = per_file.join(originals.filter(F.col("_n") >= 2), group).select(
        "file_path", F.col("_first.file_path").alias("original"), "n_lines"
    )
    # Confirm each candidate line by line against its original.
    pairs = candidates.filter(F.col("file_path") != F.col("original"))
    mine = lines.join(pairs.select("file_path", "original"), "file_path").select("file_path", "original", "line_no", "line")
    theirs = lines.select(F.col("file_path").alias("original"), "line_no", F.col("line").alias("_orig_line"))
    matched = mine.join(theirs, ["original", "line_no"]).filter(F.col("line") == F.col("_orig_line"))
    confirmed = matched.groupBy("file_path", "original").agg(F.count(F.lit(1)).alias("_same"))
    confirmed = confirmed.join(pairs, ["file_path", "original"]).filter(F.col("_same") == F.col("n_lines"))
    copies = confirmed.select("file_path", "original")
    groups = copies.groupBy("original").agg((F.count(F.lit(1)) + 1).alias("n_copies"))
    members = copies.unionByName(groups.select(F.col("original").alias("file_path"), "original"))
    out = members.join(groups, "original")
    return out.select("file_path", "original", "n_copies", (F.col("file_path") == F.col("original")).alias("is_original"))
