"""The two-pass load: landed lines to change-log rows, and everything else to quarantine.

Both passes are computed in one scan and combined with ``when``: a line that the
lenient delimited pass accepts is taken from it, otherwise the envelope pass may
take it, otherwise the line is rejected with a reason. The payload functions are
native expressions, so the whole classification runs in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.payload import apply_replacements, canonical_json, clean_payload, repair_payload
from tributary.functions.timestamps import parse_compact_ts
from tributary.sources.envelope import (
    DELIMITED_FIELDS,
    HEADER_FIELDS,
    delimited_fields,
    envelope_columns,
    envelope_is_valid,
)

LOADED_COLUMNS = [
    "file_name",
    "line_number",
    "load_pass",
    "object_name",
    "object_id",
    "source",
    "table_name",
    "table_key",
    "source_ts",
    "payload_json",
    "deleted",
    "status",
    "file_path",
]


def replacement_rules(replacements: DataFrame, domain: str) -> list[tuple[str, str]]:
    """An object's literal payload rewrites ``(src, tgt)`` in ascending position.

    The rule table is configuration (a handful of rows per object), so it is read
    to the driver once and folded into nested ``replace`` expressions.
    """
    rows = (
        replacements.where(F.col("domain") == domain)
        .select("position", "src", "tgt")
        .distinct()
        .orderBy("position", "src", "tgt")
        .collect()
    )
    return [(r["src"], r["tgt"] or "") for r in rows if r["src"]]


def _field(arr: Column, index: int) -> Column:
    return F.try_element_at(arr, F.lit(index + 1))


def classify_lines(
    lines: DataFrame,
    rules: Sequence[tuple[str, str]],
    object_name: str,
    sep: str = "|",
    keep_unicode: bool = False,
) -> DataFrame:
    """Every line with its load outcome.

    ``lines`` are read_landing_lines rows. Adds load_pass (1, 2 or NULL when
    rejected), the change fields of the accepting pass, the canonical payload,
    ``reason`` for rejected lines, and ``src``/``tbl_name``/``tbl_key`` read from the
    envelope when its object field matches exactly. ``keep_unicode`` strips only
    control characters from payloads, keeping non-ASCII letters.
    """
    line = F.col("full_string")
    env = envelope_columns(line, sep)
    # Stage 1: cut the line both ways. Each expensive value is computed once in
    # its own projection; later projections only reference it.
    cut = lines.select(
        "file_path",
        "file_name",
        "line_number",
        "full_string",
        delimited_fields(line, sep).alias("_parts"),
        env["prefix"].alias("_prefix"),
        env["payload_text"].alias("_payload"),
        env["suffix"].alias("_suffix"),
    )
    parts, prefix, payload, suffix = F.col("_parts"), F.col("_prefix"), F.col("_payload"), F.col("_suffix")

    def head(i: int) -> Column:
        return F.split_part(prefix, F.lit(sep), F.lit(i + 1))

    # Stage 2: the first pass. A repaired text is used several times by the next projection.
    nine_fields = F.size(parts) == len(DELIMITED_FIELDS)
    parsed = cut.select(
        "*",
        nine_fields.alias("_nine"),
        F.when(nine_fields, apply_replacements(repair_payload(_field(parts, 6), keep_unicode), rules)).alias("_text"),
        parse_compact_ts(_field(parts, 5)).alias("_p1_ts"),
        parse_compact_ts(head(5)).alias("_p2_ts"),
    ).withColumn("_p1_payload", canonical_json(F.col("_text")))
    # The second pass checks and parses only what the first one left.
    left = F.col("_p1_payload").isNull() | F.col("_p1_ts").isNull()
    parsed = parsed.withColumn("_env_ok", F.when(left, envelope_is_valid(prefix, payload, suffix, object_name, keep_unicode)))
    parsed = parsed.withColumn("_text", F.when(F.col("_env_ok"), apply_replacements(clean_payload(payload, keep_unicode), rules)))
    parsed = parsed.withColumn("_p2_payload", canonical_json(F.col("_text")))
    nine, env_ok = F.col("_nine"), F.col("_env_ok")
    p1_payload, p1_ts, p2_payload, p2_ts = (F.col(c) for c in ("_p1_payload", "_p1_ts", "_p2_payload", "_p2_ts"))

    # Stage 3: which pass takes the line.
    p1_ok = F.coalesce(nine & p1_payload.isNotNull() & p1_ts.isNotNull(), F.lit(False))
    p2_ok = F.coalesce(env_ok & p2_payload.isNotNull() & p2_ts.isNotNull(), F.lit(False))
    decided = parsed.select(
        "*", F.when(p1_ok, F.lit(1)).when(p2_ok, F.lit(2)).cast("int").alias("load_pass")
    )
    load_pass = F.col("load_pass")

    def pick(first: Column, second: Column) -> Column:
        return F.when(load_pass == 1, first).when(load_pass == 2, second)

    fields = {name: pick(_field(parts, i), head(i)) for i, name in enumerate(HEADER_FIELDS[:5])}
    pass1_reason = (
        F.when(~nine, F.lit("pass 1: not nine fields"))
        .when(p1_payload.isNull(), F.lit("pass 1: payload is not valid JSON"))
        .otherwise(F.lit("pass 1: bad source timestamp"))
    )
    pass2_reason = (
        F.when(prefix.isNull(), F.lit("pass 2: no |{...}| envelope"))
        .when(~prefix.startswith(object_name), F.lit("pass 2: wrong object"))
        .when(~env_ok, F.lit("pass 2: empty payload, bad delete flag or bad status"))
        .when(p2_payload.isNull(), F.lit("pass 2: payload is not valid JSON"))
        .otherwise(F.lit("pass 2: bad source timestamp"))
    )
    exact_object = head(0) == object_name
    return decided.select(
        "file_path",
        "file_name",
        "line_number",
        "full_string",
        "load_pass",
        *[c.alias(n) for n, c in fields.items()],
        pick(p1_ts, p2_ts).alias("source_ts"),
        pick(p1_payload, p2_payload).alias("payload_json"),
        pick(_field(parts, 7), F.split_part(suffix, F.lit(sep), F.lit(1))).alias("deleted"),
        pick(_field(parts, 8), F.split_part(suffix, F.lit(sep), F.lit(2))).alias("status"),
        F.when(load_pass.isNull(), F.concat_ws("; ", pass1_reason, pass2_reason)).alias("reason"),
        F.when(exact_object, head(2)).alias("src"),
        F.when(exact_object, head(3)).alias("tbl_name"),
        F.when(exact_object, head(4)).alias("tbl_key"),
    )


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines in change-log shape (load_two_pass)."""
    return classified.where(F.col("load_pass").isNotNull()).select(*LOADED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines neither pass accepted, with the reason and the key parts that could be read."""
    return classified.where(F.col("load_pass").isNull()).select(
        "file_path", "file_name", "line_number", "full_string", "src", "tbl_name", "tbl_key", "reason"
    )


def load_two_pass(
    lines: DataFrame, rules: Sequence[tuple[str, str]], object_name: str, sep: str = "|"
) -> DataFrame:
    return loaded_rows(classify_lines(lines, rules, object_name, sep))


def assign_sequence(loaded: DataFrame, above: int) -> DataFrame:
    """Add ``record_sequence_id``: unique, all above ``above``, rising with
    (file_name, line_number, file_path).

    A global sort range-partitions the rows; the partition index is the high
    part of ``monotonically_increasing_id`` and the row's place in its partition
    the low part, so ids rise in sort order with gaps between partitions and
    nothing is funnelled through one task.
    """
    return loaded.orderBy("file_name", "line_number", "file_path").withColumn(
        "record_sequence_id", F.lit(above) + 1 + F.monotonically_increasing_id()
    )
