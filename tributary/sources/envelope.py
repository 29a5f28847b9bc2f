"""Cutting change lines into fields: the delimited pass and the envelope pass.

A change line is ``OBJECT|object_id|SOURCE|TABLE|KEY|SOURCE_TS|PAYLOAD|DELETED|STATUS``.
The delimited reading splits at every separator, so it fails when the payload
holds one; the envelope reading takes the payload from the first ``|{`` to the
last ``}|``, so the payload may contain the separator.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.payload import clean_payload

HEADER_FIELDS = ["object_name", "object_id", "source", "table_name", "table_key", "source_ts_text"]
DELIMITED_FIELDS = HEADER_FIELDS + ["payload_text", "deleted", "status"]


def delimited_fields(line: Column, sep: str = "|") -> Column:
    """All fields of a line split at every separator (no quoting), empty fields kept."""
    return F.split(line, re.escape(sep), -1)


def read_delimited(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Lines with exactly nine fields, as positional columns, unchanged and untrimmed."""
    fields = delimited_fields(F.col("full_string"), sep)
    return (
        lines.select("file_path", "line_number", fields.alias("_f"))
        .where(F.size("_f") == len(DELIMITED_FIELDS))
        .select(
            "file_path",
            "line_number",
            *[F.col("_f")[i].alias(name) for i, name in enumerate(DELIMITED_FIELDS)],
        )
    )


def envelope_columns(line: Column, sep: str = "|") -> dict[str, Column]:
    """prefix, payload_text and suffix of a line, NULL when it holds no ``|{ ... }|`` pair.

    The payload runs from the first ``sep{`` to the last ``}sep`` after it and keeps
    both braces. Found with ``instr`` on the line and on its reverse, so long
    payloads cost one linear pass and no regex backtracking.
    """
    open_at = F.instr(line, sep + "{")
    close_rev = F.instr(F.reverse(line), F.lit(("}" + sep)[::-1]))
    close_brace = F.length(line) - close_rev - F.lit(len(sep)) + 1
    found = (open_at > 0) & (close_rev > 0) & (close_brace >= open_at + len(sep) + 1)
    payload_start = open_at + len(sep)
    return {
        "prefix": F.when(found, F.substring(line, F.lit(1), open_at - 1)),
        "payload_text": F.when(found, F.substring(line, payload_start, close_brace - payload_start + 1)),
        "suffix": F.when(found, F.substring(line, close_brace + len(sep) + 1, F.length(line))),
    }


def split_envelope(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Cut each line into header, payload and trailer; six header and two trailer fields."""
    env = envelope_columns(F.col("full_string"), sep)
    cut = lines.select("file_path", "line_number", *[c.alias(n) for n, c in env.items()])
    return cut.select(
        "file_path",
        "line_number",
        "prefix",
        "payload_text",
        "suffix",
        *[F.split_part("prefix", F.lit(sep), F.lit(i + 1)).alias(n) for i, n in enumerate(HEADER_FIELDS)],
        F.split_part("suffix", F.lit(sep), F.lit(1)).alias("deleted"),
        F.split_part("suffix", F.lit(sep), F.lit(2)).alias("status"),
    )


def _flag_and_status_ok(suffix: Column, status_case) -> Column:
    return (suffix.startswith("N") | suffix.startswith("Y")) & status_case(suffix).endswith(
        status_case(F.lit("unprocessed"))
    )


def envelope_is_plausible(prefix: Column, payload: Column, suffix: Column, object_name: str) -> Column:
    """Loose envelope check used for counting landed lines; a ``{}`` payload passes."""
    return (
        prefix.isNotNull()
        & prefix.startswith(object_name)
        & payload.isNotNull()
        & _flag_and_status_ok(suffix, F.lower)
    )


def envelope_is_valid(
    prefix: Column, payload: Column, suffix: Column, object_name: str, keep_unicode: bool = False
) -> Column:
    """Second-pass envelope check: right object, cleaned payload neither NULL nor ``{}``,
    a delete flag and an unprocessed status in any case."""
    cleaned = clean_payload(payload, keep_unicode)
    return (
        prefix.isNotNull()
        & prefix.startswith(object_name)
        & cleaned.isNotNull()
        & (cleaned != "{}")
        & _flag_and_status_ok(suffix, F.upper)
    )


def filter_valid_envelope(envelopes: DataFrame, object_name: str) -> DataFrame:
    """split_envelope rows whose envelope is valid for the object: (file_path, line_number)."""
    keep = envelope_is_valid(F.col("prefix"), F.col("payload_text"), F.col("suffix"), object_name)
    return envelopes.where(keep).select("file_path", "line_number")
