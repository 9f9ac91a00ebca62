"""Strict parsers and formatters for string fields in feeds. Unparseable values become null.

Spark's casts and date parsers tolerate tabs, short fields and trailing text, and some depend on
the session time zone, so each parser first validates the exact format of its input.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"
_DATE_PART_REGEX = re.compile("yyyy|MM|dd|HH|mm|ss")
_YEAR_REGEX = r"((?!0000)\d{4})"


def parse_integer(expr: str, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit `data_type`, ignoring surrounding spaces."""
    return F.expr(
        rf"CASE WHEN {expr} RLIKE r'\A *[+-]?\d+ *\z' THEN try_cast({expr} AS {data_type}) END"
    )


def parse_truncated_integer(expr: str) -> Column:
    """Parse like `parse_integer`, but truncate any fractional part: 12.7 becomes 12."""
    return F.expr(rf"""CASE WHEN {expr} RLIKE r'\A *[+-]?\d+(?:\.\d*)? *\z'
        THEN try_cast(substring_index({expr}, '.', 1) AS int) END""")


def parse_duration(expr: str) -> Column:
    """Parse an H:MM:SS duration into seconds. Hours may have one to four digits."""
    return F.expr(rf"""CASE WHEN {expr} RLIKE r'\A\d{{1,4}}:[0-5]\d:[0-5]\d\z'
        THEN int(substring_index({expr}, ':', 1)) * 3600
            + int(substr({expr}, -5, 2)) * 60 + int(substr({expr}, -2)) END""")


def format_duration(seconds: str) -> Column:
    """Format seconds as H:MM:SS with no limit on hours. Negative values become null."""
    return F.expr(
        f"""CASE WHEN {seconds} >= 0 THEN concat_ws(':', string({seconds} div 3600),
        lpad(string({seconds} div 60 % 60), 2, '0'), lpad(string({seconds} % 60), 2, '0')) END"""
    )


def timestamp(expr: str, pattern: str) -> Column:
    """Parse a valid timestamp matching `pattern` exactly. Parts not in the pattern are zero."""
    return F.expr(
        f"try_cast({_reformat_datetime_sql(expr, pattern, _ISO_PATTERN)} AS timestamp_ntz)"
    )


def format_timestamp(ts: str, pattern: str = _ISO_PATTERN) -> Column:
    """Format a timestamp_ntz using `pattern`."""
    return F.expr(
        _reformat_datetime_sql(
            f"substring_index(string({ts}), '.', 1)", _ISO_PATTERN, pattern
        )
    )


def map_value(expr: str, mapping: Mapping, otherwise: str = "NULL") -> Column:
    """Look up a label or number in `mapping`, falling back to the SQL expression `otherwise`."""
    when_clauses = " ".join(
        f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {expr} {when_clauses} ELSE {otherwise} END")


def _reformat_datetime_sql(expr: str, source_pattern: str, target_pattern: str) -> str:
    """Build SQL that reformats a datetime string from `source_pattern` to `target_pattern`.

    Non-matching input leaves the capture groups empty, which produces an invalid date string.
    """
    group_refs = {
        part: f"${index}"
        for index, part in enumerate(_DATE_PART_REGEX.findall(source_pattern), 1)
    }
    source_regex = _DATE_PART_REGEX.sub(
        lambda m: _YEAR_REGEX if m[0] == "yyyy" else r"(\d\d)", source_pattern
    )
    replacement = _DATE_PART_REGEX.sub(
        lambda m: group_refs.get(m[0], "00"), target_pattern
    )
    return rf"regexp_replace({expr}, r'(?s)\A(?:{source_regex}\z|.*)', '{replacement}')"
