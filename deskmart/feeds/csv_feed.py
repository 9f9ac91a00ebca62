"""Parser for ticket files: numbered, pipe-delimited CSVs with a header and one ticket per line."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all, rlike, when

from deskmart.feeds.base import FIELDS, Feed
from deskmart.functions import text
from deskmart.operators.projection import with_expensive_columns
from deskmart.operators.sizing import ensure_parallelism
from deskmart.schemas import TICKET_LINES

# File format: header column names, date pattern and rating labels (1 to 5).
HEADER = (
    "TICKET_IDENTIFIER",
    "SUPPORT_CATEGORY",
    "AGENT_NAME",
    "DATE_OF_CALL",
    "CALL_STATUS",
    "CALL_TYPE",
    "TYPE_OF_CUSTOMER",
    "DURATION",
    "WORK_TIME",
    "TICKET_STATUS",
    "RESOLVED_IN_FIRST_CONTACT",
    "RESOLUTION_CATEGORY",
    "RATING",
)
DATE_PATTERN = "MMddyyyyHHmmss"
RATINGS = {"WORST": 1, "BAD": 2, "NEUTRAL": 3, "GOOD": 4, "BEST": 5}

# Matches one field and its trailing delimiter. The group captures a quoted field's contents, an
# unquoted field, or the rest of the line if the quoting is malformed.
_QUOTED_FIELD_REGEX = r'(?<=")[^"]*(?:""[^"]*)*+(?="\|)'
_UNQUOTED_FIELD_REGEX = r'(?<!")[^"|]*(?=\|)'
_FIELD_REGEX = rf'(?s)\G"?({_QUOTED_FIELD_REGEX}|{_UNQUOTED_FIELD_REGEX}|.+)"?\|?'


class CsvFeed(Feed):
    """CSV ticket feed. A record's serial is its file number."""

    table = TICKET_LINES
    field_names = HEADER

    def file_number(self) -> Column:
        """Extract the number from `file_name` (`<number>_<source>_Data_*.csv`), or return null."""
        pattern = rf"(?s)\A\d+_{re.escape(self.source_name)}_Data_.*\.csv\z"
        number = expr("try_cast(substring_index(file_name, '_', 1) AS bigint)")
        return when(rlike("file_name", lit(pattern)), number)

    def in_ticket_files(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `file_name` is a ticket file and add the file number as `serial`."""
        return df.withColumn("serial", self.file_number()).where("serial IS NOT NULL")

    def lines(self, raw_df: DataFrame) -> DataFrame:
        """Parse every ticket file line into fields, setting `fault` unless it is a valid record.

        Spark's CSV reader silently repairs malformed quoting, but such lines must be rejected.
        Fields are matched sequentially instead, ending at an empty sentinel field that only a
        correctly quoted line reaches.
        """
        raw_fields = regexp_extract_all(expr("line || '||'"), lit(_FIELD_REGEX))
        field_exprs = [
            f"""replace(nullif(get(_cells, {position}), ''), '""', '"') AS {field}"""
            for position, field in enumerate(FIELDS)
        ]
        return (
            with_expensive_columns(
                self.in_ticket_files(ensure_parallelism(raw_df, self.table.key)),
                _cells=raw_fields,
            )
            .selectExpr("*", *field_exprs)
            .withColumn("ticket_number", text.parse_integer("ticket", "bigint"))
            .selectExpr(
                "* EXCEPT (_cells)",
                f"""CASE WHEN line_no = 1 THEN 'header'
                    WHEN line = '' THEN 'blank'
                    WHEN element_at(_cells, -1) != '' THEN 'bad_quoting'
                    WHEN size(_cells) - 1 > {len(FIELDS)} THEN 'too_many_fields'
                    WHEN ticket_number IS NULL THEN 'bad_ticket_number' END AS fault""",
            )
        )

    def records(self, raw_df: DataFrame) -> DataFrame:
        return self.lines(raw_df).where("fault IS NULL").drop("fault", "line")

    def is_header(self) -> Column:
        """Check whether `line` matches the header exactly. Each name may be quoted."""
        header_regex = r"\|".join(f'(?:{name}|"{name}")' for name in HEADER)
        return rlike("line", lit(rf"\A{header_regex}\z"))

    def read_date(self, field: str) -> Column:
        return text.timestamp(field, DATE_PATTERN)

    def measures(self) -> dict[str, Column]:
        return {
            "handle_time": text.parse_truncated_integer("duration"),
            "work_time": text.parse_truncated_integer("after_work"),
            "first_contact_resolution": text.parse_truncated_integer("first_contact"),
            "customer_rating": text.map_value("rating", RATINGS),
        }

    def cleaned_fields(self) -> dict[str, Column]:
        """Parse numeric fields so that 12.0 and 12 hash the same, and null out unknown ratings."""
        return {
            **super().cleaned_fields(),
            "duration": text.parse_truncated_integer("duration"),
            "after_work": text.parse_truncated_integer("after_work"),
            "first_contact": text.parse_truncated_integer("first_contact"),
            "rating": expr(f"CASE WHEN rating IN {tuple(RATINGS)} THEN rating END"),
        }
