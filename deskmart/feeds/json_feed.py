"""Parser for a document store's write log, with one JSON object per contact."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, shiftright, try_subtract, when

from deskmart.feeds.base import FIELDS, Feed
from deskmart.functions import text
from deskmart.operators.projection import with_expensive_columns
from deskmart.operators.sizing import ensure_parallelism
from deskmart.schemas import INTERACTION_DOCS

# Document format: JSON keys, date pattern and first-contact resolution labels.
KEYS = (
    "INTERACTION_ID",
    "SUPPORT_CATEGORY",
    "AGENT_PSEUDO_NAME",
    "CONTACT_DATE",
    "INTERACTION_STATUS",
    "INTERACTION_TYPE",
    "TYPE_OF_CUSTOMER",
    "INTERACTION_DURATION",
    "TOTAL_TIME",
    "STATUS_OF_CUSTOMER_INCIDENT",
    "RESOLVED_IN_FIRST_CONTACT",
    "SOLUTION_TYPE",
    "RATING",
)
DATE_PATTERN = "dd/MM/yyyy HH:mm:ss"
FIRST_CONTACT = {"YES": 1, "NO": 0}

# Sources send both quoted and unquoted numbers, so every field is declared as a string.
_SCHEMA = (
    f"struct<serial_number: string, {', '.join(f'{key}: string' for key in KEYS)}>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The end-of-input sentinel is random so that document content cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex

# Match numbers that from_json reformats (e.g. 2.50, 1e2, -0) and the text up to the next one.
_REFORMATTED_NUMBER_REGEX = r"(?:-?(?:0|[1-9]\d*)(?:(?:\.\d+)?[eE][+-]?\d+|\.\d+)|-0)"
_NEXT_REFORMATTED_NUMBER_REGEX = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*{_REFORMATTED_NUMBER_REGEX}))*+:\s*)({_REFORMATTED_NUMBER_REGEX})'


class JsonFeed(Feed):
    """JSON feed. A valid record is a single object with an integer serial and interaction ID."""

    table = INTERACTION_DOCS
    field_names = KEYS
    repeats_rows = True

    def documents(self, raw_df: DataFrame) -> DataFrame:
        """Parse every document into fields, setting `fault` unless it is a valid record."""
        field_exprs = [
            f"nullif(_doc.{key}, '') AS {field}" for key, field in zip(KEYS, FIELDS)
        ]
        return (
            _with_parsed_json(ensure_parallelism(raw_df, self.table.key))
            .selectExpr("*", *field_exprs)
            .withColumns(
                {
                    "serial": text.parse_integer("_doc.serial_number", "bigint"),
                    "ticket_number": text.parse_integer("ticket", "bigint"),
                }
            )
            .selectExpr(
                "* EXCEPT (_doc)",
                """CASE WHEN _doc IS NULL THEN 'not_an_object'
                    WHEN serial IS NULL THEN 'bad_serial'
                    WHEN ticket_number IS NULL THEN 'bad_ticket_number' END AS fault""",
            )
        )

    def records(self, raw_df: DataFrame) -> DataFrame:
        return self.documents(raw_df).where("fault IS NULL").drop("fault", "doc")

    def read_date(self, field: str) -> Column:
        return text.timestamp(field, DATE_PATTERN)

    def measures(self) -> dict[str, Column]:
        """Derive work time from this source's total time, and rescale its 1-10 ratings to 1-5."""
        duration = text.parse_integer("duration")
        rating = text.parse_integer("rating")
        scaled_rating = shiftright(rating + 1, 1)
        return {
            "handle_time": duration,
            "work_time": try_subtract(text.parse_integer("after_work"), duration),
            "first_contact_resolution": text.map_value("first_contact", FIRST_CONTACT),
            "customer_rating": when(rating.between(1, 10), scaled_rating),
        }


def _with_parsed_json(raw_df: DataFrame) -> DataFrame:
    """Add `_doc`, a struct of the document's verbatim values, or null if it is not a single object.

    from_json ignores trailing content after the first value. To detect it, each document is parsed
    as the first element of an array whose second element is the end sentinel. The few documents
    whose numbers may have been reformatted are parsed again with those numbers quoted.
    """

    def parse_with_sentinel(doc_sql: str) -> Column:
        wrapped_sql = (
            f"""'[' || {doc_sql} || ',{{"serial_number": "{_END_SENTINEL}"}}]'"""
        )
        return from_json(expr(wrapped_sql), f"array<{_SCHEMA}>", _STRICT_JSON_OPTIONS)

    needs_reparse = expr("contains(string(_first), '.') OR contains(doc, '-0')")
    reparsed = parse_with_sentinel(
        f"""regexp_replace(doc, r'{_NEXT_REFORMATTED_NUMBER_REGEX}', '$1"$2"')"""
    )
    df = with_expensive_columns(raw_df, _first=parse_with_sentinel("doc"))
    df = with_expensive_columns(
        df, _pair=when(needs_reparse, reparsed).otherwise(col("_first"))
    )
    return df.selectExpr(
        *raw_df.columns,
        f"if(get(_pair, 1).serial_number = '{_END_SENTINEL}', _pair[0], NULL) AS _doc",
    )
