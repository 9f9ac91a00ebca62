"""Parser for topic messages, with one XML document per contact."""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, regexp_replace, when

from deskmart.feeds.base import FIELDS, Feed
from deskmart.functions import text
from deskmart.operators.projection import with_expensive_columns
from deskmart.operators.sizing import ensure_parallelism
from deskmart.schemas import STREAM_MESSAGES

# Message format: tags in source order, date patterns and label mappings.
FIELD_TAGS = (
    "SUPPORT_IDENTIFIER",
    "CONTACT_REGARDING",
    "AGENT_CODE",
    "DATE_OF_INTERACTION",
    "STATUS_OF_INTERACTION",
    "TYPE_OF_INTERACTION",
    "CUSTOMER_TYPE",
    "CONTACT_DURATION",
    "AFTER_CONTACT_WORK_TIME",
    "INCIDENT_STATUS",
    "FIRST_CONTACT_SOLVE",
    "TYPE_OF_RESOLUTION",
    "SUPPORT_RATING",
)
TAGS = ("SERIAL_NUMBER", *FIELD_TAGS, "TIME_STAMP")
DATE_PATTERN = "yyyyMMddHHmmss"
DAY_PATTERN = "yyyyMMdd"
STAMP_PATTERN = "yyyy/MM/dd HH:mm:ss"
STATUSES = {"INTERACTION COMPLETED": "COMPLETED", "CUSTOMER DROPPED": "DROPPED"}
FIRST_CONTACT = {"TRUE": 1, "FALSE": 0}

# Printable text with no markup other than &amp;, &lt; and &gt;. Java matches explicit character
# ranges much faster than negated character classes.
_PRINTABLE_CHARS = r"?-\x{D7FF}'-; -%="
_PLAIN_TEXT = "[{0}]*(?:&(?:amp|lt|gt);[{0}]*)*+".format
_WHITESPACE_REGEX = r"[ \t\r\n]*+"
_RECORD_START_REGEX = (
    r"""\A(?:<\?xml version=(?:"1\.0"|'1\.0')(?: encoding=(?i:"utf-8"|'utf-8'))?"""
    rf"""(?: standalone=(?:"yes"|"no"|'yes'|'no'))? ?\?>)?{_WHITESPACE_REGEX}<RECORD>"""
)
_RECORD_END_REGEX = rf"</RECORD>{_WHITESPACE_REGEX}\z"

# The source's usual (canonical) layout: all tags in order, on one line.
_CANONICAL_MESSAGE_REGEX = "".join(
    [
        _RECORD_START_REGEX,
        *(f"<{tag}(?:>({_PLAIN_TEXT(_PRINTABLE_CHARS)})</{tag}>| ?/>)" for tag in TAGS),
        _RECORD_END_REGEX,
    ]
)

# Any other flat message: arbitrary elements in any order, optionally separated by whitespace.
_ELEMENT_REGEX = r"<([A-Za-z_][\w.-]*+)(?:>{}</\1>| ?/>)".format(
    _PLAIN_TEXT(rf"{_PRINTABLE_CHARS}\t\n")
)
_FLAT_MESSAGE_REGEX = f"{_RECORD_START_REGEX}(?:{_WHITESPACE_REGEX}{_ELEMENT_REGEX})*+{_WHITESPACE_REGEX}{_RECORD_END_REGEX}"


class XmlFeed(Feed):
    """XML feed. A valid record is well-formed and has both IDs, each an integer or empty (0)."""

    table = STREAM_MESSAGES
    field_names = FIELD_TAGS

    def messages(self, raw_df: DataFrame) -> DataFrame:
        """Parse every `payload` into fields and `time_stamp`, setting `fault` if it is invalid."""
        serial_expr, *tag_exprs = (
            f"get(_texts, {position})" for position in range(len(TAGS))
        )
        id_exprs = {"serial": serial_expr, "ticket_number": tag_exprs[0]}
        fields = zip(tag_exprs, (*FIELDS, "time_stamp"))
        return (
            _with_tag_texts(ensure_parallelism(raw_df, self.table.key))
            .withColumns(
                {name: _parse_identifier(expr) for name, expr in id_exprs.items()}
            )
            .selectExpr(
                "* EXCEPT (_texts)",
                *[f"nullif({expr}, '') AS {name}" for expr, name in fields],
                f"""CASE WHEN payload IS NULL THEN 'null_payload'
                    WHEN _texts IS NULL THEN 'malformed_xml'
                    WHEN {serial_expr} IS NULL OR {tag_exprs[0]} IS NULL THEN 'missing_id'
                    WHEN serial IS NULL OR ticket_number IS NULL THEN 'bad_id' END AS fault""",
            )
        )

    def records(self, raw_df: DataFrame) -> DataFrame:
        return self.messages(raw_df).where("fault IS NULL").drop("fault")

    def sent_at(self) -> Column:
        """Return the send timestamp reported by the source."""
        return text.timestamp("time_stamp", STAMP_PATTERN)

    def read_date(self, field: str) -> Column:
        return coalesce(
            text.timestamp(field, DATE_PATTERN), text.timestamp(field, DAY_PATTERN)
        )

    def interaction_status(self) -> Column:
        return text.map_value("contact_status", STATUSES, otherwise="contact_status")

    def measures(self) -> dict[str, Column]:
        rating = text.parse_integer("rating")
        return {
            "handle_time": text.parse_duration("duration"),
            "work_time": text.parse_duration("after_work"),
            "first_contact_resolution": text.map_value("first_contact", FIRST_CONTACT),
            "customer_rating": when(rating.between(1, 5), rating),
        }


def _parse_identifier(expr: str) -> Column:
    return text.parse_integer(f"if({expr} = '', '0', {expr})", "bigint")


def _with_tag_texts(raw_df: DataFrame) -> DataFrame:
    """Add `_texts`: the text of each tag in TAGS (null if missing), or null for malformed XML.

    Canonical messages are parsed with a single regex and other flat messages are searched tag by
    tag, both in the JVM. Only complex or malformed messages fall back to a full XML parser.
    """
    replacement = "\n".join(f"${group}" for group in range(1, len(TAGS) + 1))
    df = raw_df.withColumn(
        "_lines", regexp_replace("payload", _CANONICAL_MESSAGE_REGEX, replacement)
    )
    is_flat = F.expr("_lines = payload") & col("payload").rlike(_FLAT_MESSAGE_REGEX)
    with_end_tags = regexp_replace("payload", r"<([\w.-]+) ?/>", "<$1></$1>")
    flat_texts_sql = f"array({', '.join(map(_first_tag_text_sql, TAGS))})"
    tag_texts = coalesce(
        F.expr(
            rf"""CASE WHEN _lines != payload
            THEN split(if(contains(_lines, '&'), {_unescape_xml_sql("_lines")}, _lines), '\n') END"""
        ),
        F.expr(f"CASE WHEN _flat IS NOT NULL THEN {flat_texts_sql} END"),
        _parse_xml_strict(
            F.expr("CASE WHEN _lines = payload AND _flat IS NULL THEN payload END")
        ),
    )
    df = df.withColumn("_flat", when(is_flat, with_end_tags))
    return with_expensive_columns(df, _texts=tag_texts).drop("_lines", "_flat")


def _first_tag_text_sql(tag: str) -> str:
    """Build SQL that extracts the text of the first `tag` element in `_flat`, or null if absent."""
    raw_text_sql = f"substring_index(substring_index(_flat, '</{tag}>', 1), '>', -1)"
    return f"if(contains(_flat, '</{tag}>'), {_unescape_xml_sql(raw_text_sql)}, NULL)"


def _unescape_xml_sql(sql: str) -> str:
    return f"replace(replace(replace({sql}, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"


def _parse_xml_strict(payload: Column) -> Column:
    """Extract tag texts with a conforming parser; from_xml ignores case and text after the root."""

    def extract_tag_texts(document: str | None) -> list[str | None] | None:
        if document is None:
            return None
        try:
            root = ElementTree.fromstring(document)
        except (ElementTree.ParseError, ValueError):
            return None
        return [root.findtext(tag) for tag in TAGS]

    @arrow_udf("array<string>")
    def parse_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_tag_texts, documents.to_pylist()), pa.list_(pa.string())
        )

    return parse_xml(payload)
