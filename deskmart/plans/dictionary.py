"""Validate feeds against the data dictionary, which defines the contract agreed with producers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, call_function, expr, lit

from deskmart.defaults import FEEDS
from deskmart.feeds import FIELDS, Feed, XmlFeed
from deskmart.functions import text, times
from deskmart.operators.figures import materialize_with_metrics
from deskmart.operators.joins import join_lookup, union_all
from deskmart.schemas import DATA_DICTIONARY, FEED_SOURCES, TableSpec
from deskmart.sources.local import local_rows
from deskmart.sources.warehouse import Warehouse

_ENTRY_DDL = """data_dictionary_id bigint, source_id bigint, source_name string, field_name string,
    values_allowed string"""
VIOLATIONS = TableSpec(
    "dictionary_violations",
    f"{_ENTRY_DDL}, sent_value string, place string",
    key=("data_dictionary_id", "place"),
)

_QUOTED_VALUE_PATTERN = r'"((?:[^"]|"")*)"'
_BIGINT_UPPER_BOUND = 2**63
_VIOLATIONS_TYPE = "array<struct<data_dictionary_id: bigint, sent_value: string>>"


@dataclass(frozen=True)
class ValidationRule:
    """A rule parsed from a data dictionary entry. `holds` is true when `field` is valid."""

    entry: dict[str, object]
    feed: Feed
    field: str
    holds: Column

    def finding(self) -> Column:
        """Return null if the rule passes, else a struct of its ID and the value (null if missing)."""
        violation = expr(
            f"({self.entry['data_dictionary_id']}L AS id, {self.field} AS value)"
        )
        return call_function("if", self.holds, lit(None), violation)


def dictionary_violations(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Write invalid values to the violations table; return missing and invalid counts per rule."""
    warehouse = Warehouse(spark, location).writing_to(output)
    rules = _load_validation_rules(warehouse, feeds)
    failed_records_df, metrics = materialize_with_metrics(
        union_all(
            _validate_records(warehouse, feed, rules).withColumn("feed", lit(index))
            for index, feed in enumerate(feeds)
        ),
        where="size(findings) > 0",
        **{f"feed_{index}": f"count_if(feed = {index})" for index in range(len(feeds))},
    )
    record_counts = dict(zip(feeds, metrics.values()))
    entries_df = local_rows(
        spark,
        [rule.entry | {"checked": record_counts[rule.feed]} for rule in rules],
        f"{_ENTRY_DDL}, checked bigint",
    )

    findings_df = failed_records_df.selectExpr("place", "inline(findings)")
    invalid_df = findings_df.where("sent_value IS NOT NULL")
    warehouse.table(VIOLATIONS).replace(
        join_lookup(invalid_df, entries_df, ["data_dictionary_id"], spread_by=["place"])
    )

    counts_df = findings_df.groupBy("data_dictionary_id").agg(
        expr("count_if(sent_value IS NULL) AS missing"),
        expr("count(sent_value) AS violations"),
    )
    return (
        entries_df.join(counts_df, "data_dictionary_id", "left")
        .select(
            "data_dictionary_id",
            "source_id",
            "field_name",
            "checked",
            "missing",
            "violations",
        )
        .fillna(0)
    )


def parse_constraint(values_allowed: str, feed: Feed, field: str) -> Column | None:
    """Parse a constraint into a predicate on the raw field, or None if it needs manual review.

    Supported formats are `"A", "B"`, `1 - 5`, `ABOVE ZERO` and `FROM 2021-01-01`.
    """
    int_value = text.parse_integer(field, "bigint" if field == "ticket" else "int")
    if re.fullmatch(
        f"{_QUOTED_VALUE_PATTERN}(?:, {_QUOTED_VALUE_PATTERN})*", values_allowed
    ):
        labels = [
            label.replace('""', '"')
            for label in re.findall(_QUOTED_VALUE_PATTERN, values_allowed)
        ]
        return expr(field).isin(labels)
    if range_match := re.fullmatch("([0-9]+) - ([0-9]+)", values_allowed):
        low, high = (
            expr(str(min(int(bound), _BIGINT_UPPER_BOUND)))
            for bound in range_match.groups()
        )
        return int_value.between(low, high)
    if values_allowed == "ABOVE ZERO":
        return (
            text.parse_duration(field) if isinstance(feed, XmlFeed) else int_value
        ) > 0
    if date_match := re.fullmatch("FROM ([0-9]{4}-[0-9]{2}-[0-9]{2})", values_allowed):
        try:
            min_date = datetime.fromisoformat(date_match[1])
        except ValueError:
            return None
        return feed.read_date(field) >= times.timestamp_literal(min_date)
    return None


def _load_validation_rules(
    warehouse: Warehouse, feeds: Sequence[Feed]
) -> list[ValidationRule]:
    """Collect the small, manually maintained dictionary into rules evaluated in a single scan."""
    entries_df = (
        warehouse.read(DATA_DICTIONARY)
        .where("active_flag = 1")
        .select("data_dictionary_id", "source_id", "field_name", "values_allowed")
        .join(
            warehouse.read(FEED_SOURCES).select("source_id", "source_name"), "source_id"
        )
    )
    field_lookup = {
        (feed.source_name, name): (feed, field)
        for feed in feeds
        for name, field in zip(feed.field_names, FIELDS)
    }
    rules = []
    for entry in sorted(entries_df.collect()):
        if feed_field := field_lookup.get((entry.source_name, entry.field_name)):
            predicate = parse_constraint(entry.values_allowed, *feed_field)
            if predicate is not None:
                rules.append(ValidationRule(entry.asDict(), *feed_field, predicate))
    return rules


def _validate_records(
    warehouse: Warehouse, feed: Feed, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per record, with an array of its rule violations."""
    findings = array(*[rule.finding() for rule in rules if rule.feed == feed])
    records_df = feed.records(warehouse.read(feed.table)).select(
        feed.place().alias("place"), findings.cast(_VIOLATIONS_TYPE).alias("findings")
    )
    records_df = records_df.withColumn("findings", array_compact("findings"))
    return records_df.distinct() if feed.repeats_rows else records_df
