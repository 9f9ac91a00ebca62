"""JDBC source for bootstrapping a warehouse, and JDBC sink for exporting results.

The JDBC driver jar must be on Spark's classpath. Pass credentials in `properties`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from deskmart.schemas import TableSpec


@dataclass(frozen=True)
class Database:
    """A JDBC database. `connections` caps the concurrent connections for reads and writes."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_call: int = 1000

    def options(self, table: str) -> dict[str, str]:
        """Return Spark JDBC options for a table or a parenthesized subquery with an alias."""
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "fetchsize": str(self.rows_per_call),
            "batchsize": str(self.rows_per_call),
            "preferTimestampNTZ": "true",
        }

    def read(
        self, spark: SparkSession, spec: TableSpec, table: str | None = None
    ) -> DataFrame:
        """Read a table in parallel by ranges of its first key column, cast to the spec's schema."""
        table, key = table or spec.name, spec.key[0]
        query = f"(SELECT min({key}) AS low, max({key}) AS high FROM {table}) bounds"
        ((low, high),) = (
            spark.read.format("jdbc").options(**self.options(query)).load().collect()
        )
        partition_options = {
            "partitionColumn": key,
            "lowerBound": low or 0,
            "upperBound": high or 0,
        }
        df = (
            spark.read.format("jdbc")
            .options(**self.options(table), **partition_options)
            .load()
        )
        return df.selectExpr(*spec.casts)

    def append(self, df: DataFrame, table: str) -> None:
        """Append `df` to a table. Each task commits independently, so use a staging table."""
        df.write.format("jdbc").options(**self.options(table)).mode("append").save()
