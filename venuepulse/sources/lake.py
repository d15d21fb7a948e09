"""Data lake storage, organized into zones by processing stage."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

# Small enough to limit read amplification on lookups, and large enough to keep Parquet footers small.
_LOOKUP_ROW_GROUP_ROWS = 20_000


class Zone(StrEnum):
    """The top-level folders under the storage root."""

    RAW = "raw"
    CLEANED = "cleaned"
    AGGREGATED = "aggregated"


@dataclass(frozen=True)
class Lake:
    """Named datasets under a root such as ``s3a://bucket``, ``hdfs:///activity`` or a local path."""

    spark: SparkSession
    root: str

    def zone_path(self, zone: Zone) -> str:
        """Return the path of a zone."""
        return f"{self.root.rstrip('/')}/{zone}"

    def path(self, zone: Zone, dataset: str) -> str:
        """Return the path of a Parquet dataset."""
        return f"{self.zone_path(zone)}/{dataset}"

    def read(self, zone: Zone, dataset: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet dataset, inferring the schema from its files if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(zone, dataset))

    def replace(
        self,
        zone: Zone,
        dataset: str,
        rows: DataFrame,
        sort_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a Parquet dataset and read it back.

        With ``sort_columns``, rows are range-partitioned and sorted into small row groups, so a filter on the first
        column skips most files and row groups. The remaining columns split up skewed values.
        """
        path = self.path(zone, dataset)
        writer = rows.write
        if sort_columns:
            writer = rows.orderBy(*sort_columns).write.option(
                "parquet.block.row.count.limit", _LOOKUP_ROW_GROUP_ROWS
            )
        writer.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def read_parquet_parts(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all Parquet files that match a glob pattern, merging their schemas.

    Columns are matched by name. A column missing from a file is null for that file's rows.
    """
    return spark.read.option("mergeSchema", True).parquet(pattern)
