"""Idempotent appends to plain Parquet, so that retries never duplicate rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venuepulse.runtime import filesystem
from venuepulse.sources.schemas import create_empty_table


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table partitioned by batch label."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def append(self, df: DataFrame, batch_label: str) -> None:
        """Append a batch, overwriting any earlier attempt with the same label."""
        df.write.parquet(f"{self.path}/batch={batch_label}", "overwrite")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch")
