"""A landing folder that is read as a streaming file source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Inbox:
    """A landing folder for one table's Parquet files, with a declared schema."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def deliver(self, df: DataFrame) -> None:
        """Append rows as new files."""
        df.write.parquet(self.folder, "append")

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream files as they arrive. ``max_files_per_batch`` limits the micro-batch size without skipping files."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.folder)
