"""Streaming version of the clean stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit
from pyspark.sql.streaming import StreamingQuery

from venuepulse.operators.combine import union_by_name
from venuepulse.plans.cleaning import LIST_COLUMNS, clean
from venuepulse.runtime.session import cached, map_concurrently
from venuepulse.sources.batch_folder import BatchPartitionedTable
from venuepulse.sources.json_lines import CORRUPT_RECORD, parse_lines
from venuepulse.sources.lake import Lake, Zone
from venuepulse.sources.schemas import (
    DATASETS,
    RECORD_SCHEMAS,
    TABLE_SCHEMAS,
    create_empty_table,
)
from venuepulse.streaming.job import StreamingJob

_RECORD_ID_COLUMNS = {
    "business": "business_id",
    "checkin": "business_id",
    "review": "review_id",
    "tip": "user_id",
    "user": "user_id",
}


class ContinuousCleaning(StreamingJob):
    """Cleans incoming lines and appends them to the cleaned zone under the job's folder, for the aggregate stage.

    A stream cannot infer schemas, so the declared ones are used. Lines from unknown datasets are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        lake = Lake(spark, folder)
        empty_df = create_empty_table(spark, TABLE_SCHEMAS["raw_lines"])
        self._folders = {
            dataset: BatchPartitionedTable(
                spark,
                lake.path(Zone.CLEANED, dataset),
                _parse_and_clean(dataset, empty_df).schema,
            )
            for dataset in DATASETS
        }

    def start(self, raw_lines_df: DataFrame) -> list[StreamingQuery]:
        return [self._for_each_batch(raw_lines_df, self._add)]

    def records(self, dataset: str) -> DataFrame:
        """Read the cleaned records of a dataset, each with its ``line_id``."""
        return self._folders[dataset].read()

    def read(self) -> DataFrame:
        """Return an index of all stored records, with the parse result for each input line."""
        return union_by_name(
            self.records(dataset).select(
                "line_id",
                lit(dataset).alias("dataset"),
                col(CORRUPT_RECORD).isNotNull().alias("corrupt"),
                col(_RECORD_ID_COLUMNS[dataset]).alias("record_id"),
                (
                    array_size(LIST_COLUMNS[dataset])
                    if dataset in LIST_COLUMNS
                    else lit(None)
                ).alias("item_count"),
            )
            for dataset in DATASETS
        )

    def _add(self, raw_lines_df: DataFrame, batch_label: str) -> None:
        with cached(raw_lines_df) as lines_df:

            def append_dataset(dataset: str) -> None:
                self._folders[dataset].append(
                    _parse_and_clean(dataset, lines_df), batch_label
                )

            map_concurrently(self.spark, append_dataset, DATASETS)


def _parse_and_clean(dataset: str, raw_lines_df: DataFrame) -> DataFrame:
    lines_df = raw_lines_df.filter(col("dataset") == dataset).select("line_id", "line")
    return clean(dataset, parse_lines(lines_df, RECORD_SCHEMAS[dataset]))
