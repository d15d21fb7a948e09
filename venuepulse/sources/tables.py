"""The input tables, stored as ``<name>.parquet`` files or folders under a common parent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from venuepulse.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a schema inference job."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema of its files, including undeclared columns."""
        return self.spark.read.parquet(self.path(name))

    @property
    def businesses(self) -> DataFrame:
        """One row per listing. ``business_id`` may contain duplicates."""
        return self.read("businesses")

    @property
    def checkins(self) -> DataFrame:
        """One row per business and delivery, with the check-in timestamps as a delimited string in ``date``."""
        return self.read("checkins")

    @property
    def reviews(self) -> DataFrame:
        """One row per ingested review, including duplicates and edits."""
        return self.read("reviews")

    @property
    def tips(self) -> DataFrame:
        """One row per ingested tip (a short note). Tips have no id."""
        return self.read("tips")

    @property
    def user_profiles(self) -> DataFrame:
        """One row per user record, with friends and elite years as delimited strings."""
        return self.read("user_profiles")

    @property
    def business_updates(self) -> DataFrame:
        """One row per update to a business."""
        return self.read("business_updates")

    @property
    def raw_lines(self) -> DataFrame:
        """One row per line of the ingested JSON-lines files."""
        return self.read("raw_lines")

    @property
    def dashboard_picks(self) -> DataFrame:
        """One row per drill-down request: a category and a business name."""
        return self.read("dashboard_picks")
