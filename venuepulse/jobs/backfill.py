"""A weekly ratings table partitioned by year, so that individual years can be backfilled."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, substring

from venuepulse.functions.dates import week_key
from venuepulse.functions.stars import round_rating
from venuepulse.functions.text import strip
from venuepulse.plans.events import get_dated_events
from venuepulse.runtime.session import cached, map_concurrently

_SCHEMA = (
    "business_id string, week int, review_count bigint, average_stars double, year int"
)


@dataclass(frozen=True)
class RatingsByYear:
    """Review count and rounded mean stars per business and week. A week key never spans two years."""

    spark: SparkSession
    path: str

    def build(self, reviews: DataFrame) -> None:
        """Overwrite the entire table."""
        writer = _weekly_ratings(reviews).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path, "overwrite", "year")

    def backfill(self, reviews: DataFrame, years: Iterable[int]) -> None:
        """Overwrite the partitions for the given years, leaving all others untouched.

        Each partition is written by path, because a dynamic overwrite would skip a year that no longer has reviews.
        """
        target_years = sorted({int(year) for year in years})
        # A valid date starts with its year, so filter on the prefix to avoid parsing dates from other years.
        target_reviews = reviews.filter(
            substring(strip("date"), 1, 4).isin(
                [f"{year:04d}" for year in target_years]
            )
        )
        with cached(_weekly_ratings(target_reviews)) as ratings:

            def overwrite_partition(year: int) -> None:
                year_ratings = ratings.filter(col("year") == year).drop("year")
                year_ratings.write.parquet(f"{self.path}/year={year}", "overwrite")

            map_concurrently(self.spark, overwrite_partition, target_years)

    def read(self) -> DataFrame:
        """Read the ratings table from storage."""
        ratings = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return ratings.select(
            "business_id", "week", "year", "review_count", "average_stars"
        )


def _weekly_ratings(reviews: DataFrame) -> DataFrame:
    return (
        get_dated_events(reviews, "business_id")
        .groupBy(
            "business_id", week_key("day").alias("week"), F.year("day").alias("year")
        )
        .agg(
            count("*").alias("review_count"),
            round_rating(avg("stars")).alias("average_stars"),
        )
    )
