"""Union and aggregation helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of outer joins with one pre-aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and defaulting to 0 when there are no values."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]
