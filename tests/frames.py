"""Helpers for building small Arrow tables and Spark DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from venuepulse.sources.schemas import as_struct


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Create an Arrow table from a DDL schema and rows given as sequences or dicts. Omitted values are null."""
    spark_schema = as_struct(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a Spark DataFrame via ``create_arrow_table``. Using Arrow avoids the need for Python workers."""
    return spark.createDataFrame(create_arrow_table(schema, rows), as_struct(schema))
