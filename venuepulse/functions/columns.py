"""Small helpers shared by all column expressions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    get,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

ColumnOrName = Column | str

# Per-row memory overhead, excluding column values.
_ROW_OVERHEAD_BYTES = 32


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing columns, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants are cast to strings because Spark cannot hash them."""
    values = (
        (
            column_named(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column_named(name)
        )
        for name, dtype in df.dtypes
    )
    return xxhash64(*values)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in bytes in a sort or hash table. Nested values are measured as strings."""
    non_numeric_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    text = concat_ws(
        "",
        lit(""),
        *(column_named(name).cast("string") for name in non_numeric_columns)
    )
    return octet_length(text).cast("long") + (
        _ROW_OVERHEAD_BYTES + 8 * (len(df.columns) - len(non_numeric_columns))
    )


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count items <= ``value`` in an ascending array of the given length by binary search. Return 0 for null."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    strides = [2**power for power in reversed(range(length.bit_length()))]
    return aggregate(lit(strides), lit(0), advance) if length else lit(0)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, even if a downstream filter references it.

    Spark inlines a projected expression into every filter on it, which doubles the cost of parsing.
    Wrapping it in a generator prevents this. Only one generator is allowed per projection.
    """
    return explode(array(value))
