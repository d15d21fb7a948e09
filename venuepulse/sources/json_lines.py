"""A JSON-lines reader that returns exactly one record per non-blank line and isolates malformed lines.

Spark's built-in reader turns a top-level array into zero or more rows, and ignores anything after
the first object. This reader keeps such lines as corrupt records, as it does truncated lines.
"""

from collections import defaultdict
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from venuepulse.functions import json_text
from venuepulse.functions.columns import evaluate_once
from venuepulse.functions.text import has_text
from venuepulse.runtime.session import default_conf
from venuepulse.sources.schemas import as_struct

# Column for the raw text of a line that is not a JSON object.
CORRUPT_RECORD = "_corrupt_record"
# Column for the raw text of an object in which a value was read as null because of a type mismatch.
MISFIT_RECORD = "_misfit_record"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # A busy business's check-in timestamps can exceed the default limit of 20 million characters.
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
}
# Without case sensitivity, a single 'Name' key could shadow 'name', whose values would then all be read as null.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
# Schema inference drops fields that are always {}, so this placeholder key is inserted into empty objects.
_EMPTY_OBJECT_PLACEHOLDER = "_key_of_an_empty_object"


def read_json_lines(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON-lines records from one or more files or folders.

    If no schema is given, it is inferred from all lines, which preserves rare fields but takes a second pass.
    """
    lines_df = spark.read.text(path).toDF("line")
    if schema is not None:
        return parse_lines(lines_df, schema)
    return parse_lines(lines_df, _infer_schema(lines_df)).drop(MISFIT_RECORD)


def parse_lines(lines_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Replace the ``line`` column with its parsed fields, ``CORRUPT_RECORD`` and ``MISFIT_RECORD``."""
    data_schema = StructType(
        [field for field in as_struct(schema) if field.name != CORRUPT_RECORD]
    )
    parse_schema = StructType([*data_schema, StructField(CORRUPT_RECORD, StringType())])

    line = col("line")
    record = col("_record")
    is_object = col("_is_object")
    return (
        lines_df.filter(has_text(line))
        .withColumn("_is_object", evaluate_once(json_text.is_json_object(line)))
        .withColumn(
            "_record",
            from_json(line, parse_schema, _STRICT_JSON_OPTIONS).cast(
                _disambiguate_field_names(parse_schema)
            ),
        )
        .select(
            *(column for column in lines_df.columns if column != "line"),
            *(
                when(is_object, record[name]).alias(name)
                for name in _disambiguate_field_names(data_schema).names
            ),
            when(~is_object, line).alias(CORRUPT_RECORD),
            when(is_object, record[CORRUPT_RECORD]).alias(MISFIT_RECORD),
        )
    )


def _infer_schema(lines_df: DataFrame) -> StructType:
    """Infer the schema from valid JSON objects only, so that corrupt lines cannot add fields or change types."""
    spark, line = lines_df.sparkSession, col("line")
    objects_df = lines_df.filter(json_text.is_json_object(line)).select(
        json_text.fill_empty_objects(line, _EMPTY_OBJECT_PLACEHOLDER)
    )
    with default_conf(spark, _CASE_SENSITIVE_CONF):
        reader = spark.read.options(
            **_STRICT_JSON_OPTIONS
            | {"columnNameOfCorruptRecord": f"{_EMPTY_OBJECT_PLACEHOLDER}_unused"}
        )
        # Only the JVM reader accepts a Dataset[String]. PySpark's would serialize every line through Python.
        parsed_jdf = reader._jreader.json(
            getattr(objects_df._jdf, "as")(
                spark._jvm.org.apache.spark.sql.Encoders.STRING()
            )
        )
    inferred_type = _resolve_common_type([DataFrame(parsed_jdf, spark).schema])
    return inferred_type if isinstance(inferred_type, StructType) else StructType()


def _resolve_common_type(data_types: list[DataType]) -> DataType:
    """Merge the types inferred for a key into one writable type. Duplicate keys in a line yield multiple types."""
    if all(isinstance(dtype, StructType) for dtype in data_types):
        types_by_field = defaultdict(list)
        for field in (
            field
            for dtype in data_types
            for field in dtype
            if field.name != _EMPTY_OBJECT_PLACEHOLDER
        ):
            types_by_field[field.name].append(field.dataType)
        fields = [
            StructField(name, _resolve_common_type(dtypes))
            for name, dtypes in sorted(types_by_field.items())
        ]
        return StructType(fields) if fields else StringType()
    if all(isinstance(dtype, ArrayType) for dtype in data_types):
        return ArrayType(
            _resolve_common_type([dtype.elementType for dtype in data_types])
        )
    if len(set(data_types)) == 1:
        return data_types[0]
    return (
        DoubleType()
        if all(isinstance(dtype, NumericType) for dtype in data_types)
        else StringType()
    )


def _disambiguate_field_names(data_type: DataType) -> DataType:
    """Add numeric suffixes to field names that differ only in case: ``name`` is kept, ``Name`` becomes ``Name_2``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    reserved = {key.lower() for key in data_type.names}
    seen = set()
    aliases = {}
    for key in sorted(data_type.names, reverse=True):
        candidates = (f"{key}_{suffix}" for suffix in count(2))
        aliases[key] = (
            next(name for name in candidates if name.lower() not in reserved)
            if key.lower() in seen
            else key
        )
        seen.add(key.lower())
        reserved.add(aliases[key].lower())
    return StructType(
        [
            StructField(aliases[field.name], _disambiguate_field_names(field.dataType))
            for field in data_type
        ]
    )
