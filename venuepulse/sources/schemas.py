"""Declared schemas of the input and output datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The known fields of the five JSON-lines datasets. Lists and timestamps arrive as strings.
RECORD_SCHEMAS = {
    "business": f"""
        business_id string, name string, address string, city string, state string, postal_code string,
        latitude double, longitude double, is_open bigint,
        attributes struct<price_range: string, wifi: string, takes_cards: string, outdoor_seating: string>,
        categories string, hours struct<{", ".join(f"{day}: string" for day in WEEKDAYS)}>
    """,
    "checkin": "business_id string, date string",
    "review": """
        review_id string, user_id string, business_id string, stars double,
        useful bigint, funny bigint, cool bigint, text string, date string
    """,
    "tip": "user_id string, business_id string, text string, date string, compliment_count bigint",
    "user": "user_id string, name string, member_since string, elite string, fans bigint, friends string",
}
DATASETS = tuple(RECORD_SCHEMAS)

# The Parquet input tables. ``landed_at`` is a record's ingestion time.
TABLE_SCHEMAS = {
    "businesses": RECORD_SCHEMAS["business"],
    "checkins": f"{RECORD_SCHEMAS['checkin']}, landed_at timestamp_ntz",
    "reviews": f"{RECORD_SCHEMAS['review']}, landed_at timestamp_ntz",
    "tips": f"{RECORD_SCHEMAS['tip']}, landed_at timestamp_ntz",
    "user_profiles": RECORD_SCHEMAS["user"],
    "business_updates": """
        update_id bigint, business_id string, name string, state string, categories string,
        is_open bigint, changed_at timestamp_ntz, landed_at timestamp_ntz
    """,
    "raw_lines": "line_id bigint, dataset string, line string",
    "dashboard_picks": "pick_id bigint, category string, name string",
}

# The published outputs. Each uses the same name for its folder, database table and SQL view.
WEEKLY_FACTS = "weekly_facts"
CATEGORIES = "categories"
BUSINESS_CATEGORIES = "business_categories"
OUTPUT_SCHEMAS = {
    WEEKLY_FACTS: """
        business_id string, week int, checkin_count bigint, average_stars double,
        name string, state string, categories array<string>
    """,
    CATEGORIES: "category string",
    BUSINESS_CATEGORIES: "business_id string, name string, category string",
}


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the schema's columns, using null for missing columns and failed casts.

    Inferred schemas vary between deliveries, so this gives downstream steps a stable one.
    """
    existing_columns = set(df.columns)
    return df.select(
        *(
            (col(field.name) if field.name in existing_columns else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in as_struct(schema)
        )
    )


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)
