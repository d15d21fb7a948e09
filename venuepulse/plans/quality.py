"""Data quality checks that profile the input data and flag records that would distort the weekly facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from venuepulse.functions.dates import parse_date, week_number
from venuepulse.functions.stars import is_valid_rating
from venuepulse.operators.combine import union_by_name, sum_columns
from venuepulse.operators.ordered import so_far
from venuepulse.plans.events import explode_checkins, get_dated_events
from venuepulse.sources.json_lines import CORRUPT_RECORD, MISFIT_RECORD, parse_lines
from venuepulse.sources.schemas import RECORD_SCHEMAS

ACCEPTED = "ok"


def build_input_quality_report(
    businesses: DataFrame,
    checkins: DataFrame,
    reviews: DataFrame,
    tips: DataFrame,
    user_profiles: DataFrame,
) -> DataFrame:
    """Return the ``checked`` and ``failed`` row counts for each table and rule."""
    bad_date = parse_date("date").isNull().alias("bad_date")
    bad_stars = _has_invalid_stars().alias("bad_stars")
    tables = {
        "businesses": _unpivot_keys(businesses, ["business_id"]),
        "checkins": _unpivot_keys(checkins, ["business_id"]),
        "visits": _unpivot_keys(explode_checkins(checkins), ["business_id"], bad_date),
        "reviews": _unpivot_keys(
            reviews, ["business_id", "user_id", "review_id"], bad_date, bad_stars
        ),
        "tips": _unpivot_keys(tips, ["business_id", "user_id"], bad_date),
        "user_profiles": _unpivot_keys(user_profiles, ["user_id"]),
    }
    # Count primary and foreign keys together, so hot keys are partially aggregated before a single shuffle.
    key_occurrences = union_by_name(
        df.withColumn("table", lit(name)) for name, df in tables.items()
    )
    conditions = {name: col("table") == name for name in tables}
    conditions |= {
        f"{name}_bad_date": conditions[name] & col("bad_date")
        for name in ("visits", "reviews", "tips")
    }
    conditions["reviews_bad_stars"] = col("bad_stars")
    id_counts = key_occurrences.groupBy("key", "id").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    checks = {
        ("businesses", "repeated_id"): _count_duplicate_keys(
            "businesses", "business_id"
        ),
        ("checkins", "unknown_business"): _count_orphan_keys(
            "checkins", "business_id", "businesses"
        ),
        ("checkins", "bad_date"): _count_rule_failures("visits", "bad_date"),
        ("reviews", "repeated_id"): _count_duplicate_keys("reviews", "review_id"),
        ("reviews", "unknown_business"): _count_orphan_keys(
            "reviews", "business_id", "businesses"
        ),
        ("reviews", "unknown_user"): _count_orphan_keys(
            "reviews", "user_id", "user_profiles"
        ),
        ("reviews", "bad_stars"): _count_rule_failures("reviews", "bad_stars"),
        ("reviews", "bad_date"): _count_rule_failures("reviews", "bad_date"),
        ("tips", "unknown_business"): _count_orphan_keys(
            "tips", "business_id", "businesses"
        ),
        ("tips", "unknown_user"): _count_orphan_keys(
            "tips", "user_id", "user_profiles"
        ),
        ("tips", "bad_date"): _count_rule_failures("tips", "bad_date"),
        ("user_profiles", "repeated_id"): _count_duplicate_keys(
            "user_profiles", "user_id"
        ),
    }
    report_rows = (
        struct(lit(table).alias("table_name"), lit(rule).alias("rule"), *aggregates)
        for (table, rule), aggregates in checks.items()
    )
    return id_counts.agg(array(*report_rows).alias("rows")).select(inline("rows"))


def reconcile_checkins(checkins: DataFrame, facts: DataFrame) -> DataFrame:
    """Return businesses whose check-in total in the weekly facts differs from their parseable source check-ins.

    A positive ``difference`` indicates a duplicate listing; a negative one indicates stale facts.
    """
    delivered = get_dated_events(explode_checkins(checkins)).select(
        "business_id", lit(1).alias("delivered")
    )
    published = facts.select("business_id", col("checkin_count").alias("published"))
    return (
        union_by_name([delivered, published])
        .groupBy("business_id")
        .agg(*sum_columns("delivered", "published"))
        .withColumn("difference", col("published") - col("delivered"))
        .filter(col("difference") != 0)
    )


def compute_delivery_lateness(
    checkins: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Count events by table and arrival delay in weeks, with the cumulative share landed at each delay.

    Use this to size the late-arrival window and the backfill range. Events that predate the week of a table's
    first delivery could not have arrived on time, so they are reported separately as ``is_history``.
    """
    tables = {
        "checkins": explode_checkins(checkins, "landed_at"),
        "reviews": reviews,
        "tips": tips,
    }
    events = union_by_name(
        df.select(lit(name).alias("table_name"), "date", "landed_at")
        for name, df in tables.items()
    )
    window = Window.partitionBy("table_name", "is_history")
    event_total = F.sum("event_count")
    return (
        get_dated_events(events)
        .groupBy(
            "table_name",
            week_number("day").alias("happened"),
            week_number("landed_at").alias("landed"),
        )
        .count()
        .withColumn(
            "is_history",
            col("happened") < F.min("landed").over(Window.partitionBy("table_name")),
        )
        .groupBy(
            "table_name",
            "is_history",
            (col("landed") - col("happened")).alias("weeks_late"),
        )
        .agg(F.sum("count").alias("event_count"))
        .withColumn(
            "share_landed",
            event_total.over(so_far(window.orderBy("weeks_late")))
            / event_total.over(window),
        )
    )


def validate_review_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` with the review schema and add a ``verdict``: the first failed rule or 'ok'."""
    validation_status = (
        when(col(CORRUPT_RECORD).isNotNull(), "malformed")
        .when(coalesce("business_id", lit("")) == "", "no_business")
        .when(parse_date("date").isNull(), "bad_date")
        .when(_has_invalid_stars(), "bad_stars")
        .otherwise(ACCEPTED)
    )
    return (
        parse_lines(lines.withColumn("_line", col("line")), RECORD_SCHEMAS["review"])
        .withColumnRenamed("_line", "line")
        .withColumn("verdict", validation_status)
        .drop(CORRUPT_RECORD, MISFIT_RECORD)
    )


def _has_invalid_stars() -> Column:
    return ~coalesce(is_valid_rating("stars"), lit(False))


def _unpivot_keys(df: DataFrame, keys: list[str], *failure_flags: Column) -> DataFrame:
    """Unpivot the key columns into one row per input row and key."""
    ids = array(*(struct(lit(key).alias("key"), col(key).alias("id")) for key in keys))
    return df.select(ids.alias("ids"), *failure_flags).select("*", inline("ids"))


def _build_check_aggregates(table: str, key: str, failed_count: Column) -> list[Column]:
    """Build aggregates that sum a table's checked and failed row counts over all values of ``key``."""
    counts = {"checked": col(table), "failed": failed_count}
    return [
        coalesce(F.sum(when(col("key") == key, n)), lit(0)).alias(name)
        for name, n in counts.items()
    ]


def _count_rule_failures(table: str, rule: str) -> list[Column]:
    return _build_check_aggregates(table, "business_id", col(f"{table}_{rule}"))


def _count_duplicate_keys(table: str, key: str) -> list[Column]:
    is_present = col("id").isNotNull() & (col(table) > 0)
    return _build_check_aggregates(table, key, col(table) - is_present.cast("int"))


def _count_orphan_keys(table: str, key: str, parent_table: str) -> list[Column]:
    return _build_check_aggregates(
        table, key, when(col("id").isNull() | (col(parent_table) == 0), col(table))
    )
