"""Forecast weekly check-ins as each business's recent level times a market-wide seasonal factor.

Most businesses have too few check-ins to estimate their own seasonality, so all share one factor per month.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    median,
    sequence,
    when,
)

from venuepulse.plans.events import sum_measures_by, compute_weekly_totals
from venuepulse.runtime.scratch import materialize

_HALF_LIFE_WEEKS = 8
_HALF_YEAR_WEEKS = 26


def checkin_forecast(
    checkins: DataFrame, first_monday: date, horizon_weeks: int = 12
) -> DataFrame:
    """Return weekly ``predicted`` and ``actual`` check-ins from ``first_monday``, for businesses with earlier ones."""
    if first_monday.weekday() != 0:
        raise ValueError(f"A forecast starts on a Monday, which {first_monday} is not")
    weekly_totals = materialize(compute_weekly_totals(checkins))
    history = weekly_totals.filter(col("week_start") < first_monday)
    seasonal_factor = lit(_monthly_seasonal_factors(history))[F.month("week_start") - 1]

    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    age_weeks = datediff(lit(first_monday), "week_start") / 7
    weighted_checkins = F.sum(
        F.pow(decay, age_weeks - 1) * col("checkin_count") / seasonal_factor
    )
    # Weeks without check-ins have no rows but must count, so sum weights since the first week as a geometric series.
    total_weight = (1 - F.pow(decay, F.max(age_weeks))) / (1 - decay)
    forecast_weeks = [
        first_monday + timedelta(weeks=offset) for offset in range(horizon_weeks)
    ]
    return (
        history.groupBy("business_id")
        .agg((weighted_checkins / total_weight).alias("level"))
        .withColumn("week_start", explode(lit(forecast_weeks)))
        .join(
            weekly_totals.filter(col("week_start").isin(forecast_weeks)),
            ["business_id", "week_start"],
            "left",
        )
        .select(
            "business_id",
            "week_start",
            (col("level") * seasonal_factor).alias("predicted"),
            coalesce("checkin_count", lit(0)).alias("actual"),
        )
    )


def _monthly_seasonal_factors(history: DataFrame) -> list[float]:
    """Return each calendar month's median ratio of weekly check-ins to their centered one-year moving average."""
    checkin_count = col("checkin_count")
    offset = col("offset")
    factors = dict(
        sum_measures_by(history, "week_start")
        .withColumn(
            "offset", explode(sequence(lit(-_HALF_YEAR_WEEKS), lit(_HALF_YEAR_WEEKS)))
        )
        .groupBy(date_add("week_start", 7 * offset).alias("centre"))
        .agg(
            (F.sum(when(offset == 0, checkin_count)) / avg(checkin_count)).alias(
                "ratio"
            )
        )
        .groupBy(F.month("centre"))
        .agg(median("ratio"))
        .collect()
    )
    return [factors.get(month) or 1.0 for month in range(1, 13)]
