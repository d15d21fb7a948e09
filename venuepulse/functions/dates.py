"""Date and timestamp parsing, and three week identifiers.

* ``week_key`` is the published key: calendar year * 100 + ISO week number. The two parts can disagree
  at year boundaries, so 2018-12-31 maps to 201801 and 2021-01-01 to 202153. Consumers of the weekly
  facts depend on this.
* ``iso_week_key`` uses the ISO week-based year, so it always sorts chronologically.
* ``week_start`` is the week's Monday, used for week arithmetic.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    dayofweek,
    dayofyear,
    extract,
    floor,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    month,
    next_day,
    nullif,
    regexp_extract,
    trunc,
    unix_date,
    weekofyear,
)

from venuepulse.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LEADING_DATE_PATTERN = rf"^\s*({_DATE_PATTERN})"
_TIMESTAMP_PATTERN = rf"^\s*({_DATE_PATTERN}[ T]\d\d:\d\d:\d\d)\s*\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of the trimmed text. Return null if missing or invalid."""
    return _extract(text, _LEADING_DATE_PATTERN).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse trimmed ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``, else null. ``T`` may replace the space."""
    return _extract(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def _extract(text: ColumnOrName, pattern: str) -> Column:
    # A plain cast would also accept '2020' and '2020-1-5', and is slow on invalid input.
    return nullif(regexp_extract(as_column(text).cast("string"), pattern, 1), lit(""))


def to_interval(duration: timedelta) -> Column:
    """Convert a duration to an interval, unaffected by daylight saving when added to a ``timestamp_ntz``."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def week_key(day: ColumnOrName) -> Column:
    """Return calendar year * 100 + ISO week number."""
    return F.year(day) * 100 + weekofyear(day)


def iso_week_key(day: ColumnOrName) -> Column:
    """Return ISO week-based year * 100 + ISO week number."""
    return extract(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date or ``timestamp_ntz``."""
    return trunc(as_column(day).cast("date"), "week")


def week_number(day: ColumnOrName) -> Column:
    """Return a week index that increments every Monday and is continuous across years."""
    days_since_epoch_monday = unix_date(as_column(day).cast("date")) + 3
    return floor(days_since_epoch_monday / 7).cast("int")


def month_number(day: ColumnOrName) -> Column:
    """Return a month index that increments every calendar month."""
    return F.year(day) * 12 + month(day)


def chart_date(week: ColumnOrName) -> Column:
    """Return the chart date for a ``week_key``: week N maps to the Sunday after that year's Nth Monday."""
    year, week_of_year = _split_week_key(week)
    first_monday = next_day(make_date(year - 1, lit(12), lit(31)), "MON")
    return date_add(first_monday, week_of_year * 7 - 1)


def iso_week_end(week: ColumnOrName) -> Column:
    """Return the Sunday that ends the week identified by an ``iso_week_key``."""
    year, week_of_year = _split_week_key(week)
    first_monday = week_start(make_date(year, lit(1), lit(4)))
    return date_add(first_monday, week_of_year * 7 - 1)


def week_label(day: ColumnOrName) -> Column:
    """Format an axis label such as ``2021-02`` from the year and Sunday-based week number (``%Y-%U``)."""
    week_of_year = floor((dayofyear(day) + 7 - dayofweek(day)) / 7)
    return concat(
        F.year(day).cast("string"), lit("-"), lpad(week_of_year.cast("string"), 2, "0")
    )


def _split_week_key(week: ColumnOrName) -> tuple[Column, Column]:
    key = as_column(week).cast("int")
    return floor(key / 100).cast("int"), key % 100
