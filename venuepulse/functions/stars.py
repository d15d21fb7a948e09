"""Column expressions for star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from venuepulse.functions.columns import ColumnOrName, as_column

MIN_STARS = 1.0
MAX_STARS = 5.0
# Sentinel value in the weekly facts for a business that has not been rated yet.
UNRATED = 0.0


def is_valid_rating(stars: ColumnOrName) -> Column:
    """Return true where the rating is between 1 and 5 inclusive, or null for null input."""
    return as_column(stars).between(MIN_STARS, MAX_STARS)


def mean_stars(
    total: ColumnOrName = "star_total", count: ColumnOrName = "rating_count"
) -> Column:
    """Compute the mean from a sum and a count, which are additive unlike means. Return null if there are no ratings."""
    return when(as_column(count) > 0, as_column(total) / as_column(count))


def round_rating(mean: ColumnOrName) -> Column:
    """Round a mean rating half up to one decimal place for publishing, so 4.25 becomes 4.3."""
    return F.round(mean, 1)
