"""Model star ratings as the global mean plus a per-business and a per-user offset (bias term).

The offsets minimize the squared error plus an L2 penalty weighted by ``SHRINKAGE``. User offsets have a closed
form given the business offsets, so they are eliminated from the equations. The reduced system has one unknown
per business and is solved by the conjugate gradient method, with two joins per iteration.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from venuepulse.functions.columns import all_not_null
from venuepulse.functions.stars import MAX_STARS, MIN_STARS, mean_stars, is_valid_rating
from venuepulse.operators.combine import sum_columns
from venuepulse.operators.skew import SaltedTable, salted_join
from venuepulse.plans.events import get_dated_events
from venuepulse.runtime.scratch import materialize

SHRINKAGE = 5.0
_MAX_STEPS = 200


@dataclass(frozen=True)
class OffsetModel:
    """A fitted model: the global ``mean``, ``businesses`` with their offsets, and user-business training ``pairs``."""

    mean: float
    businesses: DataFrame
    pairs: DataFrame

    def users(self) -> DataFrame:
        """Compute the ``user_offset`` for each user."""
        ratings = salted_join(
            self.pairs, self.businesses.select("business_id", "offset"), ["business_id"]
        )
        residual_sum = F.sum(
            col("star_total") - col("rating_count") * (self.mean + col("offset"))
        )
        return ratings.groupBy("user_id").agg(
            (residual_sum / (F.sum("rating_count") + SHRINKAGE)).alias("user_offset")
        )


def debiased_ratings(reviews: DataFrame) -> DataFrame:
    """Return each business's raw mean rating and its rating adjusted for user bias."""
    model = fit_offsets(reviews, tolerance=5e-4)
    adjusted_stars = (model.mean + col("offset")).alias("adjusted_stars")
    return model.businesses.select(
        "business_id",
        "rating_count",
        mean_stars().alias("average_stars"),
        adjusted_stars,
    )


def predict_ratings(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on reviews before ``cutoff``; return actual and predicted stars for user-business pairs rated since."""
    dated_reviews = get_dated_events(reviews)
    model = fit_offsets(dated_reviews.filter(col("day") < cutoff), tolerance=0.1)
    test_pairs = materialize(
        _aggregate_ratings_by_pair(dated_reviews.filter(col("day") >= cutoff))
    )
    with_business_offset = salted_join(
        test_pairs,
        model.businesses.select("business_id", "offset"),
        ["business_id"],
        "left",
    )
    with_offsets = (
        SaltedTable.of(test_pairs, ["user_id"])
        .with_rows(with_business_offset)
        .join(model.users(), "left")
    )
    prediction = model.mean + col("offset") + col("user_offset")
    return with_offsets.fillna(0.0, ["offset", "user_offset"]).select(
        "user_id",
        "business_id",
        mean_stars().alias("actual_stars"),
        least(greatest(prediction, lit(MIN_STARS)), lit(MAX_STARS)).alias(
            "predicted_stars"
        ),
    )


def fit_offsets(reviews: DataFrame, tolerance: float) -> OffsetModel:
    """Fit the model until every business offset is guaranteed to be within ``tolerance`` stars of the optimum."""
    pairs = materialize(_aggregate_ratings_by_pair(reviews))
    mean = pairs.agg(mean_stars(F.sum("star_total"), F.sum("rating_count"))).first()[0]
    if mean is None:
        mean = (MIN_STARS + MAX_STARS) / 2
    count = col("rating_count")
    centered_total = col("star_total") - mean * count
    user_weight = F.sum(count) + SHRINKAGE

    with (
        SaltedTable.of(pairs, ["business_id"]).pinned() as by_business,
        SaltedTable.of(pairs, ["user_id"]).pinned() as by_user,
    ):

        def compute_user_correction(directions: DataFrame) -> DataFrame:
            """Compute how much of a ``direction`` change in business offsets is canceled by refitting user offsets."""
            grouped = by_business.join(directions).groupBy("user_id")
            user_deltas = grouped.agg(
                (F.sum(count * col("direction")) / user_weight).alias("reaction")
            )
            return (
                by_user.join(user_deltas)
                .groupBy("business_id")
                .agg(F.sum(count * col("reaction")).alias("absorbed"))
            )

        # Build one equation per business, with the initial residual evaluated at zero business offsets.
        initial_user_offsets = pairs.groupBy("user_id").agg(
            (F.sum(centered_total) / user_weight).alias("user_offset"),
            (SHRINKAGE / user_weight).alias("slack"),
        )
        equations = (
            by_user.join(initial_user_offsets)
            .groupBy("business_id")
            .agg(
                *sum_columns("rating_count", "star_total"),
                F.sum(centered_total - count * col("user_offset")).alias("residual"),
                (SHRINKAGE + F.sum(count * col("slack"))).alias("row_sum"),
            )
        )
        return OffsetModel(
            mean,
            _solve_conjugate_gradient(equations, compute_user_correction, tolerance),
            pairs,
        )


def _solve_conjugate_gradient(
    equations: DataFrame,
    compute_user_correction: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve for the business offsets by conjugate gradient, using business weights as a diagonal preconditioner.

    The matrix has positive row sums and non-positive off-diagonal entries, so the maximum ratio of absolute
    residual to row sum bounds the error of every offset.
    """
    weight = col("rating_count") + SHRINKAGE
    residual = col("residual")
    direction = col("direction")
    matvec = weight * direction - col("absorbed")

    state = materialize(equations).withColumns(
        {"offset": lit(0.0), "direction": lit(0.0)}
    )
    prev_norm = 1.0
    for _ in range(_MAX_STEPS):
        norm, error_bound = state.agg(
            F.sum(residual**2 / weight), F.max(F.abs(residual) / col("row_sum"))
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state.select("business_id", "rating_count", "star_total", "offset")
        state = state.withColumn(
            "direction", residual / weight + norm / prev_norm * direction
        )
        state = materialize(
            state.join(
                compute_user_correction(state.select("business_id", "direction")),
                "business_id",
            )
        )
        step_size = norm / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "offset": col("offset") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("absorbed")
        prev_norm = norm
    raise RuntimeError(
        f"The offsets are not within {tolerance} stars after {_MAX_STEPS} steps"
    )


def _aggregate_ratings_by_pair(reviews: DataFrame) -> DataFrame:
    return (
        reviews.filter(
            all_not_null("user_id", "business_id") & is_valid_rating("stars")
        )
        .groupBy("user_id", "business_id")
        .agg(F.count("*").alias("rating_count"), F.sum("stars").alias("star_total"))
    )
