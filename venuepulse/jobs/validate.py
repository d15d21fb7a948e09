"""Validate raw review lines and split them into a typed table and a quarantine table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from venuepulse.plans.quality import ACCEPTED, validate_review_lines


class ValidatedReviews(NamedTuple):
    """Validation results. Every non-blank line appears exactly once across the two tables."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_reviews(lines: DataFrame, output_path: str) -> ValidatedReviews:
    """Overwrite the ``outcome=accepted`` and ``outcome=quarantined`` partitions of ``output_path`` and read them back.

    A single write produces both, so each line is parsed once and the partitions stay consistent. Only
    quarantined rows retain the raw ``line``.
    """
    is_accepted = col("verdict") == ACCEPTED
    validated_df = validate_review_lines(lines).withColumns(
        {
            "line": when(~is_accepted, col("line")),
            "outcome": when(is_accepted, "accepted").otherwise("quarantined"),
        }
    )
    validated_df.write.option("partitionOverwriteMode", "static").parquet(
        output_path, "overwrite", "outcome"
    )
    stored_df = lines.sparkSession.read.schema(validated_df.schema).parquet(output_path)
    return ValidatedReviews(
        accepted=stored_df.filter(col("outcome") == "accepted").drop("outcome", "line"),
        quarantined=stored_df.filter(col("outcome") == "quarantined").drop("outcome"),
    )
