"""A text quality classifier trained on trusted documents and the unlabelled corpus, without negative examples."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, exp, lit
from pyspark.sql.types import IntegerType

from venuepulse.functions.columns import column_named
from venuepulse.llm.documents import pack_row, text_or_empty, unpack_rows
from venuepulse.llm.pu_learning import estimate_prior, minimise_risk
from venuepulse.llm.tasks import ship_library
from venuepulse.llm.text_profile import thermometer_encode, compute_profile
from venuepulse.operators.skew import lookup_join
from venuepulse.runtime.scratch import materialize


@dataclass(frozen=True)
class QualityModel:
    """A linear model: the class prior of good texts, a bias, and one weight per thermometer-encoded profile feature."""

    prior: float
    bias: float = 0.0
    weights: tuple[float, ...] = ()

    def score(self, profile: Column) -> Column:
        """Return the profile's quality score, between 0 and 1."""
        features = (indicator.cast("int") for indicator in thermometer_encode(profile))
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, features, strict=False)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns, its quality ``score`` from 0 (low) to 1 (high), and the ``class_prior``.

    ``trusted`` holds the ``doc_id`` values of a representative sample of good documents. The unlabelled set is the full
    input, including trusted documents, with no sampling. ``prior`` is the fraction of good documents and is estimated
    if omitted. A score depends only on the full text, so identical texts get the same score.

    Null text is scored as empty. Null and unknown ids in ``trusted`` are ignored, and duplicate ids count once.
    Duplicate documents are counted individually. If no document is trusted, every score is 0.5. The two output columns
    overwrite ``carry`` columns of the same name. Empty input returns no rows.
    """
    return unpack_rows(
        _fit_and_score(documents, trusted, prior, carry), "score", "class_prior"
    )


def drop_low_quality(
    documents: DataFrame,
    trusted: DataFrame,
    min_score: float,
    *,
    prior: float | None = None
) -> DataFrame:
    """Return the input rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    return unpack_rows(
        _fit_and_score(documents, trusted, prior, documents.columns).filter(
            col("score") >= min_score
        )
    )


def fit_quality_model(
    profiles: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on ``doc_id`` and ``profile``, collecting only two counts per distinct profile to the driver."""
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("The prior must be above 0 and at most 1")
    trusted_flags = materialize(
        trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    )
    flagged_profiles = lookup_join(
        profiles.select("doc_id", "profile"), trusted_flags, ["doc_id"], "left"
    )
    counts = (
        flagged_profiles.groupBy("profile")
        .agg(count("is_trusted"), count("*"))
        .collect()
    )
    distinct_profiles, pos_counts, unl_counts = (
        np.array(sorted(counts), float).reshape(-1, 3).T
    )
    if not pos_counts.any():
        return QualityModel(prior or 0.5)
    features = np.column_stack(thermometer_encode(distinct_profiles)).astype(float)
    prior = prior or estimate_prior(features, pos_counts, unl_counts)
    bias, *weights = minimise_risk(features, pos_counts, unl_counts, prior).tolist()
    return QualityModel(prior, bias, tuple(weights))


def _fit_and_score(
    documents: DataFrame, trusted: DataFrame, prior: float | None, carry: Sequence[str]
) -> DataFrame:
    ship_library(documents.sparkSession)
    profile = arrow_udf(_compute_profile_batch, IntegerType())(
        text_or_empty().cast("binary")
    ).alias("profile")
    profiles = materialize(
        documents.select(
            pack_row(documents.select(*map(column_named, carry))), "doc_id", profile
        )
    )
    model = fit_quality_model(profiles, trusted, prior)
    return profiles.withColumns(
        {"score": model.score(col("profile")), "class_prior": lit(model.prior)}
    )


def _compute_profile_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        (compute_profile(text.as_py().decode(errors="replace")) for text in texts),
        pa.int32(),
    )
