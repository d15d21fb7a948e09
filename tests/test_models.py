"""Tests for model accuracy on held-out data and for data leakage."""

import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, spark_partition_id, when

from tests.comparison import assert_rows, fetch
from tests.frames import create_dataframe
from venuepulse.models.categories import suggest_categories
from venuepulse.models.closures import closed_business_scores
from venuepulse.models.forecast import checkin_forecast
from venuepulse.models.logistic import fit_scorer
from venuepulse.models.offsets import SHRINKAGE, predict_ratings
from venuepulse.models.recommendations import (
    assign_business_segments,
    recommend_businesses,
)
from venuepulse.models.review_bursts import score_review_bursts
from venuepulse.models.topics import extract_review_topics
from venuepulse.models.visit_patterns import cluster_visit_patterns
from venuepulse.operators.skew import MIN_HOT_ROWS_SETTING
from venuepulse.queries import predictions
from venuepulse.queries.crosscheck import with_shared_views
from venuepulse.queries.predictions import FORECAST_START, TRAINING_CUTOFF
from venuepulse.runtime.session import default_conf
from venuepulse.sources.schemas import TABLE_SCHEMAS
from venuepulse.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("checked_writes")


def fetch_with_shared_views(data_dir, query):
    return fetch(data_dir, with_shared_views(query))


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


class TestOffsets:
    @pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
    def test_debiased_ratings_match_closed_form_ridge_solution(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        ratings_sql = "SELECT business_id, user_id, stars FROM reviews WHERE stars BETWEEN 1 AND 5"
        ratings = pd.DataFrame(
            fetch(data_dir, ratings_sql), columns=["business", "user", "stars"]
        ).dropna()
        design = pd.get_dummies(ratings[["business", "user"]], dtype=float)
        mean = ratings.stars.mean()
        normal_matrix = design.T @ design + SHRINKAGE * np.eye(design.shape[1])
        biases = dict(
            zip(
                design.columns,
                np.linalg.solve(normal_matrix, design.T @ (ratings.stars - mean)),
                strict=True,
            )
        )

        result_df = predictions.debiased_ratings(spark, data_dir)
        assert_rows(
            result_df.drop("adjusted_stars"),
            ratings.groupby("business").stars.agg(["size", "mean"]).itertuples(),
        )
        for row in result_df.collect():
            assert row.adjusted_stars == pytest.approx(
                mean + biases[f"business_{row.business_id}"], abs=5e-4
            )

    def test_predicted_ratings_beat_mean_baseline(self, spark, medium_tables):
        result_pdf = predictions.predict_ratings(spark, medium_tables).toPandas()
        assert rmse(
            result_pdf.actual_stars - result_pdf.predicted_stars
        ) < 0.92 * result_pdf.actual_stars.std(ddof=0)

    @pytest.mark.usefixtures("eager_splitting")
    def test_predicts_all_holdout_pairs_without_label_leakage(self, spark, odd_tables):
        result_df = predictions.predict_ratings(spark, odd_tables)
        holdout_sql = """
            SELECT user_id, business_id, avg(stars) FROM dated_events
            WHERE user_id IS NOT NULL AND stars BETWEEN 1 AND 5 AND day >= DATE '2022-01-01' GROUP BY ALL
        """
        predicted_df = result_df.where("predicted_stars BETWEEN 1 AND 5")
        assert_rows(
            predicted_df.drop("predicted_stars"),
            fetch_with_shared_views(odd_tables, holdout_sql),
        )
        flipped_stars = when(col("date").contains("2022-"), 6 - col("stars")).otherwise(
            col("stars")
        )
        flipped_df = predict_ratings(
            Tables(spark, odd_tables).reviews.withColumn("stars", flipped_stars),
            TRAINING_CUTOFF,
        )
        assert_rows(
            flipped_df.drop("actual_stars"), result_df.drop("actual_stars").collect()
        )


class TestForecast:
    def test_forecast_beats_zero_and_last_week_baselines(self, spark, medium_tables):
        result_pdf = predictions.checkin_forecast(spark, medium_tables).toPandas()
        last_week_sql = "SELECT business_id, checkin_count FROM active_weeks WHERE week_start = DATE '2022-09-26'"
        baseline = result_pdf.business_id.map(
            dict(fetch_with_shared_views(medium_tables, last_week_sql))
        ).fillna(0)
        assert rmse(result_pdf.actual - result_pdf.predicted) < 0.9 * min(
            rmse(result_pdf.actual), rmse(result_pdf.actual - baseline)
        )

    def test_forecasts_all_known_businesses_without_future_leakage(
        self, spark, odd_tables
    ):
        result_df = predictions.checkin_forecast(spark, odd_tables)
        actuals_sql = """
            SELECT business_id, week_start, coalesce(checkin_count, 0)
            FROM (
                SELECT DISTINCT business_id, DATE '2022-10-03' + CAST(unnest(range(0, 84, 7)) AS INT) AS week_start
                FROM active_weeks AS past WHERE past.week_start < DATE '2022-10-03' AND checkin_count > 0
            ) LEFT JOIN active_weeks USING (business_id, week_start)
        """
        assert_rows(
            result_df.where("predicted BETWEEN 0 AND 1000").drop("predicted"),
            fetch_with_shared_views(odd_tables, actuals_sql),
        )
        perturbed_df = Tables(spark, odd_tables).checkins.withColumn(
            "date", concat("date", lit(",2022-10-03"))
        )
        assert_rows(
            checkin_forecast(perturbed_df, FORECAST_START).drop("actual"),
            result_df.drop("actual").collect(),
        )

    def test_learns_seasonality_from_full_history(self, spark):
        mondays = [FORECAST_START - timedelta(weeks=lag) for lag in range(1, 12 * 52)]
        checkins = [
            ("b", f"{day}," * (30 if day.month == 11 and day.year < 2018 else 10))
            for day in mondays
        ]
        forecast_df = checkin_forecast(
            create_dataframe(spark, "business_id string, date string", checkins),
            FORECAST_START,
        )
        by_month = {
            row.week_start.month: row.predicted for row in forecast_df.collect()
        }
        assert by_month[11] > 2 * by_month[10]


class TestRecommendations:
    PAIRS = "SELECT DISTINCT user_id, business_id FROM dated_events WHERE kind = 'review' AND user_id IS NOT NULL"

    def unreviewed_by_popularity(self, data_dir) -> dict[str, list[str]]:
        train_pairs = set(
            fetch_with_shared_views(
                data_dir, f"{self.PAIRS} AND day < DATE '2022-01-01'"
            )
        )
        reviewer_counts = Counter(business for _, business in train_pairs)
        ranking = sorted(
            reviewer_counts, key=lambda business: (-reviewer_counts[business], business)
        )
        return {
            user: [
                business for business in ranking if (user, business) not in train_pairs
            ]
            for user in dict(train_pairs)
        }

    def test_recommendations_beat_popularity_baseline(self, spark, medium_tables):
        holdout_pairs = set(
            fetch_with_shared_views(
                medium_tables, f"{self.PAIRS} AND day >= DATE '2022-01-01'"
            )
        )
        result_df = predictions.recommend_businesses(spark, medium_tables)
        recommended_pairs = {
            (row.user_id, row.business_id) for row in result_df.collect()
        }
        candidates = self.unreviewed_by_popularity(medium_tables)
        baseline_pairs = {
            (user, business)
            for user in candidates
            for business in candidates[user][:10]
        }
        assert len(recommended_pairs) == len(baseline_pairs)
        assert len(recommended_pairs & holdout_pairs) > 1.3 * len(
            baseline_pairs & holdout_pairs
        )

    @pytest.mark.usefixtures("eager_splitting")
    def test_recommendations_fill_top_n_and_exclude_reviewed_businesses(
        self, spark, odd_tables
    ):
        result_pdf = (
            predictions.recommend_businesses(spark, odd_tables)
            .toPandas()
            .sort_values("rank")
        )
        for user, candidates in self.unreviewed_by_popularity(odd_tables).items():
            user_pdf = result_pdf[result_pdf.user_id == user]
            assert list(user_pdf["rank"]) == list(
                range(1, min(len(candidates), 10) + 1)
            )
            assert user_pdf.business_id.is_unique and set(user_pdf.business_id) <= set(
                candidates
            )
            assert user_pdf.score.is_monotonic_decreasing

    def test_recommendations_match_brute_force_scoring(self, spark, small_tables):
        pairs = fetch_with_shared_views(
            small_tables, f"{self.PAIRS} AND day < DATE '2022-01-01'"
        )
        pairs += [("prolific", f"far{i}") for i in range(1001)] + [
            ("prolific", pairs[0][1])
        ]
        history_df = create_dataframe(
            spark, "user_id string, business_id string", pairs
        )
        segments = dict(assign_business_segments(history_df).collect())
        reviewer_counts = Counter(business for _, business in pairs)
        segment_counts = Counter(segments[business] for _, business in pairs)
        train_pairs = set(pairs)

        def get_top_recommendations(user):
            user_counts = Counter(
                segments[business] for reviewer, business in pairs if reviewer == user
            )
            scores = {
                business: user_counts[segments[business]]
                / user_counts.total()
                * (n / segment_counts[segments[business]])
                or n / len(pairs) - 1
                for business, n in reviewer_counts.items()
                if (user, business) not in train_pairs
            }
            ranked = sorted(scores, key=lambda business: (-scores[business], business))[
                :10
            ]
            return [
                (user, rank, business, scores[business])
                for rank, business in enumerate(ranked, 1)
            ]

        result_df = recommend_businesses(
            history_df.withColumn("date", lit("2020-01-01")), TRAINING_CUTOFF
        )
        assert_rows(
            result_df,
            [row for user in dict(pairs) for row in get_top_recommendations(user)],
        )


class TestSentiment:
    def test_holdout_auc_exceeds_threshold(self, spark, medium_tables):
        result_pdf = (
            predictions.review_sentiment(spark, medium_tables)
            .where("source = 'review'")
            .toPandas()
        )
        assert area_under_roc(result_pdf.label, result_pdf.positive_score) > 0.93

    def test_scores_all_texts_and_identical_texts_equally(self, spark, odd_tables):
        result_df = predictions.review_sentiment(spark, odd_tables).where(
            "positive_score BETWEEN 0 AND 1"
        )
        expected_sql = """
            SELECT 'review', user_id, business_id, date, CAST(stars > 3 AS INT) FROM reviews
            WHERE trim(text) <> '' AND stars IN (1, 2, 4, 5)
                AND date IN (SELECT date FROM events WHERE day >= DATE '2022-01-01')
            UNION ALL SELECT 'tip', user_id, business_id, date, NULL FROM tips WHERE trim(text) <> ''
        """
        assert_rows(
            result_df.drop("positive_score"),
            fetch_with_shared_views(odd_tables, expected_sql),
        )
        assert result_df.select("positive_score").distinct().count() == 2


class TestClosures:
    def test_closed_businesses_score_higher(self, spark, medium_tables):
        result_pdf = (
            predictions.closed_business_scores(spark, medium_tables).dropna().toPandas()
        )
        assert area_under_roc(result_pdf.closed, result_pdf.closed_score) > 0.85

    def test_scores_all_businesses_without_label_leakage(self, spark, odd_tables):
        tables = Tables(spark, odd_tables)
        is_b1 = col("business_id") == "b1"
        scores = []
        for is_open in (0, 1):
            businesses_df = tables.businesses.withColumn(
                "is_open", when(is_b1, is_open).otherwise(col("is_open"))
            )
            result_df = closed_business_scores(
                businesses_df, tables.checkins, tables.reviews
            )
            scored_df = result_df.where("closed_score BETWEEN 0 AND 1").select(
                "business_id"
            )
            assert_rows(
                scored_df,
                fetch(odd_tables, "SELECT DISTINCT business_id FROM businesses"),
            )
            [(_, closed, score)] = result_df.where(is_b1).collect()
            assert closed == 1 - is_open
            scores.append(score)
        assert scores[0] == pytest.approx(scores[1])


class TestCategories:
    def test_most_suggestions_match_listed_categories(self, spark, medium_tables):
        labels = set(
            fetch_with_shared_views(medium_tables, "SELECT * FROM named_categories")
        )
        rows = predictions.suggest_categories(spark, medium_tables).collect()
        assert all(
            row.suggested_category and row.labelled == (row.business_id in dict(labels))
            for row in rows
        )
        assert (
            np.mean(
                [
                    (row.business_id, row.suggested_category) in labels
                    for row in rows
                    if row.labelled
                ]
            )
            > 0.85
        )

    @pytest.mark.usefixtures("eager_splitting")
    def test_unique_category_does_not_leak_into_own_suggestion(self, spark, odd_tables):
        tables = Tables(spark, odd_tables)
        result_df = suggest_categories(
            tables.reviews,
            tables.businesses.withColumn("categories", col("business_id")),
        )
        expected_sql = "SELECT DISTINCT business_id FROM reviews WHERE business_id IS NOT NULL AND trim(text) <> ''"
        other_category_df = result_df.where("suggested_category <> business_id")
        assert_rows(
            other_category_df.select("business_id"), fetch(odd_tables, expected_sql)
        )


class TestVisitPatterns:
    def test_clusters_are_compact_and_report_centroid_distances(
        self, spark, medium_tables
    ):
        hours_sql = "SELECT business_id, hour(time) FROM events WHERE kind = 'checkin' AND time IS NOT NULL"
        checkins = pd.DataFrame(fetch_with_shared_views(medium_tables, hours_sql))
        counts = pd.crosstab(checkins[0], checkins[1]).loc[
            lambda pdf: pdf.sum(axis=1) >= 20
        ]
        profiles = counts.div(counts.sum(axis=1), axis=0)
        clusters_df = predictions.visit_pattern_clusters(spark, medium_tables)
        result_pdf = clusters_df.toPandas().set_index("business_id").sort_index()

        assert result_pdf.checkin_count.to_dict() == counts.sum(axis=1).to_dict()
        assert set(result_pdf.cluster) == {0, 1, 2, 3}
        centroids = profiles.groupby(result_pdf.cluster).mean()
        distances = np.linalg.norm(
            profiles.values[:, None] - centroids.values[None], axis=2
        )
        assert result_pdf.distance.values == pytest.approx(
            distances[np.arange(len(result_pdf)), result_pdf.cluster]
        )
        assert np.mean(distances.argmin(axis=1) == result_pdf.cluster) >= 0.98
        assert (
            np.square(result_pdf.distance).sum()
            < 0.5 * np.square(profiles - profiles.mean()).values.sum()
        )

    def test_handles_fewer_patterns_than_clusters(self, spark):
        one_valid_timestamp = "2021-01-04 09:00:00, 2021-01-04, junk,"
        rows = [
            ("a", one_valid_timestamp * 20),
            ("b", one_valid_timestamp * 30),
            ("c", one_valid_timestamp * 19),
        ]
        checkins_df = create_dataframe(spark, "business_id string, date string", rows)
        assert_rows(
            cluster_visit_patterns(checkins_df), [("a", 20, 0, 0.0), ("b", 30, 0, 0.0)]
        )


def test_topics_shift_when_business_changes_category(spark):
    rng = random.Random(6)
    vocabularies = {
        "cafe": "espresso latte pastry barista roast",
        "garage": "engine brakes tyres clutch mechanic",
    }

    def make_reviews(business, year, topic, stars):
        texts = (
            " ".join(rng.choices(vocabularies[topic].split(), k=12)) for _ in range(150)
        )
        return [(business, f"{year}-03-01", stars, f"The {text}!") for text in texts]

    rows = make_reviews("changed", 2019, "cafe", 5.0) + make_reviews(
        "changed", 2021, "garage", 2.0
    )
    edge_cases = [
        ("changed", "junk", 1.0, "latte"),
        (None, "2019-03-01", 1.0, "latte"),
        ("m", "2019-03-01", None, "?"),
    ]
    reviews_df = create_dataframe(
        spark,
        "business_id string, date string, stars double, text string",
        rows + edge_cases,
    )
    result_pdf = extract_review_topics(reviews_df, topics=2).toPandas()

    assert list(
        result_pdf.groupby(["business_id", "year"]).topic_share.sum()
    ) == pytest.approx([1.0, 1.0, 0.0])
    max_shift_row = result_pdf.loc[result_pdf.share_shift.idxmax()]
    assert (
        max_shift_row.year,
        max_shift_row.review_count,
        max_shift_row.stars_shift,
    ) == (2021, 150, -3.0)
    assert max_shift_row.share_shift > 0.8
    assert set(max_shift_row.topic_terms.split()[:5]) == set(
        vocabularies["garage"].split()
    )


def test_topics_handle_small_corpus_and_keep_years_without_text(spark):
    rows = [
        ("b", "2019-01-01", 5.0, "ok"),
        ("b", "2020-01-01", 1.0, None),
        ("b", "2021-01-01", 2.0, "ok"),
    ]
    result_df = extract_review_topics(
        create_dataframe(
            spark, "business_id string, date string, stars double, text string", rows
        ),
        topics=2,
    )
    actual_df = result_df.where("topic_terms = 'ok'").select(
        "year", "topic_share", "stars_shift"
    )
    assert_rows(actual_df, [(2019, 1.0, None), (2020, None, -4.0), (2021, 1.0, 1.0)])


def capture_input_dataframes(monkeypatch, target_class, method_name):
    captured_dfs = []
    original = getattr(target_class, method_name)

    def capture(self, df):
        captured_dfs.append(df)
        return original(self, df)

    monkeypatch.setattr(target_class, method_name, capture)
    return captured_dfs


def test_topics_are_fitted_on_all_reviews_in_bounded_partitions(spark, monkeypatch):
    texts = {
        "cafe": "espresso latte crème barista",
        "garage": "engine brakes tyres clutch",
    }
    rows = [
        (business, "2019-03-01", 4.0, texts[business])
        for business in ["cafe"] * 450 + ["garage"] * 150
    ]
    reviews_df = create_dataframe(
        spark, "business_id string, date string, stars double, text string", rows
    ).coalesce(1)
    fit_inputs = capture_input_dataframes(monkeypatch, KMeans, "fit")
    with default_conf(spark, {"spark.venuepulse.topics.wordsPerTask": "300"}):
        result_df = extract_review_topics(reviews_df, topics=2)

    partition_loads_df = (
        fit_inputs[0]
        .groupBy(spark_partition_id())
        .agg(F.sum(size("words")).alias("load"))
    )
    assert [row.load for row in partition_loads_df.collect()] == [300] * 8
    actual_df = result_df.where("topic_share = 1").select("business_id", "topic_terms")
    assert_rows(
        actual_df,
        [
            (business, " ".join(sorted(text.split())))
            for business, text in texts.items()
        ],
    )


@pytest.mark.parametrize(("min_hot_rows", "word_shuffles"), [(1_000, 0), (10, 1)])
def test_only_hot_business_keys_are_shuffled_by_word(
    spark, monkeypatch, min_hot_rows, word_shuffles
):
    review_texts = [("chain", "The latte")] * 50 + [
        ("cafe", "the latte"),
        ("cafe", "the crème"),
        ("garage", "the clutch"),
    ]
    rows = [(business, "2019-03-01", 4.0, text) for business, text in review_texts]
    reviews_df = create_dataframe(
        spark, "business_id string, date string, stars double, text string", rows
    ).repartition(3)
    hashing_inputs = capture_input_dataframes(monkeypatch, HashingTF, "transform")
    with default_conf(spark, {MIN_HOT_ROWS_SETTING: str(min_hot_rows)}):
        extract_review_topics(reviews_df, topics=2)

    word_counts_df = next(df for df in hashing_inputs if "count" in df.columns)
    plan = word_counts_df._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"Exchange hashpartitioning\(business_id#\d+, word#", plan))
        == word_shuffles
    )
    assert re.search(r"Exchange hashpartitioning\(business_id#\d+, \d+\)", plan)
    assert_rows(
        word_counts_df.select("word", "count"),
        [("the", 3), ("latte", 2), ("crème", 1), ("clutch", 1)],
    )


def test_topics_cover_every_business_year_with_reviews(spark, medium_tables):
    yearly_counts_sql = "SELECT business_id, year(day), count(*) FROM dated_events WHERE kind = 'review' GROUP BY ALL"
    result_df = predictions.review_topics(spark, medium_tables).select(
        "business_id", "year", "review_count"
    )
    assert_rows(
        result_df, fetch_with_shared_views(medium_tables, yearly_counts_sql) * 10
    )


def test_flags_review_ring_at_new_business_and_deduplicates_edits(spark):
    ring_users = [f"ring{i}" for i in range(50)]
    day = "2021-03-01"
    reviews = [
        {
            "review_id": user,
            "user_id": user,
            "business_id": "new",
            "stars": 5.0,
            "date": day,
        }
        for user in ring_users
    ]
    edited_review = reviews[0] | {"review_id": "r", "business_id": "edited"}
    reviews += [
        edited_review | {"stars": 6 - version, "landed_at": datetime(2021, 4, version)}
        for version in range(1, 6)
    ]
    profiles = [
        {"user_id": user, "member_since": day, "friends": ring_users[0]}
        for user in ring_users
    ]
    tables = {"reviews": reviews, "user_profiles": profiles, "checkins": []}
    result_df = score_review_bursts(
        *(
            create_dataframe(spark, TABLE_SCHEMAS[name], rows)
            for name, rows in tables.items()
        )
    )
    actual_df = result_df.select(
        "business_id", "review_count", "average_stars", "suspicious"
    )
    assert_rows(actual_df, [("new", 50, 5.0, True), ("edited", 1, 1.0, False)])


def test_flags_review_ring_but_not_organic_burst(spark):
    mondays = [date(2021, 1, 4) + timedelta(weeks=week) for week in range(60)]
    burst_week = mondays[40]
    ring_users = [f"ring{i}" for i in range(8)]
    baseline_rows = [
        (f"regular{week}", business, 2 + week % 2, day)
        for business in ("boosted", "festival")
        for week, day in enumerate(mondays)
    ]
    ring_rows = [(user, "boosted", 5, burst_week) for user in ring_users]
    organic_rows = [(f"regular{i}", "festival", 5, burst_week) for i in range(8)]
    edge_cases = [
        (None, "boosted", None, mondays[3]),
        ("regular1", None, 5, burst_week),
        ("regular1", "boosted", 10, "junk"),
    ]
    rows = baseline_rows + ring_rows + organic_rows + edge_cases
    reviews = [(f"review{i}", *row, str(day)) for i, (*row, day) in enumerate(rows)]
    schema = "review_id string, user_id string, business_id string, stars double, date string, landed_at timestamp_ntz"
    profiles = [
        {"user_id": f"regular{week}", "member_since": "2015-01-01"}
        for week in range(60)
    ]
    profiles += [
        {"user_id": user, "member_since": str(burst_week), "friends": ring_users[0]}
        for user in ring_users
    ]

    result_df = score_review_bursts(
        create_dataframe(spark, schema, reviews + reviews[:1] * 20),
        create_dataframe(spark, TABLE_SCHEMAS["user_profiles"], profiles),
        create_dataframe(
            spark,
            "business_id string, date string",
            [("festival", f"{burst_week}," * 80)],
        ),
    )
    assert result_df.count() == 2 * len(mondays)
    flagged_df = result_df.where("suspicious").select(
        "business_id", "week_start", "tied_share", "newcomer_share"
    )
    assert_rows(flagged_df, [("boosted", burst_week, 8 / 9, 8 / 9)])


@pytest.mark.parametrize(("labels", "chance"), [([], 0.5), ([0, 0], 0.0), ([1], 1.0)])
def test_scorer_handles_empty_or_single_class_training_data(spark, labels, chance):
    def make_examples(values):
        return create_dataframe(spark, "label int", zip(values)).withColumn(
            "features", array_to_vector(lit([1.0]))
        )

    scorer = fit_scorer(
        make_examples(labels), "chance", regularization=0.01, iterations=5
    )
    assert_rows(scorer(make_examples([None])).select("chance"), [(chance,)])
