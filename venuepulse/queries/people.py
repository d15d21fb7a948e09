"""Queries on user activity and the friendship graph."""

from pyspark.sql import DataFrame, SparkSession

from venuepulse.graph import (
    communities,
    components,
    hops,
    influence,
    pagerank,
    triangles,
)
from venuepulse.plans import users
from venuepulse.sources.tables import Tables


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per user."""
    tables = Tables(spark, data_dir)
    return users.build_user_summary(tables.user_profiles, tables.reviews, tables.tips)


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new contributors."""
    tables = Tables(spark, data_dir)
    return users.compute_contributor_retention(tables.reviews, tables.tips)


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reviewed each business after a friend did."""
    tables = Tables(spark, data_dir)
    return influence.friend_influence(tables.user_profiles, tables.reviews)


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's local clustering by counting triangles in the friendship graph."""
    return triangles.friend_triangles(Tables(spark, data_dir).user_profiles)


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.friend_components(Tables(spark, data_dir).user_profiles)


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed friendship graph."""
    return pagerank.friend_pagerank(Tables(spark, data_dir).user_profiles)


def friend_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each user to the nearest elite user."""
    return hops.friend_hops(Tables(spark, data_dir).user_profiles)


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friendship graph."""
    return communities.friend_communities(Tables(spark, data_dir).user_profiles)
