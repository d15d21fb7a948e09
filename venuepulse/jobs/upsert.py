"""Upsert one current row per business, handling late, duplicate and out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession

from venuepulse.operators.ordered import get_max_row_per_key
from venuepulse.plans.versions import LISTING_VALUE_COLUMNS, get_rows_to_upsert
from venuepulse.sources.keyed_table import KeyedTable
from venuepulse.sources.schemas import conform_to_schema

_KEYS = ["business_id"]
# These columns are null in the initial load. Nulls sort lowest, so any update takes precedence.
_RECENCY = ["changed_at", "update_id"]
_SCHEMA = """
    business_id string, name string, state string, categories string, is_open bigint,
    update_id bigint, changed_at timestamp_ntz
"""


class CurrentListings:
    """A persistent table with the latest known values for each business. Rows are never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS)

    def start(self, businesses: DataFrame) -> None:
        """Run the initial load, deduplicating by id and keeping the listing whose values sort highest."""
        listings = businesses.select(*_KEYS, *LISTING_VALUE_COLUMNS)
        self._merge(
            conform_to_schema(
                get_max_row_per_key(listings, _KEYS, LISTING_VALUE_COLUMNS), _SCHEMA
            ),
            "start",
        )

    def add_delivery(self, updates: DataFrame, label: str) -> None:
        """Upsert a delivery: apply updates that are newer than the stored rows, and insert new ids."""
        self._merge(
            get_max_row_per_key(conform_to_schema(updates, _SCHEMA), _KEYS, _RECENCY),
            label,
        )

    def read(self) -> DataFrame:
        """Return one row per business with the ``update_id`` that produced it (null if never updated)."""
        return self._table.read().drop("changed_at")

    def _merge(self, candidates: DataFrame, label: str) -> None:
        self._table.merge(
            candidates,
            label,
            lambda stored, arrived: get_rows_to_upsert(
                arrived, stored, _KEYS, _RECENCY
            ),
        )
