"""Job settings. They are ordinary Spark settings under ``spark.venuepulse``, see ``conf/example.toml``."""

import os
import tomllib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any, Self

from pyspark.sql import SparkSession

from venuepulse.sources.database import Database
from venuepulse.sources.schemas import WEEKLY_FACTS

PREFIX = "spark.venuepulse."


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Input and output settings for the pipeline stages."""

    root: str
    delivery: str | None = None
    declared_schemas: bool = False
    database: Database | None = None
    facts_table: str = WEEKLY_FACTS

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Load the settings from a session's config."""
        root = _get_setting(spark, "storage.root")
        if not root:
            raise SettingsError(
                f"Set {PREFIX}storage.root to the folder or bucket that holds the zones"
            )
        return cls(
            root=root,
            delivery=_get_setting(spark, "storage.delivery"),
            declared_schemas=(
                _get_setting(spark, "clean.declaredSchemas") or ""
            ).lower()
            == "true",
            database=get_configured_database(spark),
            facts_table=_get_setting(spark, "database.factsTable") or cls.facts_table,
        )

    def required_delivery(self) -> str:
        """Return the delivery folder, or raise ``SettingsError`` if it is not configured."""
        if self.delivery is None:
            raise SettingsError(
                f"Set {PREFIX}storage.delivery to the folder of delivered files"
            )
        return self.delivery

    def required_database(self) -> Database:
        """Return the database, or raise ``SettingsError`` if it is not configured."""
        if self.database is None:
            raise SettingsError(
                f"Set {PREFIX}database.url to the database's JDBC address"
            )
        return self.database


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured on the session, if any."""
    url = _get_setting(spark, "database.url")
    if not url:
        return None
    return Database(
        url=url,
        user=_get_setting(spark, "database.user"),
        password=_get_setting(spark, "database.password"),
        jdbc_class=_get_setting(spark, "database.jdbcClass"),
        table_prefix=_get_setting(spark, "database.tablePrefix")
        or Database.table_prefix,
        connections=int(
            _get_setting(spark, "database.connections") or Database.connections
        ),
        batch_size=int(
            _get_setting(spark, "database.batchSize") or Database.batch_size
        ),
    )


def read_config(path: str | Path) -> dict[str, str]:
    """Read Spark settings from a TOML file, expanding ``${NAME}`` from the environment (e.g. for secrets)."""
    conf = {}
    for key, value in _flatten(tomllib.loads(Path(path).read_text(encoding="utf-8"))):
        text = str(value).lower() if isinstance(value, bool) else str(value)
        try:
            conf[key] = Template(text).substitute(os.environ)
        except KeyError as missing_variable:
            raise SettingsError(
                f"{key} needs the environment variable {missing_variable}"
            ) from None
    return conf


def _flatten(mapping: Mapping[str, Any], prefix: str = "") -> Iterator[tuple[str, Any]]:
    for key, value in mapping.items():
        if isinstance(value, Mapping):
            yield from _flatten(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def _get_setting(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(PREFIX + name, None)
