"""Test settings and the command-line interface."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import array_join

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from tests.small_delivery import create_settings_with_source_data
from venuepulse import cli
from venuepulse.queries.catalog import QUERIES
from venuepulse.runtime.session import default_conf
from venuepulse.settings import Settings, SettingsError, read_config

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "example.toml"


@pytest.fixture
def closed_sessions(spark, monkeypatch) -> list[str]:
    """Patch the CLI to reuse the test SparkSession and record the app name each time it is released."""
    closed_app_names = []

    @contextmanager
    def fake_open_session(app_name, conf):
        try:
            with default_conf(spark, conf):
                yield spark
        finally:
            closed_app_names.append(app_name)

    monkeypatch.setattr(cli, "open_session", fake_open_session)
    return closed_app_names


@pytest.fixture
def config(tmp_path) -> str:
    settings = create_settings_with_source_data(tmp_path)
    path = tmp_path / "settings.toml"
    path.write_text(
        f"[spark.venuepulse.storage]\nroot = '{settings.root}'\ndelivery = '{settings.delivery}'"
    )
    return str(path)


def test_example_config_reads_secrets_from_environment(spark, monkeypatch):
    monkeypatch.delenv("DATABASE_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="DATABASE_PASSWORD"):
        read_config(EXAMPLE_CONFIG_PATH)
    # Dummy credentials for this test only.
    for env_var in ("DATABASE_PASSWORD", "STORAGE_ACCESS_KEY", "STORAGE_SECRET_KEY"):
        monkeypatch.setenv(env_var, "swordfish")
    conf = read_config(EXAMPLE_CONFIG_PATH)
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    with default_conf(spark, conf):
        settings = Settings.of(spark)
    assert (settings.root, settings.declared_schemas) == (
        "s3a://example-activity",
        False,
    )
    assert (settings.database.password, settings.database.connections) == (
        "swordfish",
        8,
    )
    assert "swordfish" not in repr(settings)


@pytest.mark.usefixtures("closed_sessions")
def test_browse_shows_pipeline_output(config, capsys):
    cli.main(["--config", config, "run", "land", "CLEAN", "Aggregate"])
    for browse_args, expected in [
        ([], "Bakeries"),
        (["Cafes"], "Blue Cafe"),
        (["Cafes", "Blue Cafe"], "2022-01-09"),
    ]:
        cli.main(["--config", config, "browse", *browse_args])
        assert expected in capsys.readouterr().out


def test_session_is_released_on_stage_failure(config, closed_sessions):
    with pytest.raises(FileNotFoundError):
        cli.main(["--config", config, "run", "clean"])
    assert closed_sessions == ["venuepulse run"]


@pytest.mark.usefixtures("closed_sessions")
@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run"], "required: stages"),
        (["run", "publish"], "invalid choice"),
        (["run", "clean"], "storage.root"),
    ],
)
def test_invalid_usage_exits_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and f"{name}: {query.__doc__}" in help_text
        for name, query in QUERIES.items()
    )


@pytest.mark.usefixtures("closed_sessions")
def test_listed_users_are_erased(spark, config, tmp_path):
    create_dataframe(spark, "user_id string", [("u2",)]).write.parquet(
        str(tmp_path / "leaving")
    )
    cli.main(["--config", config, "run", "land", "clean"])
    cli.main(["--config", config, "erase", str(tmp_path / "leaving")])
    users_df = spark.read.parquet(str(tmp_path / "new root" / "cleaned" / "user"))
    assert_rows(
        users_df.select("user_id", array_join("friends", "|")),
        [("u1", "u3"), ("u3", None)],
    )
