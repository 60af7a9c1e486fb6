from datetime import date
from pathlib import Path

import pytest

from kinlake import cli
from kinlake.config import ENV_VAR_PATTERN, ConfigError, Deployment
from kinlake.runtime import unique_name
from kinlake.sources.stores import Store
from tests.support import assert_matches_definition, rows_of


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_daily_run_and_reports_end_to_end(
    spark, run, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv("EXPORT_FOLDER", awkward_dir)
    source_config = 'kind = "parquet"\nfolder = "${EXPORT_FOLDER}"'
    sections = [
        f"[{name}]\n{source_config}" for name in ("relational", "events", "graph")
    ]
    sections.append(f'[lake]\nroot = "{tmp_path}/lake"')
    sections.append(
        f'[warehouse]\nroot = "{tmp_path}/warehouse"\ndatabase = "{unique_name("test")}"'
    )
    config_path = tmp_path / "site.toml"
    config_path.write_text("\n".join(sections))

    assert "backup" in run("daily-run", "--config", config_path, "--day", "2024-01-30")
    assert "gold_notif_impact_per_day" in run(
        "sql", "SHOW TABLES", "--config", config_path
    )
    for name in cli.REPORTS:
        run("report", name, "--config", config_path, "--output", tmp_path / name)
        assert_matches_definition(
            spark.read.parquet(str(tmp_path / name)), awkward_dir, name
        )


def test_ingest_folder_processes_uploads(run, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / ".hidden").touch()
    assert ".hidden" in run(
        "ingest-folder", "--data", tmp_path / "uploads", "--store", tmp_path / "store"
    )


def test_query_accepts_date_parameters_from_command_line(
    spark, run, awkward_dir, tmp_path
):
    run(
        "query",
        "activity_since",
        "--data",
        awkward_dir,
        "--set",
        "first=2024-01-31",
        "--output",
        tmp_path / "out",
    )
    assert set(rows_of(spark.read.parquet(f"{tmp_path}/out").select("date"))) == {
        (date(2024, 1, 31),)
    }
    with pytest.raises(SystemExit, match="it takes: first"):
        run("query", "activity_since", "--data", awkward_dir, "--set", "day=2024-01-31")


def test_query_writes_tables_to_given_folder(run, awkward_dir, tmp_path):
    run(
        "query",
        "validate_user_records",
        "--data",
        awkward_dir,
        "--set",
        f"folder={tmp_path}/sign_ups",
    )
    assert (tmp_path / "sign_ups" / "screening=quarantined").is_dir()


def test_stream_processes_available_data_and_prints_table(run, awkward_dir, tmp_path):
    assert "complete" in run(
        "stream", "stream_sessions", "--data", awkward_dir, "--target", tmp_path
    )


def test_list_shows_queries_with_date_parameters(run):
    assert "backfill_days(first, last)" in run("list")


def test_credentials_are_read_from_env_and_hidden_from_repr(spark, monkeypatch):
    jdbc_config = {
        "kind": "jdbc",
        "url": "jdbc:none",
        "options": {"password": "${APP_PASSWORD}"},
    }
    parquet_config = {"kind": "parquet", "folder": "export"}
    deployment = Deployment(
        spark,
        {"relational": jdbc_config, "events": parquet_config, "graph": parquet_config},
    )
    with pytest.raises(ConfigError, match="APP_PASSWORD is not set"):
        deployment.sources()

    # Dummy password used only in this test.
    monkeypatch.setenv("APP_PASSWORD", "made-up")
    assert deployment.sources().relational.options == {"password": "made-up"}
    assert "made-up" not in repr(deployment.sources())


@pytest.mark.parametrize("example", ["export.toml", "live.toml"])
def test_example_configs_are_complete(spark, tmp_path, monkeypatch, example):
    config_path = Path(__file__).parent.parent / "examples" / example
    for name in ENV_VAR_PATTERN.findall(config_path.read_text()):
        monkeypatch.setenv(name, str(tmp_path))
    deployment = Deployment.load(spark, config_path)
    assert isinstance(deployment.sources().graph, Store)
    assert deployment.lake().root.endswith(f"{tmp_path}/lake")


@pytest.mark.parametrize(
    ("settings", "message"),
    [({}, "no section"), ({"relational": {"kind": "x"}}, "one of")],
)
def test_invalid_config_raises_descriptive_error(spark, settings, message):
    with pytest.raises(ConfigError, match=message):
        Deployment(spark, settings).sources()
