"""Tests for the CLI and its configuration file."""

import re
from pathlib import Path

import pytest

from chargelake import cli

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "lake.example.toml"
QUERY_CATALOGUE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a helper that runs a CLI command in the test SparkSession and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.delenv("CHARGELAKE_DB_URL", raising=False)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_lists_shows_and_saves_queries(run, spark, small_data, tmp_path, capsys):
    assert run("list") == run("query", "top_ten_cities", "--data", small_data) == 0
    stdout = capsys.readouterr().out
    assert "density_grid: " in stdout and "Paris" in stdout
    assert (
        run(
            "query",
            "top_ten_cities",
            "--data",
            small_data,
            "--output",
            tmp_path / "top",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_missing_table_prints_error_and_exits_nonzero(run, tmp_path, capsys):
    assert run("query", "top_ten_cities", "--data", tmp_path) == 1
    assert "table stations not found" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", ["load-files", "upsert", "stream files", "stream ranking"]
)
def test_incremental_jobs_write_output(run, awkward_data, tmp_path, command):
    checkpoint_args = (
        ["--checkpoint", tmp_path / "checkpoint"] if "stream" in command else []
    )
    path_args = ["--data", awkward_data, "--output", tmp_path / "out", *checkpoint_args]
    assert run(*command.split(), *path_args) == 0
    assert list(tmp_path.glob("out/**/*.parquet"))


def test_exports_star_schema_and_map(run, spark, awkward_data, tmp_path):
    for command in ("star", "map"):
        assert run(command, "--data", awkward_data, "--output", tmp_path / command) == 0
    assert spark.table("fact_listing").count() and list(tmp_path.glob("map/part-*"))
