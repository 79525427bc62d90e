"""Test the command-line interface."""

from pathlib import Path

from gridlens import cli
from gridlens.storage.table import Table
from tests.support import values, write_tables


def test_keyword_arguments_become_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(["ingest_all", "data", "--no-half-hourly"]).half_hourly is False
    assert parse(["worst_access", "data", "--count", "5"]).count == 5
    assert parse(["scenario_scores", "data", "--names", "a", "b"]).names == ["a", "b"]


def test_result_is_printed_or_written_to_output_table(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    data_dir = write_tables(
        tmp_path, observations=[{"value": 20.0}, {"country_code": "NGA"}]
    )
    cli.main(["access_gap", data_dir])
    assert "Critique (<30%)" in capsys.readouterr().out
    options = ["--country-codes", "NGA", "--output", f"{tmp_path}/out"]
    cli.main(["observation_query", data_dir, *options])
    assert values(Table(spark, f"{tmp_path}/out").read(), "request", "id") == [
        ("custom", 2)
    ]


def test_every_job_is_listed_in_help_and_readme():
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text()
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in cli.discover_jobs()
        if f"`{name}`" not in readme or name not in help_text
    ] == []
