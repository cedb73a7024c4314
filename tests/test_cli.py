"""End-to-end CLI tests, from ingesting exports to running queries."""

import json

import pytest

from grantlake import cli
from tests.exports import write_exports


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    write_exports(tmp_path)

    def run_cli(*args):
        cli.main(["--lake", str(tmp_path), *args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_catalog_search_and_sql_return_results_after_poll(run):
    assert {"layer": "search", "table_name": "project_search", "rows": 4} in run("poll")
    assert run("poll") == []
    assert [entry["project_id"] for entry in run("catalog", "--country", "fr")] == [
        "5",
        "1",
    ]
    (hit,) = run("search", "WIND", "-k", "1", "--year-min", "2021")
    assert hit["highlights"] == {"title": "Solar; <mark>wind</mark>"}
    assert run("sql", "SELECT count(*) AS facts FROM fact_funding") == [{"facts": 7}]


def test_switching_to_saved_model_requires_switch_encoder_flag(run, tmp_path):
    model_args = ("--model", str(tmp_path / "model"))
    run("refresh", "project.csv")
    assert run(*model_args, "--dims", "8", "fit")[0]["dims"] == 8
    with pytest.raises(ValueError, match="encoder word-hash-sums, not semantic"):
        run(*model_args, "index")
    assert run(*model_args, "index", "--switch-encoder")[0]["rows"] == 4
    assert (
        run(*model_args, "search", "ocean", "-k", "1", "--vector-only")[0]["id"] == "1"
    )
    with pytest.raises(ValueError, match="not word-hash-sums"):
        run("search", "ocean")


@pytest.mark.parametrize(
    "arguments", [["sync"], ["search", "a", "-k", "51"], ["gold", "unknown"]]
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit):
        run(*arguments)
