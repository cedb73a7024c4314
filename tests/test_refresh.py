"""Tests for full, selective and watcher-driven refreshes from CSV, including missing inputs."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grantlake.plans.audits import audit_unique_keys
from grantlake.plans.catalog import build_project_catalog, star_join
from grantlake.plans.funding import fact_funding_once, top_organizations
from grantlake.plans.lake import Lake
from grantlake.plans.lineage import TABLE_DEPENDENCIES
from grantlake.plans.refresh import (
    refresh,
    refresh_gold,
    refresh_silver,
    refresh_tables,
    refresh_wide_star,
)
from grantlake.plans.silver import SILVER_TABLES, ExportFormat
from grantlake.plans.wide import WIDE_TABLES
from grantlake.queries.extracts import Extracts
from grantlake.queries.statements import statement
from grantlake.streaming.watcher import BronzeWatcher
from tests.exports import write_exports
from tests.support import assert_same_result, rows

FUTURE_MTIME = 1_800_000_000


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    write_exports(root)
    lake = Lake.at(spark, str(root), gold=str(tmp_path_factory.mktemp("elsewhere")))
    refresh_tables(lake)
    return lake


@pytest.fixture(scope="module")
def odd_lake(spark, odd_dir):
    lake = Extracts(spark, odd_dir).store_silver(SILVER_TABLES)
    refresh_gold(lake)
    return lake


def written_tables(results):
    return {result.table_name for result in results if result.rows is not None}


def list_table_files(lake):
    return {
        name: set(Path(lake.table(name).path).rglob("*")) for name in TABLE_DEPENDENCIES
    }


def test_organisation_keys_follow_file_order_and_duplicates_fan_out_facts(built):
    assert rows(built["dim_organization"]) == [
        (1, "20", "Beta", "DE"),
        (2, "10", "Alpha", "NA"),
        (3, "30", "Gamma", "FR"),
        (4, "30", "Gamma SA", "FR"),
        (5, "40", "Delta", None),
    ]
    assert rows(built["fact_funding"]) == [
        *[("1", 3, 7, 2020), ("1", 4, 7, 2020), ("2", 1, 10, 2021), ("2", 2, 5, 2021)],
        *[("5", 3, 8, 2021), ("5", 4, 8, 2021), ("9", 5, None, None)],
    ]


def test_codes_and_statuses_are_numbered_by_first_appearance(built):
    expected_codes = [
        (0, None, "No code"),
        (1, "P-B", "Second"),
        (1, "P-B", "Second renamed"),
        (2, "P-A", "First"),
    ]
    assert rows(built["dim_program"]) == rows(built["dim_topic"]) == expected_codes
    expected_bridge = [("1", 1), ("2", 1), ("2", 2)]
    assert (
        rows(built["bridge_project_program"])
        == rows(built["bridge_project_topic"])
        == expected_bridge
    )
    assert rows(built["dim_status"]) == [("CLOSED", 2), ("SIGNED", 1)]
    assert rows(built["bridge_project_status"]) == [
        ("1", 2),
        ("2", 1),
        ("3", None),
        ("5", 1),
    ]
    assert rows(audit_unique_keys(built), "column_name", "key_value") == [
        ("organisation_id", "30"),
        ("program_id", "1"),
        ("topic_id", "1"),
    ]


def test_time_dimension_is_stored_in_date_order(built):
    stored = [
        tuple(row)
        for row in built["dim_time"].select("date_key", "week", "dow").collect()
    ]
    assert stored == [
        (20200228, 9, 5),
        (20200301, 9, 7),
        (20210103, 53, 7),
        (20210113, 2, 3),
    ]


def test_catalog_is_sorted_filtered_and_limited(built):
    def get_page(**kwargs):
        return [
            tuple(row)
            for row in build_project_catalog(built, **kwargs).drop("title").collect()
        ]

    assert get_page() == [
        ("2", "P-A", 2021, ["DE", "NA"]),
        ("2", "P-B", 2021, ["DE", "NA"]),
        ("5", None, 2021, ["FR"]),
        ("1", "P-B", 2020, ["FR"]),
        ("3", None, None, []),
    ]
    assert get_page(country=" de ", limit=1) == [("2", "P-A", 2021, ["DE"])]
    assert get_page(country="fr", year=2020, limit=1) == [("1", "P-B", 2020, ["FR"])]
    assert get_page(year=0) == []


def test_catalog_page_pushes_year_filter_down_to_fact_scan(built, capsys):
    build_project_catalog(built, limit=2).explain("formatted")
    (scan,) = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "/fact_funding" in node
    ]
    assert "EqualTo(year,2021)" in scan and "ec_contribution" not in scan


def test_empty_selection_is_noop(lake, tmp_path):
    write_exports(tmp_path)
    assert refresh(lake, []) == refresh_gold(lake, []) == []
    with pytest.raises(ValueError, match="dim_unknown"):
        refresh_gold(lake, ["dim_unknown"])


@pytest.mark.parametrize(
    "content", ["", "projectID;topic\n", "projectID;topic\n1;too;long\n"]
)
def test_export_without_valid_records_preserves_existing_tables(
    lake, tmp_path, content
):
    write_exports(tmp_path)
    refresh_tables(lake, ["topics.csv"])
    write_exports(tmp_path, {"topics.csv": content})
    assert "topics" not in written_tables(refresh_tables(lake, ["topics.csv"]))
    assert lake["topics"].count() == 5


def test_refresh_builds_only_tables_with_required_source_columns(lake, tmp_path):
    partial_exports = {
        "project.csv": "title,year,endDate\nSame,1999,2020-01-01\nSame,1999,2020-01-01\n",
        "organization.csv": "role\nlead\n",
        "topics.csv": "projectID;code\n1;A\n",
        "legalBasis.csv": "projectID;remark\n1;no code\n",
    }
    write_exports(tmp_path, partial_exports)
    assert written_tables(refresh(lake)) == {
        *("project", "organizations_project", "topics", "legalBasis"),
        *("dim_project", "dim_time", "dim_topic", "bridge_project_topic"),
    }
    assert rows(lake["dim_project"], "title", "year") == [("Same", 1999)]
    assert rows(lake["dim_topic"]) == [(1, "A")]
    assert rows(build_project_catalog(lake)) == [(None, "Same", None, 1999, [])]


def test_locale_specific_formats_are_parsed_when_configured(spark, tmp_path):
    content = "id;status;startDate;endDate;totalCost\n1;n/a;31/01/2020;2020-02-02;1,5\n"
    write_exports(tmp_path, {"project.csv": content})
    locale_format = ExportFormat(
        null_tokens=["n/a"], date_formats=["dd/MM/yyyy"], decimal_mark=","
    )
    for fmt, expected in (
        (ExportFormat(), ("n/a", None, None)),
        (locale_format, (None, 2, 1.5)),
    ):
        lake = Lake.at(spark, str(tmp_path), exports=fmt)
        refresh_silver(lake, ["project.csv"])
        assert rows(lake["project"], "status", "duration_days", "total_cost") == [
            expected
        ]


@pytest.mark.parametrize("report", [star_join, fact_funding_once, top_organizations])
def test_reports_on_stored_lake_match_reference_sql(odd_lake, odd_dir, report):
    assert_same_result(report(odd_lake), odd_dir, statement(report.__name__))


def test_wide_star_joins_preserve_row_counts_and_funding_total(odd_lake):
    lake = odd_lake
    assert written_tables(refresh_wide_star(lake)) == set(WIDE_TABLES)
    fact_df = lake["wide_funding_fact"]
    for dim_df in (lake[name] for name in WIDE_TABLES if name.startswith("dim")):
        join_key = dim_df.columns[0]
        assert (
            fact_df.join(dim_df, join_key).count()
            == fact_df.dropna(subset=join_key).count()
            > 0
        )
    matched_df = fact_funding_once(lake).join(
        lake["dim_project"], "project_id", "left_semi"
    )
    total = matched_df.agg(F.sum("ec_contribution")).first()[0]
    assert fact_df.agg(F.sum("funding_amount")).first()[0] == pytest.approx(total)


@pytest.mark.parametrize("folder", ["project", "project.parquet"])
def test_gold_refresh_accepts_externally_written_silver(frame, lake, folder):
    schema = "id bigint, title string, startDate string, status string"
    data = [(1, "a", "2020-01-01", "OPEN"), *[(2, "b", "never", None)] * 2]
    frame(schema, *data).write.parquet(f"{lake.silver}/{folder}")
    expected = {"dim_project", "dim_time", "dim_status", "bridge_project_status"}
    assert written_tables(refresh_gold(lake)) == expected
    assert rows(lake["dim_project"], "project_id", "title", "year") == [
        ("1", "a", 2020),
        ("2", "b", None),
    ]


def test_watcher_refreshes_only_files_with_newer_mtime(lake, tmp_path):
    write_exports(tmp_path, {"webLink.csv": "url\na\n", "webItem.csv": "uri\na\n"})
    assert written_tables(BronzeWatcher(lake).poll()) == {"webLink", "webItem"}
    assert BronzeWatcher(lake).poll() == []
    write_exports(tmp_path, {"webItem.csv": "uri\nolder\n"}, mtime=1)
    write_exports(tmp_path, {"webLink.csv": "url\nnewer\n"}, mtime=FUTURE_MTIME)
    assert written_tables(BronzeWatcher(lake).poll()) == {"webLink"}
    assert written_tables(BronzeWatcher(lake).poll(force=True)) == {
        "webLink",
        "webItem",
    }


@pytest.mark.parametrize("files", ["_versions/*.json", "*/*.parquet"])
def test_corrupt_watcher_state_is_treated_as_empty(lake, tmp_path, files):
    write_exports(tmp_path, {"webLink.csv": "url\na\n"})
    BronzeWatcher(lake).poll()
    for state_file in (tmp_path / "state" / "file_times").glob(files):
        state_file.write_text("damage made up for the test")
    assert written_tables(BronzeWatcher(lake).poll()) == {"webLink"}
    assert BronzeWatcher(lake).poll() == []


def test_running_watcher_detects_overwritten_file(lake, tmp_path):
    watcher = BronzeWatcher(lake)
    query = watcher.start("200 milliseconds")
    try:
        for version, url in enumerate(["first", "second"], 1):
            write_exports(
                tmp_path / "upload",
                {"webLink.csv": f"url\n{url}\n"},
                FUTURE_MTIME + version,
            )
            (tmp_path / "bronze").mkdir(exist_ok=True)
            (tmp_path / "upload/bronze/webLink.csv").replace(
                tmp_path / "bronze/webLink.csv"
            )
            deadline = time.monotonic() + 60
            while (
                watcher.manifest.table.version().number < version
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            assert rows(lake["webLink"], "url") == [(url,)]
    finally:
        query.stop()
