"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

from datetime import datetime
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from grantlake.operators.csv_files import describe_files
from grantlake.operators.ranking import keep_first
from grantlake.plans.conform import conform_project_files
from grantlake.plans.funding import fact_funding_once
from grantlake.plans.providers import ProviderStars
from grantlake.plans.uploads import accepted_uploads, watched_uploads
from grantlake.queries.extracts import Extracts
from grantlake.sources.tables import Table
from grantlake.streaming import inputs
from grantlake.streaming.participations import (
    upsert_dim_organization,
    track_funding_totals,
)
from grantlake.streaming.uploads import (
    track_file_times,
    track_project_files,
    uploads_to_gold,
)
from tests.support import rows


@pytest.fixture
def extracts(spark, odd_dir):
    return Extracts(spark, odd_dir)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def feed(spark, tmp_path):
    """Feed rows in three micro-batches, restarting the job for each and replaying one batch."""

    def run(start_query, source_df, schema, order_by=None):
        input_dir = tmp_path / "inbox"
        checkpoint = tmp_path / "checkpoint"
        input_dir.mkdir()
        data = source_df.toArrow()
        if order_by:
            data = data.sort_by([(name, "ascending") for name in order_by])
        else:
            data = data.take(np.random.default_rng(0).permutation(len(data)))
        for batch_id, (start, end) in enumerate(
            pairwise([0, len(data) // 2, len(data) - 9, len(data)])
        ):
            pq.write_table(data[start:end], input_dir / f"{batch_id}.parquet")
            if batch_id == 2:
                # Simulate a crash after a batch is written but before Spark logs its commit.
                for commit_file in (checkpoint / "commits").glob("*1*"):
                    commit_file.unlink()
            stream_df = inputs.read_stream(spark, str(input_dir), schema)
            for _ in range(1 + (batch_id == 2)):
                start_query(stream_df, str(checkpoint)).awaitTermination()

    return run


def test_organisation_keys_match_full_build(extracts, table, feed):
    def start_query(stream_df, checkpoint):
        return upsert_dim_organization(stream_df, table.path, checkpoint)

    feed(
        start_query,
        extracts.read("raw_organization"),
        inputs.PARTICIPATION_SCHEMA,
        ["line_no"],
    )
    expected_df = extracts["dim_organization"]
    assert rows(table.read(), *expected_df.columns) == rows(expected_df)
    record_count = table.read().agg(F.sum("records")).first()[0]
    assert record_count == extracts.read("raw_organization").count()


def test_funding_totals_ignore_late_arriving_duplicates(extracts, table, feed):
    def start_query(stream_df, checkpoint):
        return track_funding_totals(
            stream_df, extracts["dim_project"], table.path, checkpoint
        )

    records_df = extracts.read("raw_organization")
    feed(start_query, records_df.union(records_df), inputs.PARTICIPATION_SCHEMA)
    grouped = fact_funding_once(extracts).groupBy("organisation_id", "year")
    assert rows(table.read()) == rows(grouped.agg(count("*"), F.sum("ec_contribution")))


def test_file_mtime_changes_are_counted_in_arrival_order(extracts, table, feed):
    def start_query(stream_df, checkpoint):
        return track_file_times(stream_df, table.path, checkpoint)

    uploads_df = extracts.read("bronze_uploads")
    arrival_order = ["received_at", "upload_id"]
    feed(start_query, uploads_df, inputs.UPLOAD_SCHEMA, arrival_order)
    history = rows(
        watched_uploads(uploads_df), "folder_id", "name", *arrival_order, "modified_at"
    )
    expected = []
    for file_key, versions in groupby(history, key=lambda row: row[:2]):
        changes, ignored_count = [], 0
        for *_, upload_id, modified_at in versions:
            if changes and modified_at <= changes[-1][0]:
                ignored_count += 1
            else:
                changes.append((modified_at, upload_id))
        expected.append((*file_key, *changes[-1], len(changes), ignored_count))
    assert rows(table.read()) == expected


def test_keeps_latest_project_file_per_folder(extracts, table, feed):
    def start_query(stream_df, checkpoint):
        return track_project_files(stream_df, table.path, checkpoint)

    uploads_df = extracts.read("bronze_uploads")
    feed(start_query, uploads_df, inputs.UPLOAD_SCHEMA)
    files_df = accepted_uploads(uploads_df).filter("name = 'project.csv'")
    latest_first = [desc("modified_at"), "received_at", "upload_id"]
    latest_df = keep_first(
        describe_files(files_df).filter("kept > 0"), ["folder_id"], latest_first
    )
    expected_df = conform_project_files(files_df).join(
        latest_df, "upload_id", "left_semi"
    )
    assert rows(table.read(), *expected_df.columns) == rows(expected_df) != []


def test_uploads_are_written_to_landing_and_provider_gold_tables(
    spark, frame, tmp_path, feed
):
    # These uploads are synthetic test data.
    org_header = "projectID;organisationID;country;ecContribution\n"
    files = [
        (1, "project.csv", "id;startDate\n1;2020-01-01\n2;\n"),
        (1, "organization.csv", f"{org_header}1;7;DE;5\n2;8;FR;6\n"),
        (2, "organization.csv", f"{org_header}1;7;DE;1\n"),
        *[(3, "refused.txt", "")] * 14,
        (1, "in/project.csv", "id;startDate\n1;2024-01-01\n"),
        (1, "project.csv", "id\n"),
        (2, "organization.csv", "name\nno ids\n"),
    ]
    ts = datetime(2025, 1, 1)
    uploads = (
        (i, 0, *file_key, 1, ts, ts, text) for i, (*file_key, text) in enumerate(files)
    )
    stars = ProviderStars(spark, str(tmp_path / "lake"))
    landing = tmp_path / "landing"

    def start_query(stream_df, checkpoint):
        return uploads_to_gold(stream_df, str(landing), stars, checkpoint)

    feed(
        start_query,
        frame(inputs.UPLOAD_SCHEMA, *uploads),
        inputs.UPLOAD_SCHEMA,
        ["upload_id"],
    )
    assert (landing / "1/project.csv").read_text() == "id\n" and not (
        landing / "3"
    ).exists()
    fact_df = spark.read.parquet(str(tmp_path / "lake/gold/fact_funding"))
    assert rows(fact_df, "folder_id", "org_sk", "year") == [(1, 1, 2024), (1, 2, None)]
    assert rows(stars.summary(frame("folder_id bigint", [1], [2]))) == [
        (1, 1, 2, 2, 2, 11, 0, 0),
        (2, 0, 1, 0, 0, 0, 0, 0),
    ]
