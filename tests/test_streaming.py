"""Tests that streaming results are unaffected by micro-batch boundaries or crash recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staymart.jobs import sql, streams
from staymart.session import settings
from staymart.sources import filesystem
from staymart.sources.snapshots import SnapshotStore
from staymart.streaming import orphans, replay
from tests.helpers import assert_same_rows, rows, run_sql, stored_rows, write_tables

ROW_STREAM_JOBS = [name for name in sql.list_job_names() if name.startswith("stream_")]


@pytest.fixture
def crash_after_every_batch(monkeypatch):
    """Delete each batch's commit file after its output is written, so the restart reprocesses it."""
    run_available = replay.run_available

    def run_with_restart(writer, checkpoint: str) -> None:
        run_available(writer, checkpoint)
        commit_file = max(Path(checkpoint, "commits").glob("[0-9]*"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        run_available(writer, checkpoint)
        assert commit_file.exists()

    monkeypatch.setattr(replay, "run_available", run_with_restart)


@pytest.mark.parametrize("name", ROW_STREAM_JOBS)
def test_single_batch_matches_sql_reference(spark, awkward_dir, name):
    _, expected = run_sql(awkward_dir, sql.load_statement(name))
    assert_same_rows(
        getattr(streams, name)(spark, awkward_dir, batches=1).collect(), expected
    )


@pytest.mark.usefixtures("crash_after_every_batch")
@pytest.mark.parametrize("name", ROW_STREAM_JOBS)
def test_batch_reprocessing_is_idempotent(spark, awkward_dir, name):
    _, expected = run_sql(awkward_dir, sql.load_statement(name))
    assert_same_rows(
        getattr(streams, name)(spark, awkward_dir, batches=2).collect(), expected
    )


@pytest.mark.parametrize("batches", [2, 4])
def test_pending_orphan_rows_are_not_rewritten_every_batch(spark, tmp_path, batches):
    monthly = [
        {"listing_id": n % 2, "delivered_at": datetime(2023, 1, 1)} for n in range(10)
    ]
    listings = [{"listing_id": 1, "delivered_at": datetime(2024, 1, 1)}]
    data_dir = write_tables(
        tmp_path / "in", monthly_data=monthly, listings_data=listings
    )
    status = streams.stream_orphan_release(spark, data_dir, str(tmp_path), batches)
    assert_same_rows(
        status.collect(), [(0, 0, 5, 0, None), (1, 5, 0, 5, datetime(2024, 1, 1))]
    )
    assert stored_rows(tmp_path / "rows") == 10 + 5


def test_large_batch_join_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(orphans, "TASK_ROWS", 100)
    day = datetime(2023, 1, 1)
    monthly = [{"listing_id": n, "delivered_at": day} for n in range(1000)]
    data_dir = write_tables(
        tmp_path / "in", monthly_data=monthly, listings_data=monthly[:900]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        status = streams.stream_orphan_release(
            spark, data_dir, str(tmp_path), batches=1
        )
    expected = [
        (n, 1, 0, 0, day) if n < 900 else (n, 0, 1, 0, None) for n in range(1000)
    ]
    assert_same_rows(status.collect(), expected)
    files = (tmp_path / "rows").rglob("part-*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in files) <= 100


def test_snapshot_write_after_known_version_skips_directory_listing(
    spark, tmp_path, monkeypatch
):
    store = SnapshotStore(spark, str(tmp_path))
    published = store.begin().commit()
    uncommitted = store.begin()
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "list_names")
        latest = store.begin(after=published.version).commit()
    assert (
        published.version
        < uncommitted.version
        < latest.version
        == store.current().version
    )


def test_replay_rejects_output_dir_of_previous_run(spark, awkward_dir, tmp_path):
    streams.stream_delivery_lateness(spark, awkward_dir, str(tmp_path), batches=1)
    with pytest.raises(FileExistsError):
        streams.stream_delivery_lateness(spark, awkward_dir, str(tmp_path), batches=1)


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    def write_and_ingest(city: str) -> list[tuple]:
        path = tmp_path / "monthly" / f"velmora_{city}_monthly.csv"
        path.write_text(
            "date,listing_id,reserved_days\n2023-01-05,1,4\n2023-01,2.0,5.9\n"
        )
        summary = streams.ingest_new_files(spark, str(tmp_path), str(tmp_path / "out"))
        return sorted(
            rows(summary.select("city", "date", "row_count", "reserved_days"))
        )

    (tmp_path / "monthly").mkdir()
    assert write_and_ingest("a+b 100%") == [("a+b 100%", "2023-01", 2, 9)]
    assert write_and_ingest("ostrel") == [
        ("a+b 100%", "2023-01", 2, 9),
        ("ostrel", "2023-01", 2, 9),
    ]
