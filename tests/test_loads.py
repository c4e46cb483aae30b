"""Check that loads fail cleanly, are idempotent, and rewrite only the affected data."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staymart.cli import find_jobs
from staymart.jobs import cleaning, loading, quality, sql
from staymart.plans import incremental
from staymart.plans.staging import Staging
from staymart.plans.warehouse import Warehouse
from staymart.plans.warehouse_growth import append_delivery
from staymart.sources.snapshots import SnapshotStore
from staymart.sources.tables import MissingTableError, read_table
from tests.helpers import (
    assert_same_rows,
    with_failing_column,
    make_df,
    make_records,
    rows,
    run_sql,
    stored_rows,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


def test_missing_input_error_includes_table_name(spark, tmp_path):
    Path(write_tables(tmp_path), "tourism_data.parquet").unlink()
    with pytest.raises(MissingTableError, match="tourism_data"):
        loading.load_warehouse(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    "dim_date fact_monthly load_warehouse warehouse_report warehouse_incremental_load".split(),
)
def test_invalid_month_fails_job(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, monthly_data=[{"listing_id": 1, "date": "2023-01-15"}]
    )
    with pytest.raises(Exception, match="not a valid yyyy-MM month: 2023-01-15"):
        find_jobs()[job](spark, data_dir).collect()


def test_readers_see_previous_snapshot_until_reload_succeeds(
    spark, store, empty_dir, loadable_dir
):
    initial = Warehouse.build(Staging.read(spark, empty_dir)).publish(store)
    updated = Warehouse.build(Staging.read(spark, loadable_dir))
    with pytest.raises(Exception, match="made to fail"):
        updated._replace(
            fact_tourism=with_failing_column(updated.fact_tourism, "year")
        ).publish(store)
    assert all(df.isEmpty() for df in Warehouse.read(store.current()))
    updated.publish(store)
    assert not any(df.isEmpty() for df in Warehouse.read(store.current()))
    assert all(df.isEmpty() for df in initial)


def test_load_registers_tables_and_optionally_merges_spellings(spark, loadable_dir):
    query = "SELECT country_name FROM dim_country WHERE lower(trim(country_name)) = 'velmora'"
    loading.load_warehouse(spark, loadable_dir)
    assert spark.sql(query).count() == 4
    loading.load_warehouse(spark, loadable_dir, merge_spellings=True)
    assert rows(spark.sql(query)) == [("velmora",)]


def test_warehouse_changes_ignores_reassigned_surrogate_keys(spark, store, tmp_path):
    monthly = make_records(
        "listing_id country date delivered_at",
        (1, "b", "2023-02", datetime(2023, 3, 1)),
        (1, "b", "2023-02", datetime(2024, 3, 1)),
        (2, "a", "2023-03", datetime(2024, 3, 1)),
    )
    for row_count in (1, 3):
        staged_dir = write_tables(
            tmp_path / f"staged{row_count}", monthly_data=monthly[:row_count]
        )
        loading.load_warehouse(spark, staged_dir, store.root)
        if row_count == 1:
            first_load_df = quality.warehouse_changes(spark, store.root).filter(
                "rows_after > 0"
            )
            assert [row[1:] for row in rows(first_load_df)] == [(0, 1, 1, 0)] * 3
    for data_dir in (store.root, staged_dir):
        assert rows(
            quality.warehouse_changes(spark, data_dir).filter("rows_after > 0")
        ) == [
            ("dim_country", 1, 2, 1, 0),
            ("dim_date", 1, 2, 1, 0),
            ("fact_monthly", 1, 3, 2, 0),
        ]


def test_fact_weather_is_sorted_with_nulls_last(spark, awkward_dir):
    keys = rows(loading.fact_weather(spark, awkward_dir).select("country_id", "month"))
    assert keys == sorted(keys, key=lambda key: [(part is None, part) for part in key])


def test_cleaning_failure_aborts_full_refresh(spark, tmp_path):
    raw_dir = write_tables(
        tmp_path / "raw", listing_files=[{"file_name": "x.csv", "content": "a"}]
    )
    with pytest.raises(Exception, match="no country and city"):
        loading.full_refresh_from_files(spark, raw_dir, str(tmp_path))
    assert not (tmp_path / "staging").exists() and not (tmp_path / "warehouse").exists()


def test_full_refresh_stages_delivery_timestamps(spark, tmp_path):
    file = dict(
        file_name="a_b_c.csv",
        content="listing_id\n1",
        delivered_at=datetime(2024, 5, 6),
    )
    raw_dir = write_tables(tmp_path / "raw", listing_files=[file], monthly_files=[file])
    loading.full_refresh_from_files(spark, raw_dir, str(tmp_path))
    for df in Staging.read(spark, str(tmp_path / "staging"))[:2]:
        assert rows(df.select("delivered_at")) == [(file["delivered_at"],)]


def test_rows_with_null_delivery_timestamp_are_preserved(spark, tmp_path):
    times = [None, datetime(2023, 2, 1), datetime(2024, 2, 1)]
    monthly = [
        dict(listing_id=n, date="2023-01", delivered_at=ts)
        for n, ts in enumerate(times)
    ]
    data_dir = write_tables(tmp_path, monthly_data=monthly)
    for job in ("monthly_upsert", "stream_new_months"):
        assert find_jobs()[job](spark, data_dir).count() == len(times)


def test_cleaning_is_idempotent(spark, awkward_dir, tmp_path):
    runs = [
        rows(cleaning.clean_all_sources(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    ]
    assert_same_rows(*runs)


def test_foreign_key_check_counts_and_writes_orphan_rows(
    spark, store, loadable_dir, tmp_path
):
    warehouse = Warehouse.build(Staging.read(spark, loadable_dir))
    warehouse._replace(
        dim_country=warehouse.dim_country.filter("country_name != 'velmora'"),
        dim_date=warehouse.dim_date.filter("date_id > 1"),
    ).publish(store)
    counts_df = quality.check_foreign_keys(spark, store.root, str(tmp_path))
    orphans_df = spark.read.parquet(str(tmp_path / "orphan_rows.parquet"))
    by_foreign_key = orphans_df.groupBy("table_name", "column_name", "parent_table")
    orphan_counts = by_foreign_key.agg(
        F.count("row"), F.count_distinct("orphan_key")
    ).collect()
    assert len(orphan_counts) == 6
    assert_same_rows(orphan_counts, counts_df.drop("checked_rows").collect())


def test_constrained_fact_load_keeps_earliest_valid_delivery(spark, store, tmp_path):
    monthly = make_records(
        "listing_id country date occupancy delivered_at",
        (1, "a", "2023-01", 1000.0, datetime(2023, 2, 1)),
        (1, "a", "2023-01", 0.9, datetime(2023, 4, 1)),
        (1, "a", "2023-01", 0.285, datetime(2023, 3, 1)),
        (2, "a", "2023-01", 0.5, datetime(2023, 2, 1)),
        (2, None, "2023-01", 5000.0, datetime(2023, 2, 1)),
    )
    data_dir = write_tables(
        tmp_path, monthly_data=monthly, listings_data=[{"listing_id": 1}]
    )
    quality.constrained_fact_load(spark, data_dir, store.root)
    assert rows(store.current().table("fact_monthly").select("occupancy")) == [
        (Decimal("0.29"),)
    ]
    quarantine = store.current().table("quarantine").collect()
    assert {row.outcome: json.loads(row.staged)["occupancy"] for row in quarantine} == {
        "overflow": 1000.0,
        "repeated_key": 0.9,
        "orphan": 0.5,
        "missing_value": 5000.0,
    }
    assert stored_rows(store.root) == len(monthly)


def test_constrained_warehouse_satisfies_constraints_without_data_loss(
    spark, store, awkward_dir
):
    totals = quality.constrained_warehouse_load(
        spark, awkward_dir, store.root
    ).collect()
    violation_columns = {
        quality.check_primary_keys: "repeated_keys",
        quality.check_not_null: "null_count",
        quality.check_declared_types: "overflow_count",
        quality.check_foreign_keys: "orphan_rows",
    }
    for check, column in violation_columns.items():
        assert {row[column] for row in check(spark, store.root).collect()} == {0}
    warehouse = Warehouse.read(store.current())
    loaded_counts = {
        row.table_name: row.row_count for row in totals if row.outcome == "loaded"
    }
    assert (
        dict(rows(warehouse.load_report().select("table_name", "row_count")))
        == loaded_counts
    )
    assert dict(warehouse.fact_monthly.dtypes)["occupancy"] == "decimal(5,2)"
    rejected_count = (
        store.current().table("quarantine").filter("staged IS NOT NULL").count()
    )
    assert stored_rows(store.root) == sum(loaded_counts.values()) + rejected_count


def test_incremental_load_is_idempotent_and_preserves_files_and_keys(
    spark, store, tmp_path
):
    monthly = make_records(
        "listing_id country date delivered_at",
        (1, "c", None, datetime(2023, 3, 1)),
        (2, "b", "2024-01", datetime(2024, 3, 1)),
        (3, "a", "2020-01", datetime(2024, 4, 1)),
    )

    def run_load(row_count: int) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / f"staged{row_count}", monthly_data=monthly[:row_count]
        )
        members_df = find_jobs()["warehouse_incremental_load"](
            spark, data_dir, store.root
        )
        return sorted(
            rows(members_df.drop("listing_rows", "tourism_rows", "weather_rows"))
        )

    assert run_load(2) == run_load(2) and len(list(store.history())) == 2
    files_before = store.current().table("fact_monthly").inputFiles()
    staged = Staging.read(
        spark, write_tables(tmp_path / "broken", monthly_data=monthly)
    )
    with pytest.raises(Exception, match="made to fail"):
        append_delivery(
            store,
            staged._replace(monthly=with_failing_column(staged.monthly, "occupancy")),
        )
    assert run_load(3) == [
        *[("country", n, name, n, 1) for n, name in enumerate("cba", 1)],
        *[
            ("date", n, month, n, 1)
            for n, month in enumerate([None, "2024-01", "2020-01"], 1)
        ],
    ]
    assert set(files_before) < set(store.current().table("fact_monthly").inputFiles())


def test_type_report_phases_are_correct_across_refreshes(spark, store, tmp_path):
    monthly = make_records(
        "listing_id country occupancy delivered_at",
        (1, "a", 0.2, datetime(2023, 3, 1)),
        (1, "a", 0.8, datetime(2024, 3, 1)),
        (1, "a", 0.8, datetime(2024, 4, 1)),
        (1, "a", 1.0, datetime(2023, 2, 1)),
    )

    def refresh_report(row_count: int) -> list[tuple]:
        tables = {
            "monthly_data": monthly[:row_count],
            "listings_data": [{"listing_id": 1}],
        }
        data_dir = write_tables(tmp_path / f"staged{row_count}", **tables)
        report_df = find_jobs()["type_report_refresh"](spark, data_dir, store.root)
        totals_df = report_df.filter("country_name = 'ALL COUNTRIES'")
        return rows(totals_df.select("phase", "avg_occupancy", "listing_count"))

    assert (
        refresh_report(2)
        == refresh_report(2)
        == [("before", 0.2, 1), ("after", 0.5, 1)]
    )
    assert refresh_report(3) == [("before", 0.2, 1), ("after", 0.6, 1)]
    assert sum(map(stored_rows, Path(store.root).glob("*/totals"))) == 3
    assert refresh_report(4) == [("before", 0.6, 1), ("after", 0.7, 1)]


def test_merge_is_order_independent(spark, store, awkward_dir):
    columns, expected = run_sql(awkward_dir, sql.load_statement("monthly_upsert"))
    monthly_df = read_table(spark, awkward_dir, "monthly_data")
    for bucket in (2, 0, 1, 0):
        incremental.merge_monthly(
            store, monthly_df.filter(F.pmod(F.hash("*"), F.lit(3)) == bucket)
        )
    merged_df = store.current().table(incremental.MONTHLY_TABLE)
    assert_same_rows(merged_df.select(columns).collect(), expected)


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, store):
    def make_delivery(*months: str):
        return make_df(
            spark,
            "monthly_data",
            [{"listing_id": 1, "date": month} for month in months],
        )

    def get_files() -> dict[str, str]:
        df = store.current().table(incremental.MONTHLY_TABLE)
        return dict(rows(df.select("date", F.input_file_name())))

    incremental.merge_monthly(store, make_delivery("2023-01", "2023-02"))
    before = get_files()
    with pytest.raises(Exception, match="made to fail"):
        incremental.merge_monthly(
            store, with_failing_column(make_delivery("2023-02"), "revenue")
        )
    assert get_files() == before
    incremental.merge_monthly(store, make_delivery("2023-02", "2023-03"))
    assert {month for month, _ in get_files().items() - before.items()} == {
        "2023-02",
        "2023-03",
    }


def test_month_refresh_is_idempotent_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    monthly_df = read_table(spark, awkward_dir, "monthly_data")
    path = str(tmp_path / "table")
    is_late = F.col("date").isNull() | F.col("date").isin("2023-05", "soon")
    files_before = incremental.write_month_partitions(
        monthly_df.filter(~is_late), path
    ).inputFiles()
    for _ in range(2):
        refreshed_df = incremental.refresh_months(
            monthly_df, monthly_df.filter(is_late), path
        )
        assert set(files_before) < set(refreshed_df.inputFiles())
        assert_same_rows(refreshed_df.drop("period").collect(), monthly_df.collect())


def test_listing_surrogate_keys_are_stable_across_loads(spark, store):
    for load_no, ids in [(1, [30, 10, 30]), (2, [20, 10]), (2, [20, 5]), (3, [])]:
        df = make_df(
            spark, "listings_data", [{"listing_id": listing_id} for listing_id in ids]
        )
        incremental.extend_listing_keys(store, df, load_no)
    keys_df = store.current().table(incremental.KEYS_TABLE)
    assert_same_rows(keys_df.collect(), [(10, 1, 1), (30, 2, 1), (20, 3, 2), (5, 4, 2)])
