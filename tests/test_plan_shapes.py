"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from staymart.jobs import deliveries, insights, loading, quality, reports
from staymart.operators import components
from staymart.plans import rental_files, warehouse
from staymart.session import settings
from staymart.sources.raw_files import read_loose_files
from staymart.sources.scratch import materialize
from staymart.sources.tables import read_table, read_tables
from tests.plans import LARGE_TABLE_SETTINGS, get_final_plan, capture_write_plans


@pytest.fixture
def hot_monthly(spark, sample_dir):
    """Return skewed monthly data, with a third of the rows assigned to one listing."""
    monthly = read_table(spark, sample_dir, "monthly_data").repartition(8)
    listing_id = F.col("listing_id")
    return monthly.withColumn(
        "listing_id", F.when(listing_id % 3 == 0, 0).otherwise(listing_id)
    )


def test_report_prunes_columns_and_filters_at_scan(spark, sample_dir):
    plan = get_final_plan(reports.occupancy_by_country(spark, sample_dir, "Velmora"))
    assert "ReadSchema: struct<country:string,date:string,occupancy:double>" in plan
    assert plan.count("FileScan") == 1
    assert re.search(r"DataFilters: .*lower\(country#\d+\) = velmora", plan)


def test_metric_requests_share_one_scan_with_date_pushdown(spark, sample_dir):
    requests = [
        (metric, None, None, "2024-03-01") for metric in ("bookings", "occupancy")
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(reports.metric_slice(spark, sample_dir, requests))
    assert plan.count("monthly_data.parquet") == 1 and "tourism_data" not in plan
    assert "GreaterThanOrEqual(date,2024-03)" in plan


def test_country_filter_uses_dynamic_partition_pruning(spark, loadable_dir, tmp_path):
    loaded = loading.load_warehouse(spark, loadable_dir, str(tmp_path), by_country=True)
    assert loaded.collect() == loading.load_warehouse(spark, loadable_dir).collect()
    report = reports.warehouse_report(
        spark, str(tmp_path), filters={"country": "velmora"}
    )
    assert re.search(
        r"dynamicpruningexpression\(country_id#\d+ IN", get_final_plan(report)
    )
    staged_report = reports.occupancy_by_country(spark, loadable_dir, "velmora")
    assert report.collect() == staged_report.collect()


def test_listing_reports_aggregate_facts_before_join(spark, sample_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_final_plan(reports.occupancy_by_rating(spark, sample_dir))
    assert plan.index("SortMergeJoin") < plan.index("partial_sum(occupancy#")


def test_monthly_fact_is_built_without_shuffle(spark, sample_dir):
    assert "ShuffleQueryStage" not in get_final_plan(
        loading.fact_monthly(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [insights.listing_trailing_year, quality.listing_month_gaps]
)
def test_per_listing_transformations_share_one_shuffle(spark, sample_dir, job):
    assert get_final_plan(job(spark, sample_dir)).count("ShuffleQueryStage") == 1


def test_dimensions_above_threshold_are_not_broadcast(spark, sample_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert "Broadcast" not in get_final_plan(loading.dim_listing(spark, sample_dir))


def test_csv_files_are_parsed_without_python_udfs(spark, sample_dir):
    plan = get_final_plan(
        rental_files.clean_listings(read_table(spark, sample_dir, "listing_files"))
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_packed_csv_content_is_scanned_once(spark, sample_dir):
    files, listings = read_tables(spark, sample_dir, "monthly_files", "listings_data")
    cleaned = rental_files.clean_monthly(files, listings)
    assert len(re.findall("FileScan.*content#", get_final_plan(cleaned))) == 1
    assert (
        get_final_plan(deliveries.csv_schema_survey(spark, sample_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_loose_file_size_filter_is_pushed_down(spark, tmp_path):
    (tmp_path / "a_b_c.csv").write_text("listing_id\n1\n")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            rental_files.clean_listings(read_loose_files(spark, str(tmp_path)))
        )
    scans = re.findall("FileScan.*", plan)
    assert scans and all(
        re.search(r"(LessThanOrEqual|GreaterThan)\(length,", s) for s in scans
    )


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_final_plan(insights.top_listings_per_city(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_with_materialized_side(
    spark, sample_dir, hot_monthly, how
):
    listings = read_table(spark, sample_dir, "listings_data")
    ids = materialize(listings.select("listing_id").distinct())
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert "skew=true" in get_final_plan(hot_monthly.join(ids, "listing_id", how))


def test_wide_table_uses_skew_join_for_hot_listing(spark, sample_dir, hot_monthly):
    lookup_tables = read_tables(spark, sample_dir, "listings_data", "weather_data")
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_final_plan(warehouse.monthly_star(hot_monthly, *lookup_tables))
    assert "SortMergeJoin(skew=true) [listing_id" in plan


def test_connected_components_uses_skew_join_for_hub_in_both_steps(spark, monkeypatch):
    hub, node = 2000, F.col("id")
    edges = spark.range(0, 2 * hub, 1, 8).select(
        node, F.lit(hub).cast("long").alias("hub")
    )
    plans = capture_write_plans(monkeypatch, components)
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, LARGE_TABLE_SETTINGS | no_coalesce_settings):
        roots = dict(components.find_connected_components(edges).collect())
    assert roots == dict.fromkeys(range(1, 2 * hub), 0)
    for key in ("root", "node"):
        assert any(f"SortMergeJoin(skew=true) [{key}#" in plan for plan in plans)
