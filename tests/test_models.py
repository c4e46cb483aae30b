"""Test the models for holdout accuracy, data leakage and edge-case input."""

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from staymart.jobs import modelling
from tests.helpers import (
    assert_same_rows,
    read_records,
    make_records,
    run_sql,
    write_tables,
)

WITH_SKEWED_DATA = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward", "empty", "hot"], indirect=True
)
CUTOFF_TIME = datetime(2024, 1, 1)
VALID_MONTH_PREDICATE = (
    "regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])') AND date NOT LIKE '0000%'"
)


def query_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, query)
    return pd.DataFrame(rows, columns=columns)


def copy_data_with_transform(
    data_dir: str, output_dir: Path, table: str, transform
) -> str:
    """Copy the model inputs to `output_dir`, updating each row of `table` with `transform(row)`."""
    write_tables(
        output_dir,
        **{table: [row | transform(row) for row in read_records(data_dir, table)]},
    )
    for name in {"listings_data", "monthly_data", "weather_data"} - {table}:
        shutil.copyfile(
            Path(data_dir, f"{name}.parquet"), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_listing_ids_before_cutoff(data_dir: str) -> set[int]:
    listings = read_records(data_dir, "listings_data")
    return {row["listing_id"] for row in listings if row["delivered_at"] < CUTOFF_TIME}


@WITH_SKEWED_DATA
def test_rate_index_matches_least_squares(spark, data_dir):
    log_rates = query_to_pandas(
        data_dir,
        f"""SELECT listing_id, date, avg(ln(rate_avg)) AS y FROM monthly_data
        WHERE rate_avg > 0 AND {VALID_MONTH_PREDICATE} GROUP BY ALL""",
    )
    months = pd.get_dummies(log_rates["date"])
    design = np.hstack(
        [months.iloc[:, 1:], pd.get_dummies(log_rates["listing_id"])]
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design, design.T @ log_rates["y"].to_numpy(float)
    )
    expected = zip(
        months.columns, months.sum().tolist(), (100 * np.exp([0, *effects])).tolist()
    )
    assert_same_rows(
        modelling.same_listing_rate_index(spark, data_dir).collect(), expected, 1e-7
    )


def test_rate_index_controls_for_listing_mix_and_is_null_for_disconnected_months(
    spark, tmp_path
):
    monthly = make_records(
        "listing_id date rate_avg",
        (1, "2023-01", 10.0),
        (1, "2023-02", 11.0),
        (2, "2023-02", 500.0),
        (2, "2023-05", 1000.0),
        (3, "2023-03", 70.0),
        (3, "2023-04", 80.0),
    )
    result_df = modelling.same_listing_rate_index(
        spark, write_tables(tmp_path, monthly_data=monthly)
    )
    assert_same_rows(
        result_df.collect(),
        [
            ("2023-01", 1, 100.0),
            ("2023-02", 2, 110.0),
            ("2023-03", 1, None),
            ("2023-04", 1, None),
            ("2023-05", 1, 220.0),
        ],
    )


@pytest.mark.parametrize("months_per_listing", [2, 2401])
def test_rate_index_over_200_years_of_chained_or_single_listings(
    spark, tmp_path, months_per_listing
):
    months = [f"{1800 + n // 12}-{n % 12 + 1:02d}" for n in range(2401)]
    expected_index = [100.0 + n % 17 + n / 10 for n in range(2401)]
    monthly = [
        {
            "listing_id": start,
            "date": months[n],
            "rate_avg": expected_index[n] * (1 + start % 5),
        }
        for start in range(2402 - months_per_listing)
        for n in range(start, start + months_per_listing)
    ]
    result_df = modelling.same_listing_rate_index(
        spark, write_tables(tmp_path, monthly_data=monthly)
    )
    assert_same_rows(
        result_df.drop("listing_count").collect(), zip(months, expected_index), 1e-7
    )


def test_season_clusters(spark, data_dir, tmp_path):
    means = (
        query_to_pandas(
            data_dir,
            f"""SELECT listing_id, date[6:] AS month, avg(occupancy) AS y FROM monthly_data
        WHERE occupancy BETWEEN 0 AND 1 AND {VALID_MONTH_PREDICATE} GROUP BY ALL""",
        )
        .pivot(index="listing_id", columns="month", values="y")
        .dropna()
    )
    job = modelling.listing_season_clusters
    actual = job(spark, data_dir, str(tmp_path)).orderBy("listing_id").toPandas()
    assert actual["listing_id"].tolist() == means.index.tolist()
    if actual.empty:
        return
    profiles = means.sub(means.mean(axis=1), axis=0)
    centroids = profiles.groupby(actual["cluster"].to_numpy()).mean()
    saved_profiles = pd.read_parquet(tmp_path / "season_profiles.parquet").sort_values(
        "cluster"
    )
    assert np.allclose(saved_profiles.iloc[:, 2:], centroids)
    distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[actual["cluster"]].to_numpy(), axis=1
    )
    assert np.allclose(actual["distance"], distances)
    assert np.allclose(actual["amplitude"], np.ptp(profiles.to_numpy(), axis=1))
    if len(actual) >= 500:
        min_distances = np.linalg.norm(
            profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).min(1)
        peak_quarter = profiles.to_numpy().reshape(-1, 4, 3).sum(axis=2).argmax(axis=1)
        baseline_residuals = profiles - profiles.groupby(peak_quarter).transform("mean")
        assert centroids.index.tolist() == [0, 1, 2, 3]
        assert np.mean(distances <= min_distances + 1e-12) >= 0.98
        assert (distances**2).sum() <= 0.95 * (baseline_residuals.to_numpy() ** 2).sum()
        assert_same_rows(job(spark, data_dir).collect(), actual.itertuples(index=False))


def test_season_clusters_with_identical_listings(spark, tmp_path):
    monthly = [
        {"listing_id": listing_id, "date": f"2023-{month:02d}", "occupancy": 0.5}
        for listing_id in (1, 2)
        for month in range(1, 13)
    ]
    result_df = modelling.listing_season_clusters(
        spark, write_tables(tmp_path, monthly_data=monthly)
    )
    assert_same_rows(result_df.collect(), [(1, 0, 0.0, 0.0), (2, 0, 0.0, 0.0)])


@WITH_SKEWED_DATA
def test_forecast_beats_mean_baseline(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""WITH v AS (
            SELECT listing_id, date, avg(occupancy) AS y FROM monthly_data
            WHERE occupancy BETWEEN 0 AND 1 AND {VALID_MONTH_PREDICATE} GROUP BY ALL),
        active AS (
            SELECT listing_id, printf('2024-%02d', unnest(range(1, 13))) AS date, avg(y) AS baseline
            FROM v WHERE v.date < '2024' GROUP BY listing_id HAVING max(v.date) > '2023')
        SELECT * FROM active LEFT JOIN v USING (listing_id, date)""",
    )
    result_df = modelling.occupancy_forecast(spark, data_dir)
    assert_same_rows(result_df.drop("forecast").collect(), expected)
    predictions = result_df.toPandas()
    assert predictions["forecast"].between(0, 1).all()
    if predictions["actual"].count() >= 1000:
        mae = (
            predictions[["forecast", "baseline"]]
            .sub(predictions["actual"], axis=0)
            .abs()
            .mean()
        )
        assert mae["forecast"] <= 0.9 * mae["baseline"]


def test_forecast_has_no_leakage_from_forecast_year(spark, sample_dir, tmp_path):
    def perturb(row):
        return (
            {"occupancy": 0.99, "city": "elsewhere"}
            if (row["date"] or "") > "2024"
            else {}
        )

    data_dirs = sample_dir, copy_data_with_transform(
        sample_dir, tmp_path, "monthly_data", perturb
    )
    result_dfs = (
        modelling.occupancy_forecast(spark, data_dir) for data_dir in data_dirs
    )
    assert_same_rows(*(df.drop("actual").collect() for df in result_dfs))


def test_rate_model_beats_median_baseline(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """SELECT listing_id, avg(ttm_avg_rate) FILTER (ttm_avg_rate > 0) FROM listings_data
        GROUP BY ALL HAVING min(delivered_at) >= '2024-01-01'""",
    )
    result_df = modelling.new_listing_rate_model(spark, data_dir)
    assert_same_rows(result_df.drop("predicted_rate").collect(), expected)
    predictions = result_df.toPandas()
    assert predictions["predicted_rate"].between(0, np.inf, inclusive="neither").all()
    if predictions["actual_rate"].count() >= 100:
        rates = query_to_pandas(data_dir, "FROM listings_data WHERE ttm_avg_rate > 0")
        median = rates[
            rates["listing_id"].isin(get_listing_ids_before_cutoff(data_dir))
        ]["ttm_avg_rate"].median()
        log_mae = (
            np.log(predictions["predicted_rate"] / predictions["actual_rate"])
            .abs()
            .mean()
        )
        assert log_mae <= 0.7 * np.log(median / predictions["actual_rate"]).abs().mean()


def test_rate_model_has_no_leakage_from_new_listing_rates(spark, sample_dir, tmp_path):
    train_ids = get_listing_ids_before_cutoff(sample_dir)

    def perturb(row):
        return {} if row["listing_id"] in train_ids else {"ttm_avg_rate": 5000.0}

    data_dirs = sample_dir, copy_data_with_transform(
        sample_dir, tmp_path, "listings_data", perturb
    )
    result_dfs = (
        modelling.new_listing_rate_model(spark, data_dir) for data_dir in data_dirs
    )
    assert_same_rows(*(df.drop("actual_rate").collect() for df in result_dfs))


def test_rate_model_with_single_training_example(spark, tmp_path):
    listings = [
        dict(listing_id=1, ttm_avg_rate=80.0),
        dict(listing_id=2, delivered_at=CUTOFF_TIME),
    ]
    result_df = modelling.new_listing_rate_model(
        spark, write_tables(tmp_path, listings_data=listings)
    )
    assert_same_rows(result_df.collect(), [(2, 80.0, None)], 1e-5)


def test_rating_scores_meet_holdout_auc_threshold(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        """SELECT listing_id, CASE WHEN max(rating_overall) IS NULL THEN 'unrated'
            WHEN min(delivered_at) < '2024-01-01' THEN 'train' ELSE 'test' END,
            max(rating_overall) >= 4.5
        FROM listings_data GROUP BY ALL""",
    )
    result_df = modelling.unrated_listing_scores(spark, data_dir)
    assert_same_rows(result_df.drop("score").collect(), expected)
    predictions = result_df.toPandas()
    assert predictions["score"].between(0, 1).all()
    holdout = predictions[predictions["role"] == "test"]
    if len(holdout) >= 150:
        is_excellent = holdout["is_excellent"].to_numpy(bool)
        scores = holdout["score"].to_numpy()
        assert np.mean(scores[is_excellent][:, None] > scores[~is_excellent]) >= 0.7


def test_rating_scores_have_no_leakage_from_holdout_ratings(
    spark, sample_dir, tmp_path
):
    pre_cutoff_ids = get_listing_ids_before_cutoff(sample_dir)

    def perturb(row):
        return {} if row["listing_id"] in pre_cutoff_ids else {"rating_overall": 1.0}

    data_dirs = sample_dir, copy_data_with_transform(
        sample_dir, tmp_path, "listings_data", perturb
    )
    result_dfs = (
        modelling.unrated_listing_scores(spark, data_dir) for data_dir in data_dirs
    )
    assert_same_rows(*(df.select("listing_id", "score").collect() for df in result_dfs))


def test_rating_scores_with_single_class_training_data(spark, tmp_path):
    listings = make_records("listing_id rating_overall", (1, 4.9), (2, None))
    result_df = modelling.unrated_listing_scores(
        spark, write_tables(tmp_path, listings_data=listings)
    )
    assert_same_rows(
        result_df.collect(), [(1, "train", True, 1.0), (2, "unrated", None, 1.0)]
    )
