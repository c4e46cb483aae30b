"""Check analyses with no SQL equivalent against brute-force results or their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from staymart.functions.months import MONTH_NAMES
from staymart.jobs import insights, quality, sql
from tests.helpers import (
    assert_same_rows,
    edit_distance,
    least_connected,
    read_records,
    make_records,
    rows,
    run_sql,
    write_tables,
)


def assert_close_counts(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all((estimates[key] == 0) == (count == 0) for key, count in exact.items())


def test_approx_listing_counts_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT {sql.load_statement("country_label")}, {sql.load_statement("type_label")}, count(*),
            count(DISTINCT listing_id)
        FROM ({sql.load_statement("pairs")}) GROUP BY ROLLUP (country, listing_type)""",
    )
    approx = rows(insights.approx_listing_counts(spark, data_dir))
    assert_close_counts(
        *({row[:3]: row[3] for row in result} for result in (approx, exact))
    )


def test_approx_active_listings_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH booked AS (FROM ({sql.load_statement("dated")}) WHERE reserved_days > 0)
        SELECT country, m.date, count(*) FILTER (b.date = m.date),
            count(DISTINCT listing_id) FILTER (b.date = m.date), count(DISTINCT listing_id)
        FROM (SELECT DISTINCT country, date, first_day FROM booked) m JOIN booked b USING (country)
        WHERE date_diff('month', b.first_day, m.first_day) BETWEEN 0 AND 11 GROUP BY ALL""",
    )
    approx = rows(insights.approx_active_listings(spark, data_dir))
    for column in (3, 4):
        assert_close_counts(
            *({row[:3]: row[column] for row in result} for result in (approx, exact))
        )


def test_approx_rate_quantiles_within_rank_error(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT (country, year), list(rate_avg ORDER BY rate_avg) FROM ({sql.load_statement("dated")})
        WHERE country IS NOT NULL AND rate_avg IS NOT NULL GROUP BY country, year""",
    )
    groups = dict(groups)
    for row in insights.approx_rate_quantiles(spark, data_dir).collect():
        rates = groups.pop((row.country, row.year))
        assert (row.rate_count, row.min_rate, row.max_rate) == (
            len(rates),
            rates[0],
            rates[-1],
        )
        assert row.p10 <= row.p50 <= row.p90
        for quantile, rate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert rate in rates
            assert bisect_left(rates, rate) <= (quantile + 0.01) * len(rates) + 1
            assert bisect_right(rates, rate) >= (quantile - 0.01) * len(rates) - 1
    assert not groups


def test_overlapping_markets_match_connected_components(spark, data_dir):
    locations_by_listing = defaultdict(set)
    for row in read_records(data_dir, "listings_data") + read_records(
        data_dir, "monthly_data"
    ):
        if None not in (row["country"], row["city"]):
            locations_by_listing[row["listing_id"]].add((row["country"], row["city"]))
    markets = least_connected(locations_by_listing.values())
    market_sizes = Counter(markets.values())
    listing_counts = Counter(
        markets[min(locations)] for locations in locations_by_listing.values()
    )
    expected = [
        (*loc, *m, market_sizes[m], listing_counts[m]) for loc, m in markets.items()
    ]
    assert_same_rows(insights.overlapping_markets(spark, data_dir).collect(), expected)


def test_country_name_matching_suggests_nearest_name(spark, data_dir):
    known = {row["country"] for row in read_records(data_dir, "tourism_data")} - {None}
    counts = Counter(row["country"] for row in read_records(data_dir, "monthly_data"))
    expected = []
    for country in counts.keys() - known - {None}:
        normalized = country.lower().strip(" ")
        distance, nearest = min(
            (edit_distance(normalized, k.lower().strip(" ")), k) for k in known
        )
        expected.append((country, counts[country], nearest, distance))
    assert_same_rows(quality.country_name_matching(spark, data_dir).collect(), expected)


def test_country_name_suggestion_is_null_without_tourism_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, monthly_data=[{"listing_id": 1, "country": "a"}])
    assert rows(quality.country_name_matching(spark, data_dir)) == [
        ("a", 1, None, None)
    ]


def test_constant_occupancy_has_null_correlation_and_zero_slopes(spark, tmp_path):
    monthly = [
        {
            "listing_id": listing_id,
            "country": "a",
            "date": f"2023-{month:02d}",
            "occupancy": 0.1,
        }
        for month in range(1, 13)
        for listing_id in range(month)
    ]
    weather = [
        {"country": "a", "month": name, "mean_temp": n, "precipitation": n % 5}
        for n, name in enumerate(MONTH_NAMES)
    ]
    data_dir = write_tables(tmp_path, monthly_data=monthly, weather_data=weather)
    assert rows(insights.weather_demand_correlation(spark, data_dir)) == [
        ("a", 12, None, 12, None)
    ]
    fit_df = insights.weather_occupancy_regression(spark, data_dir)
    assert_same_rows(fit_df.collect(), [("a", 78, 0.1, 0.0, 0.0, None)])


def test_growth_decomposition_matches_least_squares(spark, data_dir):
    actual = insights.weather_influence_on_growth(spark, data_dir).toPandas()
    component_sum = actual[["common_growth", "weather_growth", "other_growth"]].sum(
        axis=1
    )
    assert np.allclose(component_sum, actual["log_growth"])
    for _, group in actual.dropna().groupby("year"):
        design = np.column_stack(
            [np.ones(len(group)), group[["visitor_temp", "visitor_rain"]]]
        )
        fitted = design @ np.linalg.lstsq(design, group["log_growth"])[0]
        assert np.allclose(group["weather_growth"], fitted - group["log_growth"].mean())


@pytest.mark.parametrize("countries, kinds_of_rain", [(12, 3), (7, 3), (3, 1)])
def test_temperature_driven_growth_is_attributed_to_weather(
    spark, tmp_path, countries, kinds_of_rain
):
    weather, tourism = [], []
    for n in range(countries):
        country = f"land {n}"
        visitor_temp = 2.5 if n == 0 else n + 5
        rain = n % kinds_of_rain
        weather += [(country, "Jan", n, rain), (country, "Jul", n + 10, rain)]
        tourism += [
            (country, 2022, 100),
            (country, 2023, 100 * np.exp(0.01 * visitor_temp)),
        ]
    data_dir = write_tables(
        tmp_path,
        weather_data=make_records("country month mean_temp precipitation", *weather),
        tourism_data=make_records("country year total_arrivals", *tourism),
        monthly_data=make_records(
            "country date reserved_days",
            ("land 0", "2023-01", 30),
            ("land 0", "2023-07", 10),
        ),
    )
    actual = (
        insights.weather_influence_on_growth(spark, data_dir)
        .toPandas()
        .set_index("country")
    )
    assert actual["visitor_temp"][["land 0", "land 1"]].tolist() == [2.5, 6.0]
    assert actual["weather_share"].tolist() == pytest.approx([1.0] * countries)
    assert actual["other_growth"].tolist() == pytest.approx([0.0] * countries)


def test_regression_recovers_slope_for_near_constant_temperature(spark, tmp_path):
    monthly = [
        {
            "listing_id": 1,
            "country": "a",
            "date": f"2023-{n + 1:02d}",
            "occupancy": 0.05 * n,
        }
        for n in range(12)
    ]
    weather = [
        {
            "country": "a",
            "month": name,
            "mean_temp": 27 + n * 1e-7,
            "precipitation": n % 5,
        }
        for n, name in enumerate(MONTH_NAMES)
    ]
    data_dir = write_tables(tmp_path, monthly_data=monthly, weather_data=weather)
    fit = insights.weather_occupancy_regression(spark, data_dir).first()
    assert (fit.temp_slope, fit.r_squared) == pytest.approx((500_000, 1))


def test_restated_months_detects_any_metric_change_and_diffs_null_as_zero(
    spark, tmp_path
):
    original_at = datetime(2023, 4, 1)
    revised_at = datetime(2023, 5, 1)
    monthly = make_records(
        "listing_id date reserved_days revenue occupancy delivered_at",
        (1, "2023-01", None, None, None, original_at),
        (1, "2023-01", 20, 2000.0, None, revised_at),
        (1, "2023-02", 3, 30.0, 0.1, original_at),
        (1, "2023-02", 3, 30.0, 0.9, revised_at),
        (1, "2023-03", 4, 40.0, 0.1, original_at),
        (1, "2023-03", None, 40.0, 0.1, revised_at),
        (2, "2023-03", 5, 50.0, 0.1, original_at),
        (2, "2023-03", 5, 50.0, 0.1, revised_at),
    )
    result_df = quality.restated_months(
        spark, write_tables(tmp_path, monthly_data=monthly)
    )
    assert sorted(rows(result_df)) == [
        ("2023-01", 1, 1, 1, 20, 2000),
        ("2023-02", 1, 1, 1, 0, 0),
        ("2023-03", 2, 2, 1, -4, 0),
    ]


def test_new_warm_station_does_not_bias_weather_sensitivity(spark, tmp_path):
    temp_offsets = {2015: 0, 2016: 2, 2017: 1, 2018: 3, 2019: 0, 2020: 0}
    history = [
        (1, "a", year, 7, 20 + offset, 50) for year, offset in temp_offsets.items()
    ] * 2
    history += [
        (2, "a ", year, 7, 35 + temp_offsets[year], -99.9)
        for year in (2018, 2019, 2020)
    ]
    tourism = [
        ("a", year, np.exp(0.2 * offset)) for year, offset in temp_offsets.items()
    ]
    tourism += [("b", year, 5.0) for year in temp_offsets]
    data_dir = write_tables(
        tmp_path,
        weather_history=make_records(
            "station_id country year month mean_temp precipitation", *history
        ),
        tourism_data=make_records("country year total_arrivals", *tourism),
    )
    # Country "b" is flat, so subtracting the yearly mean growth halves the slope for "a".
    actual = insights.arrivals_weather_sensitivity(spark, data_dir).collect()
    assert_same_rows(actual, [("a", 5, 0.1, 0.0, 1.0)])


def test_weather_sensitivity_matches_least_squares(spark, data_dir):
    _, panels = run_sql(
        data_dir,
        f"""WITH readings AS (
            SELECT station_id, trim(country) AS country, month, year,
                avg(nullif(mean_temp, -99.9)) AS t, avg(nullif(precipitation, -99.9)) AS r
            FROM weather_history GROUP BY ALL),
        years AS (
            SELECT country, year, avg(t) AS t, avg(r) AS r FROM (
                SELECT country, year, t - avg(t) OVER own AS t, r - avg(r) OVER own AS r
                FROM readings WINDOW own AS (PARTITION BY station_id, country, month))
            GROUP BY ALL),
        visits AS (FROM ({sql.load_statement("tourism")}) WHERE total_arrivals > 0),
        growth AS (
            SELECT a.country, a.year, ln(a.total_arrivals / b.total_arrivals) AS g,
                g - avg(g) OVER (PARTITION BY a.year) AS own
            FROM visits a JOIN visits b ON a.country = b.country AND a.year = b.year::BIGINT + 1)
        SELECT a.country, list([1, a.t - b.t, a.r - b.r, own])
        FROM growth JOIN years a USING (country, year)
        JOIN years b ON a.country = b.country AND a.year = b.year + 1
        WHERE a.t + b.t + a.r + b.r IS NOT NULL GROUP BY ALL""",
    )
    fits = rows(insights.arrivals_weather_sensitivity(spark, data_dir))
    actual = {country: fit for country, *fit in fits}
    assert {country: fit[0] for country, fit in actual.items()} == {
        c: len(p) for c, p in panels
    }
    for country, panel in ((c, np.array(p)) for c, p in panels if len(p) > 3):
        assert np.allclose(
            actual[country][1:3], np.linalg.lstsq(panel[:, :3], panel[:, 3])[0][1:]
        )
