"""Check operators against brute-force results, including with limits that force hot-key plans."""

import random
from itertools import accumulate, groupby
from operator import itemgetter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymart.operators.components import find_connected_components
from staymart.operators.dedupe import flag_first, keep_first
from staymart.operators.matching import match_nearest_names
from staymart.operators.median import exact_median
from staymart.operators.regression import correlation, fit_plane
from staymart.operators.rollup import Level, rollup
from staymart.operators.running import RunningAggregate, forward_fill, number_rows
from staymart.operators.skew import apply_colocated
from staymart.operators.temporal import as_of_join, build_change_history
from staymart.session import settings
from tests.helpers import assert_same_rows, edit_distance, least_connected, rows

WITH_GROUP_LIMITS = pytest.mark.parametrize(
    "limit", [0, 40, 10_000], ids=["all hot", "one hot", "none"]
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def draw() -> random.Random:
    return random.Random(3)


def generate_skewed_key(draw: random.Random) -> int:
    return 0 if draw.random() < 0.4 else draw.randrange(1, 20)


def test_rollup_orders_values_then_nulls_then_totals(spark):
    data = [("b", 10, 1), ("b", 9, 2), ("b", None, 4), ("ALL", 1, 8), (None, None, 16)]
    df = spark.createDataFrame(data, "name string, size int, n int")
    assert rows(
        rollup(df, [Level("name", "ALL"), Level("size", "ANY")], n=F.sum("n"))
    ) == [
        ("ALL", "1", 8),
        ("ALL", "ANY", 8),
        ("b", "9", 2),
        ("b", "10", 1),
        ("b", None, 4),
        ("b", "ANY", 7),
        (None, None, 16),
        (None, "ANY", 16),
        ("ALL", "ANY", 31),
    ]


def test_keep_first_preserves_entire_row(spark):
    data = [(None, 2, 5.0), (None, 1, None), ("a", 3, 1.0)]
    df = spark.createDataFrame(data, "key string, position int, value double")
    assert_same_rows(keep_first(df, ["key"], ["position"]).collect(), data[1:])


@WITH_GROUP_LIMITS
def test_flag_first_flags_exactly_one_row_per_key(spark, draw, limit):
    data = [
        (generate_skewed_key(draw) or None, draw.choice("ab"), draw.randrange(4))
        for _ in range(300)
    ]
    df = spark.createDataFrame(data, "key int, part string, time int")
    flagged_df = flag_first(df, ["key", "part"], ["time"], "is_first", limit)
    first_rows = {row[:2]: row for row in sorted(data, key=itemgetter(2), reverse=True)}
    assert_same_rows(flagged_df.drop("is_first").collect(), data)
    assert_same_rows(
        flagged_df.filter("is_first").drop("is_first").collect(), first_rows.values()
    )


@WITH_GROUP_LIMITS
def test_apply_colocated_matches_direct_transform(spark, draw, limit):
    def get_max_count(df):
        return df.groupBy("key", "part").count().groupBy("key").max("count")

    data = [(generate_skewed_key(draw) or None, draw.choice("abc")) for _ in range(300)]
    df = spark.createDataFrame(data, "key int, part string")
    assert_same_rows(
        apply_colocated(df, "key", get_max_count, limit).collect(),
        get_max_count(df).collect(),
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_forward_fill_across_slices(spark, draw, slice_rows):
    data = [
        (generate_skewed_key(draw) or None, n, draw.choice([None] * 9 + [n]))
        for n in range(-50, 250)
    ]
    df = spark.createDataFrame(
        draw.sample(data, len(data)), "key int, position int, label int"
    )
    expected, last_non_null = [], {}
    for key, position, label in data:
        last_non_null[key] = last_non_null.get(key) if label is None else label
        expected.append((key, position, last_non_null[key], last_non_null[key]))
    filled_df = forward_fill(df, "label", ["key"], "position", "source", slice_rows)
    assert_same_rows(filled_df.collect(), expected)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_totals_over_ranges(spark, draw, exclusive, backwards):
    data = [(generate_skewed_key(draw), n, draw.randrange(9)) for n in range(200)]
    expected = []
    for _, group in groupby(sorted(data, reverse=backwards), itemgetter(0)):
        group = list(group)
        totals = [None] * exclusive + list(accumulate(row[2] for row in group))
        expected += [(*row, total) for row, total in zip(group, totals)]
    total = RunningAggregate(
        "total", F.sum, F.col("n"), ["key"], ["time"], exclusive, backwards
    )
    df = spark.createDataFrame(data, "key int, time int, n int")
    assert_same_rows(total.over_ranges(df).collect(), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, draw):
    values = draw.sample(range(-(10**12), 10**12), 500)
    numbered_df = number_rows(
        spark.createDataFrame(zip(values), "id bigint"), ["id"], "number"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df.collect(), zip(sorted(values), range(1, 501)))


@WITH_GROUP_LIMITS
def test_change_history(spark, draw, limit):
    data = [
        (generate_skewed_key(draw), draw.randrange(80), draw.choice([None, 1, 2]))
        for _ in range(300)
    ]
    states = {
        row[:2]: row[2] for row in sorted(data, key=lambda row: (*row[:2], row[2] or 0))
    }
    expected = []
    for key, timeline in groupby(states.items(), lambda item: item[0][0]):
        starts = [
            (state, next(run)[0][1]) for state, run in groupby(timeline, itemgetter(1))
        ]
        ends = [start for _, start in starts[1:]] + [None]
        expected += [(key, n + 1, *start, ends[n]) for n, start in enumerate(starts)]
    df = spark.createDataFrame(data, "key int, time int, state int")
    assert_same_rows(
        build_change_history(df, "key", "time", ["state"], limit).collect(), expected
    )


@WITH_GROUP_LIMITS
def test_as_of_join(spark, draw, limit):
    facts = [(generate_skewed_key(draw), draw.randrange(30)) for _ in range(300)]
    updates = [
        (generate_skewed_key(draw), draw.randrange(30), draw.randrange(5))
        for _ in range(60)
    ]
    expected = []
    for key, time in facts:
        candidates = [
            update for update in updates if update[0] == key and update[1] <= time
        ]
        expected.append((key, time, max(candidates)[2] if candidates else None))
    joined_df = as_of_join(
        spark.createDataFrame(facts, "key int, time int"),
        spark.createDataFrame(updates, "key int, time int, state int"),
        "key",
        "time",
        ["state"],
        limit,
    )
    assert_same_rows(joined_df.select("key", "time", "as_of.state").collect(), expected)


@pytest.mark.parametrize("accuracy", [7, 20, 100, 2_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, draw, accuracy):
    samplers = [
        lambda: draw.lognormvariate(0, 3),
        lambda: float(draw.randrange(3)),
        lambda: 1.5,
    ]
    sizes = [*range(1, 45), 99, 100, 101, 5_000, 5_001]
    groups = dict(
        enumerate(
            [sampler() for _ in range(size)] for size in sizes for sampler in samplers
        )
    )
    data = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(draw.sample(data, len(data)), "key int, x double")
    expected = [(key, len(values), median(values)) for key, values in groups.items()]
    assert_same_rows(
        exact_median(df, ["key"], "x", accuracy).collect(), expected, tolerance=0
    )


def test_connected_components_on_path_star_and_random_graphs(spark, draw):
    path_nodes = draw.sample(range(200), 200)
    edges = [*zip(path_nodes, path_nodes[1:]), *[(399, n) for n in range(300, 400)]]
    edges += [(draw.randrange(500, 700), draw.randrange(500, 700)) for _ in range(120)]
    expected = [
        (node, root) for node, root in least_connected(edges).items() if node != root
    ]
    roots_df = find_connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(roots_df.collect(), expected)


@pytest.mark.parametrize("block_names", [3, 1_000])
def test_match_nearest_names_minimizes_edit_distance(spark, draw, block_names):
    def generate_name() -> str:
        return "".join(draw.choices("abÉé 𝔸", k=draw.randrange(7)))

    queries = {generate_name() for _ in range(40)}
    known = [generate_name() for _ in range(25)]
    expected = []
    for query in queries:
        normalized = query.lower().strip()
        distance, nearest = min(
            (edit_distance(normalized, k.lower().strip()), k) for k in known
        )
        expected.append((query, nearest, distance))
    dfs = [
        spark.createDataFrame(zip(names), "name string") for names in (queries, known)
    ]
    assert_same_rows(
        match_nearest_names(dfs[0], "name", dfs[1], block_names).collect(), expected
    )


def test_fit_plane_matches_weighted_least_squares(spark, draw):
    data = [
        (draw.gauss(25, 2), draw.gauss(90, 40), draw.random(), 1.0 + n % 4)
        for n in range(50)
    ]
    x, z, y, weight = np.array(data).T
    sqrt_w = np.sqrt(weight)
    expected = np.linalg.lstsq(
        np.column_stack([sqrt_w, sqrt_w * x, sqrt_w * z]), sqrt_w * y
    )[0]
    df = spark.createDataFrame(data, "x double, z double, y double, weight double")
    assert np.allclose(
        fit_plane(df, [], "x", "z", "y", F.col("weight")).first()[:3], expected
    )


def test_fit_plane_returns_nulls_for_constant_or_collinear_predictors(spark):
    data = [("constant", 0.1, 1.0 * n, 1.0 * n * n) for n in range(7)]
    data += [("collinear", 0.3 * n, 1.0 * n, 2.0 * n) for n in range(7)]
    df = spark.createDataFrame(data, "key string, x double, z double, y double")
    fits_df = fit_plane(
        df, ["key"], "x", "z", "y", F.lit(1), r=correlation(F.col("x"), F.col("y"))
    )
    actual = fits_df.select("key", "intercept", "z_slope", "r").collect()
    assert_same_rows(
        actual, [("constant", None, None, None), ("collinear", None, None, 1.0)]
    )
