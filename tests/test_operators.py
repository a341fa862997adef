"""Test generic operators against brute-force references, covering skew, ties, nulls and cycles."""

import random
import statistics
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallyvane.operators import factorisation
from tallyvane.operators.asof import asof_join
from tallyvane.operators.bootstrap import bootstrap_means
from tallyvane.operators.components import connected_components
from tallyvane.operators.dedup import keep_earliest, keep_latest
from tallyvane.operators.factorisation import factorise
from tallyvane.operators.hierarchy import _roll_up_batch, roll_up
from tallyvane.operators.merge import _merge_by_range, merge
from tallyvane.operators.neighbours import nearest_neighbours
from tallyvane.operators.ranking import (
    median_by_position,
    with_mean_rank,
    with_position,
    with_quintile,
)
from tallyvane.operators.runs import find_value_runs
from tallyvane.operators.sampling import exact_sample
from tallyvane.operators.skew import fan_out_join, skew_join, split_by_group_size
from tests.compare import get_physical_plan, rows


@pytest.fixture(scope="module")
def scores():
    """Return (group, id, value) rows with a hot key, a null key and tied values."""
    choice = random.Random(1).choice
    groups = ["hot"] * 6 + [None, "cold"]
    return [(choice(groups), n, float(choice(range(12)))) for n in range(400)] + [
        ("alone", 400, 1.0)
    ]


@pytest.fixture(scope="module")
def score_frame(spark, scores):
    return spark.createDataFrame(scores, "team string, id bigint, value double")


def group_scores(scores):
    groups = defaultdict(list)
    for group, row_id, value in scores:
        groups[group].append((value, row_id))
    return groups


def test_keep_latest_and_earliest_preserve_whole_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [
            (1, 1, 5, "old"),
            (1, 2, 0, None),
            (2, 7, 1, "b"),
            (2, 8, 0, "a"),
            (2, 8, 0, "a"),
        ],
        "key int, seq int, place int, text string",
    )
    assert rows(keep_latest(df, ["key"], ["seq"])) == [(1, 2, 0, None), (2, 8, 0, "a")]
    assert rows(keep_earliest(df, ["key"], ["place", "seq"])) == [
        (1, 2, 0, None),
        (2, 8, 0, "a"),
    ]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_and_medians_are_independent_of_partitioning(
    score_frame, scores, settings, coalesce
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    ranked = with_position(score_frame, ["team"], [F.desc("value"), "id"])
    groups = group_scores(scores)
    assert rows(ranked, "id", "position", "group_size") == sorted(
        (row_id, position, len(members))
        for members in groups.values()
        for position, (_, row_id) in enumerate(
            sorted(members, key=lambda m: (-m[0], m[1]))
        )
    )
    assert dict(ranked.groupBy("team").agg(median_by_position("value")).collect()) == {
        group: statistics.median(value for value, _ in members)
        for group, members in groups.items()
    }


def test_small_group_leaves_some_quintiles_empty(spark):
    assert rows(with_quintile(spark.range(3), [], ["id"])) == [(0, 1), (1, 2), (2, 4)]


def test_tied_rows_get_mean_rank(score_frame, scores, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pdf = pd.DataFrame(scores, columns=["team", "id", "value"])
    expected = pdf.groupby("team", dropna=False)["value"].rank()
    ranked = with_mean_rank(score_frame, ["team"], "value")
    assert rows(ranked, "id", "mean_rank") == list(zip(pdf["id"], expected))


@pytest.mark.parametrize("max_group_rows", [1000, 100, 0])
def test_value_runs_are_independent_of_group_size_limit(
    spark, scores, settings, max_group_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        (group, row_id, [None, "a", "b"][int(value) % 3])
        for group, row_id, value in scores
    ]
    records += [
        ("steady", n, "a" if 1010 < n < 1900 else None) for n in range(1000, 2000)
    ]
    expected = []
    for members in group_scores(records).values():
        starts = [
            next(run) for _, run in groupby(members, key=lambda member: member[0])
        ]
        for index, (value, row_id) in enumerate(starts):
            previous = (starts[index - 1][0],) if index else None
            next_start = starts[index + 1][1] if index + 1 < len(starts) else None
            expected.append((row_id, (value,), previous, index + 1, next_start))
    df = spark.createDataFrame(records, "team string, id bigint, value string")
    runs = find_value_runs(df, ["team"], "id", ["value"], max_group_rows)
    assert rows(runs, "id", "current", "previous", "run_no", "next_start") == sorted(
        expected
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 10])
def test_split_by_group_size(score_frame, monkeypatch, max_broadcast_keys):
    monkeypatch.setattr(
        "tallyvane.operators.skew.MAX_BROADCAST_KEYS", max_broadcast_keys
    )
    regular, oversized = split_by_group_size(score_frame, ["team"], max_rows=100)
    assert rows(oversized.select("team").distinct()) == [("hot",)]
    assert rows(regular.select("team").distinct()) == [(None,), ("alone",), ("cold",)]
    assert split_by_group_size(score_frame, ["team"])[1] is None


def test_skew_join_triggers_aqe_skew_handling_unlike_plain_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 > 0, 0, id) as key"
    )
    key_counts = facts.groupBy("key").count()
    plain_joined = facts.join(key_counts, "key")
    skew_joined = skew_join(facts, key_counts, ["key"])
    assert plain_joined.toArrow().num_rows == skew_joined.toArrow().num_rows == 60_000
    assert "skew=true" not in get_physical_plan(plain_joined)
    assert "skew=true" in get_physical_plan(skew_joined)


def test_skew_join_matches_null_keys_and_mixed_integer_types(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "key bigint")
    right = spark.createDataFrame([(1, "one"), (None, "none")], "key int, name string")
    assert rows(skew_join(left, right, ["key"], "left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    days = spark.range(2000).selectExpr("id % 10 as company", "id div 10 as day")
    # Company 0 is the hot key: it is on half of the lists, so it produces most of the output rows.
    lists = spark.range(400).selectExpr(
        "id as list", "if(id % 2 = 0, 0, id) as company"
    )
    joined = fan_out_join(days, lists, "company")
    assert rows(joined) == rows(days.join(lists, "company"))
    row_counts = Counter(
        rows(joined.select(F.spark_partition_id(), "company").where("company = 0"))
    )
    assert len(row_counts) > 3 and max(row_counts.values()) < row_counts.total() / 2


def test_asof_join_selects_max_fact_on_or_before_lookup_date(spark):
    facts = spark.createDataFrame(
        [
            (1, 10, 1, "first"),
            (1, 20, 3, None),
            (1, 30, 2, "outranked"),
            (2, 0, 9, "other"),
        ],
        "key int, since int, rank int, note string",
    )
    lookups = spark.createDataFrame(
        [(1, 9), (1, 10), (1, 19), (1, 35), (3, 50)], "key int, day int"
    )
    assert rows(asof_join(lookups, facts, "key", "day", "since", ["rank", "note"])) == [
        (1, 9, None, None),
        (1, 10, 1, "first"),
        (1, 19, 1, "first"),
        (1, 35, 3, None),
        (3, 50, None, None),
    ]


@pytest.mark.parametrize("max_keys", [0, 10])
def test_merge_prefers_staged_row_unless_target_is_newer(spark, monkeypatch, max_keys):
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", max_keys)
    target = spark.createDataFrame(
        [(1, 5), (2, 5), (3, None), (4, 5)], "key int, seq int"
    )
    staged = spark.createDataFrame([(1, 4), (2, 5), (3, 0), (9, 1)], "key int, seq int")
    other_rows = [(2, 5, True), (3, 0, True), (4, 5, False), (9, 1, False)]
    assert rows(merge(target, staged, ["key"])) == [(1, 4, True), *other_rows]
    assert rows(merge(target, staged, ["key"], newest_by="seq")) == [
        (1, 5, False),
        *other_rows,
    ]


@pytest.mark.parametrize("words, shuffled", [(2**20, 1000), (1, 5000)])
def test_large_merge_shuffles_only_candidate_target_rows(
    spark, monkeypatch, words, shuffled
):
    candidate_counts = []

    def merge_spy(target, *args):
        candidate_counts.append(target.count())
        return _merge_by_range(target, *args)

    monkeypatch.setattr("tallyvane.operators.merge._merge_by_range", merge_spy)
    monkeypatch.setattr("tallyvane.operators.merge._FILTER_WORDS", words)
    key_exprs = ["nullif(id div 10, 0) as company", "id % 10 as day"]
    target = spark.range(5000).selectExpr(*key_exprs, "1L as seq")
    staged = spark.range(0, 6000, 50).selectExpr(*key_exprs, "id % 3 as seq")
    expected = rows(merge(target, staged, ["company", "day"], "seq"))
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 0)
    assert rows(merge(target, staged, ["company", "day"], "seq")) == expected
    assert len(expected) == 5020 and candidate_counts == [shuffled]


def with_row_counter(df):
    """Return the instrumented DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_large_merge_does_not_scan_target_for_range_bounds(spark, monkeypatch):
    key_exprs = ["nullif(id div 10, 0) as company", "nullif(id % 10, 0) as day"]
    target = spark.range(500).selectExpr(*key_exprs, "nullif(id % 4, 3) as seq")
    staged = spark.range(0, 600, 25).selectExpr(*key_exprs, "nullif(id % 3, 2) as seq")
    expected = rows(merge(target, staged, ["company", "day"], "seq"))
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 0)
    target, rows_read = with_row_counter(target)
    assert rows(merge(target, staged, ["company", "day"], "seq")) == expected
    assert rows_read.value == 2 * 500


def test_merge_selects_strategy_without_counting_all_staged_rows(spark, monkeypatch):
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 10)
    staged, rows_read = with_row_counter(spark.range(1000, numPartitions=10))
    merged = merge(spark.range(5), staged, ["id"])
    assert rows_read.value <= 100
    assert rows(merged) == [(n, n < 5) for n in range(1000)]


@pytest.mark.parametrize("size, is_shuffled", [(0, False), (10, False), (11, True)])
def test_merge_shuffles_only_above_broadcast_limit(
    spark, monkeypatch, size, is_shuffled
):
    monkeypatch.setattr("tallyvane.operators.skew.MAX_BROADCAST_KEYS", 10)
    target, staged = (
        spark.range(n).selectExpr("nullif(id, 0) as id") for n in (3, size)
    )
    merged = merge(target, staged, ["id"])
    assert ("Window" in get_physical_plan(merged)) == is_shuffled
    expected = [(n or None, n < min(3, size)) for n in range(max(3, size))]
    assert Counter(rows(merged)) == Counter(expected)


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(50)
    sample = rows(exact_sample(df, "id", 5, seed=3))
    assert [row[0] for row in sample] == [1, 2, 3, 4, 5]
    assert len({row[1] for row in sample}) == 5
    assert {row[2] for row in sample} == {50}
    assert (
        rows(exact_sample(df.orderBy(F.desc("id")).repartition(7), "id", 5, seed=3))
        == sample
    )
    assert rows(exact_sample(df, "id", 5, seed=4)) != sample


def test_sample_is_uniform(spark):
    sample = exact_sample(spark.range(10_000), "id", 2_000, seed=0)
    decile_counts = Counter(row_id // 1000 for row_id, in rows(sample, "id"))
    assert all(150 < decile_counts[decile] < 250 for decile in range(10))


@pytest.mark.parametrize("size", [0, 4])
def test_sample_rejects_invalid_size(spark, size):
    with pytest.raises(ValueError):
        exact_sample(spark.range(3), "id", size, seed=0)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100, 300), 200)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(400, 500)]]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (8, None)]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert rows(actual) == [
        (2, 1),
        (3, 1),
        *[(node, 100) for node in range(101, 300)],
        *[(node, 400) for node in [*range(401, 500), 999]],
    ]


def compute_reference_rollup(nodes):
    """Yield the expected rollup rows by traversing each node's ancestors one at a time."""
    parents = {
        n: p for n, p, _ in nodes if p != n and p in {other for other, _, _ in nodes}
    }
    paths = {}
    for node, _, _ in nodes:
        path = [node]
        while path[-1] in parents and len(path) <= len(nodes):
            path.append(parents[path[-1]])
        paths[node] = path if path[-1] not in parents else None
    for node, path in paths.items():
        leaf_values = [
            v
            for n, _, v in nodes
            if n not in parents.values() and node in (paths[n] or [])
        ]
        result = (
            (path[-1], len(path) - 1, sum(leaf_values), len(leaf_values))
            if path
            else [None] * 4
        )
        yield (node, *result)


@pytest.mark.parametrize("max_group_rows", [1000, 10])
def test_rollup_of_deep_wide_and_cyclic_forests(spark, max_group_rows):
    choice = random.Random(3).choice
    forests = {
        "deep": [(n, n - 1, n) for n in range(1, 70)] + [(100, 33, 5), (101, 64, -2)],
        "wide": [(0, None, 1)] + [(n, 0, 2**55 + n) for n in range(1, 40)],
        "cycle": [(1, 2, 1), (2, 3, 1), (3, 1, 1), (4, 3, 2**62), (5, 5, 7), (6, 5, 8)],
        "random": [
            (n, choice([None, *range(45)]), choice(range(-9, 9))) for n in range(40)
        ],
        "stump": [(n, n // 2 or None, 1) for n in range(1, 33)],
        "tangled": [(n, (n + 1) % 6 if n < 6 else n - 1, 2**62) for n in range(20)],
    }
    nodes = spark.createDataFrame(
        [(name, *node) for name, forest in forests.items() for node in forest],
        "forest string, node bigint, parent bigint, value bigint",
    )
    expected = [
        (name, *row)
        for name, forest in forests.items()
        for row in compute_reference_rollup(forest)
    ]
    assert rows(roll_up(nodes, ["forest"], max_group_rows)) == sorted(expected)


@pytest.mark.parametrize("max_group_rows", [1000, 0])
def test_rollup_is_exact_up_to_max_bigint_and_raises_on_overflow(
    spark, settings, max_group_rows
):
    def sum_leaves(*values):
        tree = [(0, 0, None, 0)] + [
            (0, n, 0, value) for n, value in enumerate(values, start=1)
        ]
        nodes = spark.createDataFrame(
            tree, "forest int, node bigint, parent bigint, value bigint"
        )
        return rows(roll_up(nodes, ["forest"], max_group_rows), "node", "leaf_total")[
            0
        ][1]

    settings({"spark.sql.ansi.enabled": "false"})
    assert sum_leaves(2**62, 2**62, -1) == 2**63 - 1
    with pytest.raises(Exception, match=f"{2**63} does not fit a bigint"):
        sum_leaves(2**62, 2**62)


@pytest.mark.parametrize("top_parent", [None, 99])
@pytest.mark.parametrize("length", [1, 3, 4, 6])
def test_join_based_rollup_does_not_stop_early_on_single_chain(
    spark, length, top_parent
):
    chain = [(n, n - 1 if n else top_parent, n + 1) for n in range(length)]
    nodes = spark.createDataFrame(chain, "node bigint, parent bigint, value bigint")
    actual = roll_up(nodes.withColumn("forest", F.lit(0)), ["forest"], max_group_rows=0)
    assert rows(actual.drop("forest")) == list(compute_reference_rollup(chain))


def collect_neighbours(spark, points, **options):
    feature_cols = [f"x{axis}" for axis in range(points.shape[1])]
    pdf = pd.DataFrame(points, columns=feature_cols).reset_index(names="id")
    neighbours = nearest_neighbours(
        spark.createDataFrame(pdf), "id", feature_cols, 5, **options
    )
    return neighbours.toPandas().sort_values(["id", "neighbour_rank"])


def test_nearest_neighbours_have_high_recall_despite_many_duplicates(spark):
    unique_points = np.random.default_rng(4).normal(0.2, 0.15, (6000, 9)).clip(-1, 1)
    points = np.vstack([unique_points, np.full((3000, 9), 0.2)])
    actual = collect_neighbours(spark, points)
    assert actual["neighbour_rank"].tolist() == [1, 2, 3, 4, 5] * len(points)
    assert (actual["id"] != actual["neighbour"]).all()
    assert not actual.duplicated(["id", "neighbour"]).any()
    true_distance = np.linalg.norm(
        points[actual["id"]] - points[actual["neighbour"]], axis=1
    )
    np.testing.assert_allclose(actual["distance"], true_distance)
    distances = actual["distance"].to_numpy().reshape(-1, 5)
    kth_distances = [
        np.sort(np.linalg.norm(points - p, axis=1))[5] for p in unique_points[:500]
    ]
    assert (distances[:500] <= np.array(kth_distances)[:, None] + 1e-12).mean() > 0.95
    assert (distances[6000:] == 0).all()


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_return_all_pairs_for_fewer_than_k_points(spark, count):
    actual = collect_neighbours(spark, np.linspace(-1, 1, 2 * count).reshape(count, 2))
    assert len(actual) == count * (count - 1)


def test_factorisation_predicts_held_out_cells(spark):
    rng = np.random.default_rng(6)
    matrix = rng.normal(1, 1, (200, 2)) @ rng.normal(size=(2, 60))
    observed = rng.random(matrix.shape) < 0.6
    observed[0] = np.arange(60) == 0
    row, col = np.nonzero(observed)
    cells = pd.DataFrame(
        {"row": row, "column": np.int32(7 * col - 20), "value": matrix[observed]}
    )
    fit = factorise(spark.createDataFrame(cells), rank=2, seed=0, ridge=0.01)
    factors = np.array([factors for _, factors in rows(fit.columns)])
    for values, mask in zip(matrix[1:], observed[1:]):
        loadings = np.linalg.lstsq(factors[mask], values[mask])[0]
        np.testing.assert_allclose(factors[~mask] @ loadings, values[~mask], atol=0.02)
    actual = fit.cells.toPandas()
    assert len(actual) == observed.sum()
    np.testing.assert_allclose(actual["fitted"], actual["value"], atol=0.05)


def test_factorisation_raises_when_not_converged(spark):
    cells = spark.range(400).selectExpr(
        "id div 20 as row", "id % 20 as column", "sin(id) as value"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        factorise(cells, rank=2, seed=0, tolerance=1e-12, max_passes=2)


def test_factorisation_refits_only_unconverged_rows(monkeypatch):
    batch_sizes = []
    original_solve = factorisation._solve

    def solve_spy(equations, ridge):
        batch_sizes.append(len(equations))
        return original_solve(equations, ridge)

    monkeypatch.setattr(factorisation, "_solve", solve_spy)
    values = np.ones((100, 9))
    values[0, :4] = 200
    model = factorisation._Model(
        np.arange(9), np.ones((9, 1)), ridge=0.01, tolerance=1e-4
    )
    loadings, _, _ = model._fit_rows(
        np.full(100, 9), np.tile(np.arange(9), 100), values.ravel()
    )
    assert (
        batch_sizes[:2] == [100, 100]
        and len(batch_sizes) > 10
        and set(batch_sizes[2:]) == {1}
    )
    np.testing.assert_allclose(
        loadings[0, ::9], [17 / 5.01, *[9 / 9.01] * 99], atol=0.01
    )


def test_factorisation_is_independent_of_block_partitioning(spark):
    cells = spark.range(300_000).selectExpr(
        "id div 500 as row",
        "id % 500 as column",
        "sin(id % 500) * (2 + cos(id div 500)) as value",
    )
    single_partition = cells.repartition(1, "row")
    multi_partition = cells.repartition(7, "row")
    assert factorisation._build_blocks(single_partition).count() == 3
    first, second = (
        factorise(df, rank=1, seed=0, tolerance=0.01).cells.toPandas()
        for df in (single_partition, multi_partition)
    )
    assert len(first) == 300_000
    key = ["row", "column"]
    np.testing.assert_allclose(
        first.sort_values(key), second.sort_values(key), atol=1e-9
    )


def test_task_functions_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tallyvane'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(_roll_up_batch)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_bootstrap_over_many_blocks_matches_theory(spark):
    values = np.random.default_rng(5).exponential(size=500)
    teams = ["skewed"] * 500 + ["ones"] * 150
    df = spark.createDataFrame(
        pd.DataFrame({"team": teams, "value": [*values, *[1] * 150]})
    )

    def collect_means(source):
        means = bootstrap_means(
            source, ["team"], "value", 2000, seed=1, block_rows=64
        ).toPandas()
        return means.pivot(index="resample", columns="team", values="mean")

    actual = collect_means(df)
    # The mean of ones is 1 only if every resample draws exactly as many rows as the group has.
    assert (actual["ones"] == 1).all()
    assert actual["skewed"][0] == pytest.approx(values.mean())
    assert actual["skewed"][1:].mean() == pytest.approx(values.mean(), abs=0.005)
    assert actual["skewed"][1:].std() == pytest.approx(
        values.std() / 500**0.5, rel=0.06
    )
    pd.testing.assert_frame_equal(collect_means(df.repartition(5)), actual)
