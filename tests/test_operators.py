"""Test the generic operators against brute-force reference results."""

import random
from datetime import date, timedelta
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, spark_partition_id

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.overlaps import find_similar_sets
from tallyhouse.operators.pairs import join_in_blocks
from tallyhouse.operators.periods import join_periods, find_overlapping_periods
from tallyhouse.operators.ranking import (
    range_partition_id,
    ranked,
    with_least_so_far,
    with_running_counts,
)
from tallyhouse.operators.rows import (
    MAX_ID_RANGES,
    build_id_range_predicate,
    update_by_key,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table


def make_df(spark, columns, rows):
    return spark.createDataFrame(pa.Table.from_pylist(table(columns, *rows)))


@pytest.fixture(scope="module")
def skewed(at_scale):
    """Return a skewed DataFrame: a third of the rows have key 0, a third a null key, and the rest form small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id DIV 10 END AS key"
    return at_scale.range(0, 18_000, numPartitions=5).selectExpr(
        "id", key_expr, "id % 7 - 2 AS value"
    )


def test_ranked_computes_row_numbers_and_running_sums_across_partitions(skewed):
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: (-row[2], row[0]))
    sums = list(accumulate(row[2] for row in sorted_rows))
    expected = [
        (*row, i + 1, len(sorted_rows), sums[i], sums[-1])
        for i, row in enumerate(sorted_rows)
    ]
    assert_same_rows(
        collect_rows(ranked(skewed, [desc("value"), "id"], sums=["value"])), expected
    )


def test_range_partition_id_preserves_key_order_and_splits_hot_timestamps(skewed):
    events_df = skewed.selectExpr(
        "timestampadd(MICROSECOND, -key, TIMESTAMP_NTZ '2024-03-10 02:30:00') AS at",
        "id",
    )
    result_df = events_df.withColumn("number", range_partition_id(events_df))
    range_ids = [
        range_id for *_, range_id in collect_rows(result_df.orderBy("at", "id"))
    ]
    assert (
        range_ids == sorted(range_ids)
        and max(map(range_ids.count, set(range_ids))) < len(range_ids) / 10
    )
    assert (
        "json" not in get_physical_plan(result_df).lower()
    ), "the bounds are parsed for every row"


@pytest.mark.parametrize("sampled", ["TRUE", "id < 100", "FALSE"])
def test_running_counts_are_exact_regardless_of_sampled_range_bounds(skewed, sampled):
    range_id = range_partition_id(skewed.filter(sampled).select("key", "id"))
    counts_df, totals = with_running_counts(
        skewed, ["key", "id"], range_id, {"place": "1", "units": "value + 2"}
    )
    sorted_rows = collect_rows(skewed.orderBy("key", "id"))
    units = list(accumulate(value + 2 for *_, value in sorted_rows))
    assert_same_rows(
        collect_rows(counts_df),
        [(*row, i + 1, units[i]) for i, row in enumerate(sorted_rows)],
    )
    assert totals == {
        "place": len(sorted_rows),
        "units": units[-1],
    } and "Exchange" not in get_physical_plan(counts_df)
    assert with_running_counts(
        skewed.limit(0), ["key", "id"], range_id, {"place": "1"}
    )[1] == {"place": 0}


def test_running_smallest_values_keep_ties_and_skip_nulls(spark):
    rng = random.Random(0)
    series = [
        [rng.choice([None, rng.randrange(12)]) for _ in range(25)] for _ in range(40)
    ] + [range(25, 0, -1)]
    rows = [
        (key, i, value)
        for key, values in enumerate(series)
        for i, value in enumerate(values)
    ]
    result_df = with_least_so_far(
        make_df(spark, "key at value", rows),
        "value",
        3,
        Window.partitionBy("key").orderBy("at"),
    )
    expected = [
        (key, i, sorted(n for n in series[key][: i + 1] if n is not None)[:3])
        for key, i, _ in rows
    ]
    assert_same_rows(collect_rows(result_df, "key at least_so_far"), expected)


def test_id_range_predicate_covers_all_ids_and_excludes_gaps_around_outliers(spark):
    ids = [-(2**63), 7, *range(500_000, 501_000, 3), 2**63 - 1]
    df = spark.sql(
        f"SELECT explode(array({', '.join(f'{value}L' for value in ids)}, NULL)) AS id"
    )
    predicate = build_id_range_predicate(df, "id")
    assert (
        df.filter(predicate).count() == len(ids)
        and spark.range(10**6).filter(predicate).count() <= 1001
    )
    sparse_df = spark.range(0, 10**6, 997)
    assert build_id_range_predicate(sparse_df, "id").count(">=") == MAX_ID_RANGES
    assert (
        sparse_df.filter(build_id_range_predicate(sparse_df, "id")).count()
        == sparse_df.count()
    )
    assert build_id_range_predicate(df.limit(0), "id") == "FALSE"


def test_join_in_blocks_distributes_large_group_across_tasks(spark):
    df = spark.range(2003).selectExpr(
        "id", "id < 2000 AS big", "if(id < 2000, 2000, 3) AS size"
    )
    pairs_df = join_in_blocks(
        df, df.withColumnRenamed("id", "other"), ["big"], size="size", spread_by="id"
    )
    rows_per_task = [
        count
        for _, count in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(rows_per_task) == 2000**2 + 3**2
        and max(rows_per_task) < sum(rows_per_task) / 3
    )


def test_hot_key_ranks_and_totals_match_plain_window(skewed):
    skew_aware = Groups.of(skewed, "key")
    plain = Groups(("key",))
    assert len(skew_aware.hot) == 2
    assert_same_rows(
        *(
            collect_rows(groups.ranked(skewed, ["value", "id"], sums=["value"]))
            for groups in (skew_aware, plain)
        )
    )
    assert_same_rows(
        *(
            collect_rows(groups.with_totals(skewed, low="min(id)", size="count(*)"))
            for groups in (skew_aware, plain)
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, how):
    totals_df = skewed.filter("key % 2 = 0").groupBy(col("key").cast("int")).count()
    salted_df = Groups.of(skewed, "key").lookup(skewed, totals_df, "id", how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(totals_df, "key", how))
    )


def test_repeated_lookup_matches_plain_join_with_and_without_hot_keys(skewed):
    totals_df = skewed.filter("key % 2 = 0").groupBy("key").count()
    for groups in (Groups.of(skewed, "key"), Groups(("key",))):
        with groups.repeated_lookup(skewed, "id") as lookup:
            assert_same_rows(
                collect_rows(lookup(totals_df)),
                collect_rows(skewed.join(totals_df, "key")),
            )


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not Groups.of(spark.range(200_000).selectExpr("id % 40 AS key"), "key").hot


def test_update_by_key_can_set_null_and_preserves_unmatched_rows(spark):
    target_df = make_df(
        spark, "note id value", [("a", 1, 10), ("b", 2, 20), ("c", 3, 30)]
    )
    updates_df = make_df(spark, "id value", [(1, None), (3, 33), (4, 44)])
    assert sorted(collect_rows(update_by_key(target_df, updates_df, "id"))) == [
        ("a", 1, None),
        ("b", 2, 20),
        ("c", 3, 33),
    ]


def random_periods():
    rng = random.Random(3)
    starts = [date(2024, 1, 1) + timedelta(rng.randint(0, 90)) for _ in range(60)]
    spans = [(start, start + timedelta(rng.randint(-3, 40))) for start in starts]
    spans += [
        (date(1900, 1, 1), date(9999, 12, 31)),
        (date(1950, 1, 1), date(1950, 1, 2)),
    ]
    return [
        (period_id, period_id % 2, start, end)
        for period_id, (start, end) in enumerate(spans)
    ]


def test_join_periods_matches_exactly_the_periods_containing_each_date(spark):
    periods = random_periods()
    days = [
        date(1950, 1, 2),
        date(1950, 1, 3),
        date(3000, 1, 1),
        *(date(2024, 1, 1) + timedelta(n) for n in range(140)),
    ]
    events = [(key, day) for key in (0, 1) for day in days]
    joined_df = join_periods(
        make_df(spark, "key day", events),
        make_df(spark, "id key start_date end_date", periods),
        ["key"],
        "day",
    )
    expected = [
        (day, period_id)
        for key, day in events
        for period_id, period_key, start, end in periods
        if period_key == key and start <= day <= end
    ]
    assert_same_rows(collect_rows(joined_df, "day id"), expected)


def test_find_overlapping_periods_returns_each_pair_once(spark):
    periods = random_periods()
    pairs = [
        (a[1], a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(periods, 2)
        if a[1] == b[1]
    ]
    overlaps_df = find_overlapping_periods(
        make_df(spark, "id key start_date end_date", periods), ["key"], "id"
    )
    assert_same_rows(
        collect_rows(overlaps_df), [pair for pair in pairs if pair[3] <= pair[4]]
    )


def test_connected_components_handles_long_chain_star_and_ring_graphs(spark):
    chain = range(-5, 5000)
    star = range(7000, 7200)
    ring = range(8000, 8007)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (star[-1], node) for node in star
    ]
    edges += [(node, ring[i - 1]) for i, node in enumerate(ring)] * 2 + [(9999, 9999)]
    expected = [
        (node, nodes[0], len(nodes)) for nodes in (chain, star, ring) for node in nodes
    ]
    assert_same_rows(
        collect_rows(connected_components(make_df(spark, "a b", edges))), expected
    )


@pytest.mark.parametrize(
    ("min_shared", "widespread_above"), [(1, 1), (1, 5), (4, 5), (1, 100)]
)
def test_find_similar_sets_is_exact_for_any_frequency_threshold(
    spark, min_shared, widespread_above
):
    rng = random.Random(5)
    sets = {
        set_id: {0, *(int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 25)))}
        for set_id in range(60)
    }
    expected = [
        (
            id_a,
            id_b,
            len(set_a),
            len(set_b),
            len(set_a & set_b),
            len(set_a & set_b) / len(set_a | set_b),
        )
        for (id_a, set_a), (id_b, set_b) in combinations(sets.items(), 2)
        if min(len(set_a), len(set_b)) >= 4
        and 10 * len(set_a & set_b) >= max(10 * min_shared, 3 * len(set_a | set_b))
    ]
    members_df = make_df(
        spark,
        "set_id element",
        [(set_id, element) for set_id in sets for element in sets[set_id]],
    )
    assert expected
    assert_same_rows(
        collect_rows(
            find_similar_sets(members_df, 0.3, 4, min_shared, widespread_above)
        ),
        expected,
    )


def test_elements_common_to_all_sets_do_not_cause_join_explosion(spark):
    """Sets 2n and 2n + 1 are equal. Self-joining all 50,000 on their three common elements would be far too slow."""
    elements_expr = "explode(concat(array(-1L, -2L, -3L), sequence(id DIV 2 * 17, id DIV 2 * 17 + 16))) AS element"
    pairs_df = find_similar_sets(
        spark.range(50_000).selectExpr("id AS set_id", elements_expr), 0.15, min_size=20
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [(set_id, set_id + 1, 20, 20, 20, 1.0) for set_id in range(0, 50_000, 2)],
    )
