"""Tests that sliced windows and skew-resistant joins match native Spark results and keep partitions balanced."""

import bisect
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, largest_task_share
from tickvol.operators.ordered import (
    max_of,
    min_of,
    sum_of,
    with_mean_rank,
    with_mean_ranks,
    with_offsets,
    with_previous,
    with_running,
    with_totals,
)
from tickvol.operators.skew import many_to_many_join, repeat_rows, salted_join
from tickvol.operators.slicing import (
    DUPLICATE_COUNT,
    ROWS_PER_SLICE_SETTING,
    SLICE,
    Slicing,
    with_count_below,
)
from tickvol.workspace import create_small_df

SCHEMA = "name string, id bigint, value double"


def ordered_group_window():
    return Window.partitionBy("name").orderBy("id")


@pytest.fixture(autouse=True, scope="module")
def many_slices(spark):
    spark.conf.set(ROWS_PER_SLICE_SETTING, "300")
    yield
    spark.conf.unset(ROWS_PER_SLICE_SETTING)


@pytest.fixture(scope="module")
def distinct_rows(spark):
    """Return a skewed DataFrame of distinct rows, about half of which share one hot key."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", f"g{rng.randrange(50)}"]),
            n,
            rng.choice([None, rng.random()]),
        )
        for n in range(4000)
    ]
    return create_small_df(spark, rng.sample(rows, len(rows)), SCHEMA)


@pytest.fixture(scope="module")
def with_copies(spark, distinct_rows):
    """Return a DataFrame in which a third of the rows are duplicates of a single row."""
    rows = distinct_rows.collect()
    rows += (
        rows[:200]
        + [next(row for row in rows if row.name == "hot" and row.value)] * 2100
    )
    return create_small_df(spark, random.Random(4).sample(rows, len(rows)), SCHEMA)


@pytest.mark.parametrize("keep_copies", [False, True])
def test_with_previous_matches_native_lag(with_copies, keep_copies):
    df = with_copies if keep_copies else with_copies.distinct()
    lagged_df = with_previous(
        with_copies, ["name"], ["id"], ["value"], keep_copies=keep_copies
    )
    assert_same_rows(
        lagged_df.drop(SLICE),
        df.withColumn("prev_value", F.lag("value").over(ordered_group_window())),
    )


def test_hot_keys_and_duplicates_do_not_skew_partitions(with_copies):
    assert (
        largest_task_share(with_previous(with_copies, ["name"], ["id"], ["value"]))
        < 0.15
    )
    assert (
        largest_task_share(
            with_running(with_copies, ["name"], ["id"], {"n": sum_of(DUPLICATE_COUNT)})
        )
        < 0.15
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(-4, 4)), max_size=14))
def test_with_previous_handles_small_inputs(spark, keys):
    rows = sorted((name, row_id, float(row_id)) for name, row_id in keys)
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for row, prev in zip(rows, [(None,) * 3, *rows])
    ]
    lagged_df = with_previous(
        create_small_df(spark, rows[::-1], SCHEMA),
        ["name"],
        ["id"],
        ["value"],
        keep_copies=True,
    )
    assert_same_rows(lagged_df.drop(SLICE), expected)


def test_running_aggregates_match_native_window(distinct_rows):
    running_aggs = {
        "sum": sum_of("value"),
        "low": min_of("value"),
        "high": max_of("value"),
    }
    result_df = with_running(
        distinct_rows, ["name"], ["id"], running_aggs, {"all": sum_of("value")}
    )
    preceding_window = ordered_group_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = distinct_rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.min("value").over(preceding_window),
        F.max("value").over(preceding_window),
        F.sum("value").over(Window.partitionBy("name")),
    )
    assert_same_rows(result_df.drop(SLICE, DUPLICATE_COUNT), expected_df)


def test_duplicate_counts_sum_to_group_size(with_copies):
    counts_df = with_running(
        with_copies, ["name"], ["id"], {}, {"n": sum_of(DUPLICATE_COUNT)}
    )
    assert_same_rows(
        counts_df.select("name", "n").distinct(), with_copies.groupBy("name").count()
    )


def test_with_totals_chains_after_with_previous(with_copies):
    lagged_df = with_previous(with_copies, ["name"], ["id"], [], keep_copies=True)
    expected_df = with_copies.withColumn(
        "all", F.sum("value").over(Window.partitionBy("name"))
    )
    assert_same_rows(
        with_totals(lagged_df, ["name"], {"all": sum_of("value")}).drop(SLICE),
        expected_df,
    )


def test_tied_rows_share_mean_rank_across_slices(distinct_rows):
    df = distinct_rows.withColumn("value", F.zeroifnull(F.round("value", 2)))
    ranked_pdf = with_mean_rank(df, ["name"], "value", ["id"], "rank").toPandas()
    assert (
        ranked_pdf["rank"].tolist()
        == ranked_pdf.groupby("name")["value"].rank().tolist()
    )


@pytest.mark.parametrize(
    "value",
    ["1D", "double(id % 3)", "if(id % 2 = 0, 0D, -0D)", "double(id) / (id % 2 + 1)"],
)
def test_mean_rank_handles_duplicates_and_ties_spanning_entire_slices(
    distinct_rows, value
):
    df = distinct_rows.union(distinct_rows.where("id % 5 = 0")).withColumn(
        "value", F.expr(value)
    )
    ranked_df = with_mean_rank(df, ["name"], "value", ["id"], "rank")
    ranked_pdf = ranked_df.toPandas()
    assert (
        ranked_pdf["rank"].tolist()
        == ranked_pdf.groupby("name")["value"].rank().tolist()
    )
    assert len(ranked_pdf) == 4800 and largest_task_share(ranked_df) < 0.2


def test_mean_ranks_apply_per_rank_filters_across_slices(distinct_rows):
    df = distinct_rows.withColumn("value", F.zeroifnull(F.round("value", 2)))
    filters = {
        "hot_rank": F.expr("name = 'hot'"),
        "odd_rank": F.expr("nullif(id % 2, 0) = 1"),
        "no_rank": F.lit(False),
    }
    ranked_pdf = with_mean_ranks(df, [], "value", ["id"], filters).toPandas()
    assert ranked_pdf["hot_rank"].equals(
        ranked_pdf["value"].where(ranked_pdf["name"] == "hot").rank()
    )
    assert ranked_pdf["odd_rank"].equals(
        ranked_pdf["value"].where(ranked_pdf["id"] % 2 == 1).rank()
    )
    assert ranked_pdf["no_rank"].isna().all()


def test_offsets_are_global_prefix_sums(distinct_rows):
    offsets_df, total = with_offsets(distinct_rows, ["id"], "id")
    assert total == sum(range(4000))
    assert dict(offsets_df.select("id", "offset").collect()) == {
        n: n * (n - 1) // 2 for n in range(4000)
    }


@pytest.mark.parametrize("n_bounds", [0, 1, 7, 8, 1000])
def test_with_count_below_matches_bisect_left(spark, n_bounds):
    bounds = sorted(random.Random(n_bounds).choices(range(500), k=n_bounds))
    counts_df = with_count_below(spark.range(-1, 502), "n", F.col("id"), bounds)
    assert dict(counts_df.collect()) == {
        value: bisect.bisect_left(bounds, value) for value in range(-1, 502)
    }


def test_slice_count_scales_with_row_count(spark):
    assert Slicing.measure(spark.range(300_000), ["id"]).n_slices == 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, with_copies, how):
    right_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("g1", 3), (None, 4), ("absent", 5)],
        "name string, tag int",
    )
    assert_same_rows(
        salted_join(with_copies, right_df, ["name"], how),
        with_copies.join(right_df, "name", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, with_copies):
    right_df = with_copies.select("name").distinct().hint("shuffle_merge")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert largest_task_share(with_copies.join(right_df, "name")) > 0.6
        assert largest_task_share(salted_join(with_copies, right_df, ["name"])) < 0.35
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_many_to_many_join_handles_skew_on_both_sides(spark):
    left_df = spark.range(400).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id AS a"
    )
    right_df = spark.range(400).selectExpr(
        "int(if(id % 2 = 0, id % 4, id % 70)) AS key", "id % 7 AS b"
    )
    assert (
        Slicing.measure(left_df, ["key"]).crowded
        and Slicing.measure(right_df, ["key"]).crowded
    )
    assert_same_rows(
        many_to_many_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_repeat_rows_emits_all_copies_across_balanced_partitions(spark):
    counts_df = create_small_df(
        spark, [("none", 0), ("few", 3), ("many", 70_001)], "name string, n bigint"
    )
    repeated_df = repeat_rows(counts_df, "n", ["name"])
    summary_df = repeated_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    )
    assert_same_rows(summary_df, [("few", 3, 3, 2), ("many", 70_001, 70_001, 70_000)])
    assert largest_task_share(repeated_df) < 0.3
