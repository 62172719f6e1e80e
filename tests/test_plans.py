"""Check that physical plans scale to large datasets."""

import re

import pytest

from tests.support import measure_row_io
from tickvol.operators import microstructure, splits, ticks
from tickvol.operators.features import book_features
from tickvol.plans.dataset import Dataset
from tickvol.sources.readers import read_book


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def data(spark, medium):
    return Dataset(spark, medium)


@pytest.mark.parametrize(
    "operator",
    [
        book_features,
        microstructure.liquidity_features,
        microstructure.jump_features,
        ticks.tick_log_returns,
    ],
)
def test_ticks_are_scanned_and_shuffled_once_and_stay_in_the_jvm(
    data, plan_of, operator
):
    plan = plan_of(operator(data.read("book_train")))
    window_subplan = plan[plan.rindex("Window") :]
    assert plan.count("FileScan") == window_subplan.count("Exchange") == 1
    assert not re.search("Python|Pandas|SinglePartition|NestedLoop|Cartesian", plan)


def test_book_is_read_at_most_twice(spark, large):
    book = Dataset(spark, large).read("book_train")
    assert (
        measure_row_io(spark, lambda: book_features(book).collect()).read
        <= 2 * book.count()
    )


def test_ticks_with_volatility_shuffles_once(spark, large):
    book = Dataset(spark, large).read("book_train")
    row_io = measure_row_io(
        spark,
        lambda: ticks.ticks_with_volatility(book)
        .write.format("noop")
        .mode("append")
        .save(),
    )
    assert row_io.shuffled < 1.1 * book.count()


def test_unused_book_level_columns_are_pruned(data, plan_of):
    plan = plan_of(book_features(data.read("book_train")).select("row_id", "vol"))
    assert "bid_price1" in plan and "bid_price2" not in plan


def test_stock_filter_is_pushed_below_window_and_prunes_partitions(
    spark, data, plan_of, tmp_path
):
    data.read("book_train").write.partitionBy("stock_id").parquet(
        str(tmp_path / "book")
    )
    plan = plan_of(
        book_features(read_book(spark, str(tmp_path / "book"))).where("stock_id = 0")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*stock_id#\d+L = 0", plan)


@pytest.mark.parametrize(
    "split", [splits.holdout_split, splits.shuffle_split, splits.kfold_split]
)
def test_applying_random_split_does_not_shuffle(data, plan_of, split):
    assert "Exchange" not in plan_of(split(data.training()))
