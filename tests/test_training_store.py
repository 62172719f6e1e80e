"""Tests for training sets joined from co-partitioned (sharded) tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, measure_row_io
from tickvol.jobs import boosted, prepare
from tickvol.jobs.runs import TrainingInputs
from tickvol.operators.training_store import TrainingStore
from tickvol.plans import sql
from tickvol.plans.dataset import Dataset
from tickvol.sources.sharded import read_sharded, write_sharded


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("it") / "analyst's store")
    prepare.build_training_store(spark, Dataset(spark, small).inputs, path)
    return path


def test_new_session_joins_store_without_shuffle(spark, small, store):
    training_df = TrainingStore(spark.newSession(), store).weighted_training_set()
    assert_matches_sql(training_df, small, sql.statement("weighted_training_set"))
    plan = training_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan and "SortMergeJoin" in plan and "Bucketed: true" in plan
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_training_from_store_matches_training_from_raw_inputs(
    spark, small, store, tmp_path
):
    sources = TrainingInputs(training_store=store), Dataset(spark, small).inputs
    runs = [
        boosted.fit_stumps(spark, inputs, f"{tmp_path}/{index}", 5)
        for index, inputs in enumerate(sources)
    ]
    assert_same_rows(*runs)
    with pytest.raises(ValueError, match="local_vol"):
        boosted.train_wide_boosted(spark, sources[0], f"{tmp_path}/wide")


def test_relabel_is_atomic_and_rewrites_only_labels(spark, tmp_path):
    buckets_df = spark.range(30_000).selectExpr(
        "id % 100 AS stock_id", "id div 100 AS time_id"
    )
    hot_key_df = spark.range(15_000).selectExpr("0L AS stock_id", "0L AS time_id")
    labels_df = buckets_df.withColumn("target", F.lit(1.0))
    store = TrainingStore.create(
        buckets_df.withColumn("vol", F.lit(0.5)),
        buckets_df.union(hot_key_df),
        labels_df,
        f"{tmp_path}/s",
    )

    with pytest.raises(Exception, match="lost"):
        store.relabel(
            labels_df.withColumn(
                "target", F.expr("if(time_id = 7, raise_error('lost'), 9D)")
            )
        )
    assert store.weighted_training_set().where("target = 1").count() == 30_000
    row_io = measure_row_io(
        spark, lambda: store.relabel(hot_key_df.withColumn("target", F.lit(2.0)))
    )
    assert_same_rows(store.weighted_training_set(), [(0, 0, 0.5, 2.0, 15_001 * 15_000)])
    assert row_io.shuffled < 100 and row_io.written == 1


def test_sharded_table_has_one_file_per_shard_and_rejects_overwrite(spark, tmp_path):
    write_sharded(spark.range(1000), f"{tmp_path}/table", ["id"], 5)
    assert len(read_sharded(spark, f"{tmp_path}/table").inputFiles()) == 5
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), spark.range(1000))
    with pytest.raises(FileExistsError):
        write_sharded(spark.range(1), f"{tmp_path}/table", ["id"], 5)
