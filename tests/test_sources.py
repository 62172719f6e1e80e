import json
import math
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, measure_row_io
from tickvol import workspace
from tickvol.jobs import prepare
from tickvol.operators.features import book_features
from tickvol.operators.quality import book_quality_report
from tickvol.plans.dataset import Dataset
from tickvol.sources import files, schemas, stored_table
from tickvol.sources.id_ranges import MAX_RANGES, IdRanges
from tickvol.sources.readers import read_book, read_stock_folders, read_targets
from tickvol.sources.schemas import SchemaError
from tickvol.sources.stored_table import StoredTable
from tickvol.workspace import create_small_df


@pytest.fixture
def raw_folders(tmp_path):
    """Write stock partitions in the vendor format: narrow types, with row order in place of a tick id."""
    for stock_id, prices in {3: [1.0, 4.0, 2.0], 8: [1.0, 1.0, 1.0]}.items():
        columns = {
            "time_id": pa.array([5] * 3, pa.int16()),
            "seconds_in_bucket": pa.array([0] * 3, pa.int64()),
        }
        columns |= {
            name: pa.array(prices, pa.float32()) for name in schemas.PRICE_COLUMNS
        }
        columns |= {
            name: pa.array([1] * 3, pa.uint32()) for name in schemas.SIZE_COLUMNS
        }
        (tmp_path / f"book/stock_id={stock_id}").mkdir(parents=True)
        pq.write_table(
            pa.table(columns), tmp_path / f"book/stock_id={stock_id}/ticks.parquet"
        )
    return str(tmp_path / "book")


def make_id_value_df(spark, *rows):
    return create_small_df(spark, rows, "id bigint, value string")


def test_stock_folders_are_read_in_row_order(spark, raw_folders):
    book = read_book(spark, raw_folders)
    assert book.schema.simpleString() == schemas.BOOK.simpleString()
    assert_same_rows(
        book_features(book).select("row_id", "vol"),
        [("3-5", math.sqrt(5) * math.log(2)), ("8-5", 0.0)],
    )


def test_stock_folders_are_read_once_per_list_entry(spark, raw_folders):
    book = read_stock_folders(spark, [f"{raw_folders}/stock_id=8"] * 2)
    assert_same_rows(book.groupBy("stock_id").count(), [(8, 6)])
    with pytest.raises(ValueError, match="stock_id=N"):
        read_stock_folders(spark, [raw_folders])


def test_duplicate_folder_produces_duplicate_feature_rows(spark, raw_folders, tmp_path):
    folders = [f"{raw_folders}/stock_id={stock_id}" for stock_id in (8, 3, 8)]
    features = prepare.build_folder_features(spark, folders, str(tmp_path / "features"))
    assert_same_rows(
        features.select("row_id", "vol"),
        [("3-5", math.sqrt(5) * math.log(2)), *[("8-5", 0.0)] * 2],
    )


@pytest.mark.parametrize("name", ["book", "other place é", "third"])
def test_sorted_stock_across_multiple_files_has_no_late_ticks(spark, tmp_path, name):
    (tmp_path / name / "stock_id=1").mkdir(parents=True)
    for part in range(4):
        columns = {"time_id": [part] * 9, "seconds_in_bucket": range(9)}
        columns |= dict.fromkeys(schemas.QUOTE_COLUMNS, [1] * 9)
        pq.write_table(
            pa.table(columns), tmp_path / name / f"stock_id=1/part-{part}.parquet"
        )
    assert (
        book_quality_report(read_book(spark, str(tmp_path / name))).first().n_late == 0
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda book: book.drop("ask_size2"), "lacks the required column.*ask_size2"),
        (
            lambda book: book.withColumn("bid_price1", F.lit("1.0")),
            "bid_price1 is string, not double",
        ),
    ],
)
def test_read_book_rejects_invalid_schema(spark, small, tmp_path, damage, complaint):
    damage(read_book(spark, f"{small}/book_train.parquet")).write.parquet(
        str(tmp_path / "book")
    )
    with pytest.raises(SchemaError, match=complaint):
        read_book(spark, str(tmp_path / "book"))


def test_csv_labels_are_matched_by_column_name(spark, tmp_path):
    (tmp_path / "labels.csv").write_text(
        '\ufefftarget,note,time_id,stock_id\n3e-4,a,5,1\n,b,6.0,"2"\n0.5,c,,3\n'
    )
    expected = [(1, 5, 0.0003), (2, 6, None), (3, None, 0.5)]
    assert_same_rows(read_targets(spark, str(tmp_path / "labels.csv")), expected)
    assert_same_rows(read_targets(spark, str(tmp_path)), expected)


def test_csv_files_in_one_folder_can_differ_in_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("stock_id,time_id,target\n1,5,0.1\n")
    (tmp_path / "b b.csv").write_text("target,time_id,stock_id\n0.2,6,2\n")
    (tmp_path / "empty.csv").write_text("")
    assert_same_rows(read_targets(spark, str(tmp_path)), [(1, 5, 0.1), (2, 6, 0.2)])


def test_csv_labels_missing_required_column_are_rejected(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("stock_id,time_id\n1,5\n")
    with pytest.raises(SchemaError, match="target"):
        read_targets(spark, str(tmp_path / "labels.csv"))


def test_write_json_emits_strict_json_and_never_overwrites(spark, tmp_path):
    path = tmp_path / "run/metrics.json"
    files.write_json(spark, str(path), {"all": [0.1, math.inf]})
    with pytest.raises(FileExistsError):
        files.write_json(spark, str(path), {})
    assert json.loads(path.read_text()) == {"all": [0.1, "Infinity"]}


def test_upserts_replace_by_key_and_preserve_earlier_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_TIER", 3)
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.upsert(make_id_value_df(spark, (1, "a"), (2, "a")))
    first_snapshot = table.read()
    for batch_id, rows in enumerate(
        [[(2, "b"), (3, "b")], [(3, "c")], [(4, "d")], [(2, None)]]
    ):
        table.upsert(make_id_value_df(spark, *rows), position=batch_id)

    reopened = StoredTable(spark, str(tmp_path))
    expected = [(1, "a"), (2, None), (3, "c"), (4, "d")]
    assert (reopened.version, reopened.position) == (5, 3)
    assert_same_rows(reopened.read(), expected)
    assert_same_rows(reopened.read(since_version=4), [(2, None)])
    reopened.compact()
    assert_same_rows(reopened.read(), expected)
    assert len(reopened.unused_folders()) == 5 + 1
    assert_same_rows(first_snapshot, [(1, "a"), (2, "a")])


@pytest.mark.parametrize("key", [[], ["time_id"]], ids=["append", "upsert"])
def test_time_ordered_batches_have_bounded_folder_count_and_write_amplification(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_TIER", 3)
    table = StoredTable(spark, str(tmp_path), key)
    folder_counts = []
    rows_written = 0
    for batch_id in range(28):
        batch_df = spark.range(10 * batch_id, 10 * batch_id + 10, 1, 1).toDF("time_id")
        rows_written += measure_row_io(
            spark, lambda: (table.upsert if key else table.append)(batch_df)
        ).written
        folder_counts.append(len(table.time_ranges))
    assert (
        max(folder_counts) <= 1 + 2 * 3
        and folder_counts[-1] == 2
        and rows_written <= 280 * (1 + 3)
    )
    assert_same_rows(table.read(), spark.range(280))
    assert_same_rows(table.read(since_version=5), spark.range(50, 280))


def test_time_range_read_avoids_full_scan_of_compacted_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_TIER", 2)
    table = StoredTable(spark, str(tmp_path))
    for start_id in (0, 500_000):
        table.append(spark.range(start_id, start_id + 500_000).toDF("time_id"))
    df = table.read(within=IdRanges([(700_001, 700_009)]))
    assert (
        len(table.time_ranges) == 1
        and measure_row_io(spark, df.collect).read <= 50_000
        and df.count() == 9
    )


def test_version_filters_apply_within_compacted_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_TIER", 2)
    table = StoredTable(spark, str(tmp_path), ["id"])
    rows = [(i, "a") for i in range(4)]
    table.replace(make_id_value_df(spark, rows[0]))
    for row in rows[1:]:
        table.append(make_id_value_df(spark, row))
    for version in range(5):
        assert_same_rows(table.read(until_version=version), rows[:version])
        assert_same_rows(table.read(since_version=version), rows[version:])
    table.upsert(make_id_value_df(spark, (0, "b")))
    with pytest.raises(ValueError, match="upserts"):
        table.read(until_version=1)


def test_max_ranges_filter_stays_under_jit_method_size_limit(spark, tmp_path):
    ids = spark.range(0, 10 * MAX_RANGES).union(
        create_small_df(spark, [(None,)], "id bigint")
    )
    ids.write.parquet(str(tmp_path / "ids"))
    ranges = IdRanges([(10 * i, 10 * i + 4) for i in range(MAX_RANGES)])
    filtered_df = spark.read.parquet(str(tmp_path / "ids")).where(ranges.holds("id"))
    plan = (
        filtered_df.select(F.xxhash64("id"), F.rand(0))
        ._jdf.queryExecution()
        .executedPlan()
    )
    generated_code = (
        spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
    assert filtered_df.count() == 5 * MAX_RANGES


def test_append_reads_written_rows_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    rows = [(None,), *[(5,), (7,)] * 50]
    assert measure_row_io(
        spark, lambda: table.append(create_small_df(spark, rows, "time_id bigint"))
    ).read == len(rows)
    assert table.time_ranges == [
        IdRanges([(5, 5), (7, 7)], spacing=2, n_rows=len(rows))
    ]


@pytest.mark.parametrize("n_ids", [0, 1, 10_000, 10_001, 30_000])
def test_id_ranges_row_count_includes_duplicate_and_null_ids(spark, n_ids):
    ids = spark.range(n_ids).union(create_small_df(spark, [(None,)], "id bigint"))
    ranges = IdRanges.of(ids.union(ids), "id")
    assert ranges.n_rows == 2 * (n_ids + 1) and ranges.bounds == (
        [(0, n_ids - 1)] if n_ids else []
    )


def test_writer_expires_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_TIER", 2)
    StoredTable(spark, str(tmp_path)).append(
        make_id_value_df(spark, (0, "earlier run"))
    )
    existing_paths = set(tmp_path.glob("*/0*"))
    table = StoredTable(spark, str(tmp_path), keep_versions=2)
    table.append(make_id_value_df(spark, (1, "a")))
    stale_writer = StoredTable(spark, str(tmp_path))
    for i in range(2, 9):
        snapshot = table.read()
        table.append(make_id_value_df(spark, (i, "a")))
        assert snapshot.count() == i

    new_path_parents = [
        path.parent.name for path in set(tmp_path.glob("*/0*")) - existing_paths
    ]
    assert sorted(new_path_parents) == ["commits"] * 2 + ["data"] * 2 and all(
        path.exists() for path in existing_paths
    )
    assert StoredTable(spark, str(tmp_path)).read().count() == 9
    with pytest.raises(FileExistsError):
        stale_writer.append(make_id_value_df(spark, (9, "b")))


def test_outlier_id_does_not_widen_ranges_of_large_id_set(spark):
    ids = spark.range(10**9, 10**9 + 30_000).union(spark.range(1))
    ranges = IdRanges.of(ids, "id")
    assert (
        len(ranges.bounds) <= MAX_RANGES
        and ids.where(ranges.holds("id")).count() == 30_001
    )
    assert not ranges.overlaps(IdRanges([(1, 10**9 - 1)]))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.replace(make_id_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('lost'), 'b') AS value"
            )
        )
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), [(1, "a")])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.append(make_id_value_df(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(make_id_value_df(spark, (2, "b")))


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3), "outside")
    with workspace.scratch_scope(spark):
        scoped_files = workspace.materialize(outer_df, "inside").inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_job_cleans_up_scratch_tables(spark, small, tmp_path):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(shared_dir.rglob("*.parquet"))
    assert prepare.build_wide_training_set(
        spark, Dataset(spark, small).inputs, str(tmp_path / "wide")
    ).count()
    assert set(shared_dir.rglob("*.parquet")) <= files_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
