import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_flat_book, measure_row_io
from tickvol.jobs import prepare
from tickvol.jobs.refresh import FeatureStore
from tickvol.operators import compaction
from tickvol.operators.features import book_features, bucket_volatility
from tickvol.operators.ticks import tick_prices
from tickvol.plans import intake
from tickvol.sources.readers import read_book
from tickvol.sources.stored_table import StoredTable
from tickvol.workspace import create_small_df

LONG_MIN = -(2**63)

# column name: (input type, input values, downcast type, downcast values)
COLUMNS = {
    "gap": ("int", [0, None, 7], "tinyint", [0, -1, 7]),
    "fractions": ("double", [0.5, -0.5, 0.0], "float", [0.5, -0.5, 0.0]),
    "signed": ("bigint", [0, 200, 1], "smallint", [0, 200, 1]),
    "bounds": ("int", [-128, 127, 0], "tinyint", [-128, 127, 0]),
    "sentinel widens": (
        "int",
        [-(2**31), None, 0],
        "bigint",
        [-(2**31), -(2**31) - 1, 0],
    ),
    "whole.doubles": ("double", [3.0, math.nan, 2.0**40], "bigint", [3, 2, 2**40]),
    "infinite": ("double", [1.0, math.inf, None], "float", [1.0, math.inf, 0.0]),
    "no values": (
        "double",
        [None, math.nan, math.inf],
        "double",
        [None, math.nan, math.inf],
    ),
    "too large": ("double", [1e300, 0.5, None], "double", [1e300, 0.5, None]),
    "no room": ("bigint", [LONG_MIN, None, 0], "bigint", [LONG_MIN, None, 0]),
    "exact": (
        "bigint",
        [2**62 + 1, None, 2**62 + 3],
        "bigint",
        [2**62 + 1, 2**62, 2**62 + 3],
    ),
    "text": ("string", ["a", None, ""], "string", ["a", None, ""]),
}


@pytest.fixture(scope="module")
def table(spark):
    schema = ", ".join(f"`{name}` {column[0]}" for name, column in COLUMNS.items())
    return create_small_df(
        spark, zip(*(column[1] for column in COLUMNS.values())), schema
    )


def test_downcast_picks_smallest_type_that_fits_all_values(table):
    downcast_df = compaction.downcast(table)
    assert dict(downcast_df.dtypes) == {
        name: column[2] for name, column in COLUMNS.items()
    }
    assert_same_rows(downcast_df, zip(*(column[3] for column in COLUMNS.values())))


def test_fill_with_sentinels_reports_filled_columns(table):
    filled_df = compaction.fill_with_sentinels(
        table.select("gap", "infinite", "`no room`", "`no values`", "text")
    )
    expected = [
        (0, 1.0, LONG_MIN, None, "a", ""),
        (-1, math.inf, None, math.nan, None, "gap"),
        (7, 0.0, 0, math.inf, "", "infinite"),
    ]
    assert_same_rows(filled_df, expected)


def test_distinct_value_profile_treats_signed_zeros_as_equal_and_nan_as_null(spark):
    df = create_small_df(
        spark, [(0.0,), (-0.0,), (math.nan,), (None,), (math.inf,)], "x double"
    )
    assert_same_rows(compaction.distinct_value_profile(df), [("x", 3, 2)])


def test_load_book_overwrites_previous_load(spark, small, messy, tmp_path):
    prepare.load_book(spark, f"{small}/book_train.parquet", str(tmp_path))
    prepare.load_book(spark, f"{messy}/book_train.parquet", str(tmp_path))
    assert_same_rows(
        read_book(spark, str(tmp_path)),
        read_book(spark, f"{messy}/book_train.parquet"),
        tolerance=0,
    )


def test_rows_with_null_time_keys_are_quarantined(spark, messy, tmp_path):
    report_df = prepare.check_book(spark, f"{messy}/book_train.parquet", str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined_df.count() == report_df.agg(F.sum("n_unplaced")).first()[0] > 0
    assert quarantined_df.dropna(subset=["time_id", "seconds_in_bucket"]).isEmpty()


def test_malformed_label_lines_are_quarantined_with_raw_text(spark, messy, tmp_path):
    parsed_df = prepare.load_labels(
        spark, f"{messy}/target_lines.parquet", str(tmp_path)
    )
    quarantined = dict(
        spark.read.parquet(str(tmp_path / "quarantine"))
        .select("line_text", "status")
        .collect()
    )
    assert (
        quarantined.items()
        >= {
            "1;10;0.1": "bad_shape",
            "-1,10,0.1": "bad_key",
            "1,10,1e999": "bad_target",
        }.items()
    )
    assert (
        spark.read.parquet(str(tmp_path / "labels")).count()
        == parsed_df.where("status = 'ok'").count()
        == 10
    )


def test_label_upsert_is_order_independent_and_idempotent(spark, messy, tmp_path):
    lines_df = spark.read.parquet(f"{messy}/target_lines.parquet")
    for step, file_no in enumerate([2, 0, 1, 2]):
        batch_path = str(tmp_path / f"delivery-{step}")
        lines_df.where(F.col("file_name") == f"delivery-{file_no}.csv").write.parquet(
            batch_path
        )
        merged_df = prepare.upsert_labels(
            spark,
            batch_path,
            str(tmp_path / "labels"),
            f"{messy}/train_targets.parquet",
        )
    assert_same_rows(merged_df, intake.target_upsert(spark, messy))


HISTORY = [
    (10 * stock + time, stock, time, 10, float(time + 1))
    for stock in (1, 2)
    for time in range(6)
]
LATE_TICK = (99, 1, 2, 500, 9.0)


def test_late_tick_rewrites_only_its_own_and_next_bucket(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.merge(make_flat_book(spark, HISTORY))
    for _ in range(2):
        store.merge(make_flat_book(spark, [LATE_TICK]))
        assert_same_rows(
            store.features.read(since_version=1).select("row_id"), [("1-2",), ("1-3",)]
        )
        assert_same_rows(
            store.features.read().drop("n_ticks"),
            book_features(make_flat_book(spark, [*HISTORY, LATE_TICK])),
        )


def test_merge_io_is_independent_of_history_length(spark, tmp_path, monkeypatch):
    # Disable tiered compaction; its I/O cost is covered by the StoredTable tests.
    monkeypatch.setattr("tickvol.sources.stored_table.FOLDERS_PER_TIER", 100)
    store = FeatureStore(spark, str(tmp_path))
    book = []

    def merge_and_measure(*keys):
        ticks = [
            (len(book) + n, *key, 1 + (len(book) + n) % 7 / 100)
            for n, key in enumerate(keys)
        ]
        book.extend(ticks)
        return measure_row_io(spark, lambda: store.merge(make_flat_book(spark, ticks)))

    batches = [
        [(stock, 10 * (5 * n + k), 0) for stock in range(4) for k in range(5)]
        for n in range(20)
    ]
    batch_io = [
        merge_and_measure(*batch)
        for batch in [[*batches[0], (9, 0, 0)], *batches[1:10]]
    ]
    short_history_io = merge_and_measure((2, 350, 5))
    batch_io += [merge_and_measure(*batch) for batch in batches[10:]]
    assert all(
        (row_io.read, row_io.written) == (batch_io[4].read, batch_io[4].written)
        for row_io in batch_io[4:]
    )
    long_history_io = merge_and_measure((2, 150, 5))
    assert (long_history_io.read, long_history_io.written) == (
        short_history_io.read,
        short_history_io.written,
    )
    # The previous-price lookup must match a stock halted since the first batch and return nothing for a new stock.
    merge_and_measure((9, 500, 0), (8, 500, 0))
    merge_and_measure((9, 250, 0))
    assert_same_rows(
        store.features.read().drop("n_ticks"),
        book_features(make_flat_book(spark, book)),
    )


def test_merge_writes_new_ticks_once(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.merge(make_flat_book(spark, HISTORY))
    batch = [
        LATE_TICK,
        *((100 + n, 1, 6 + n // 500, n % 500, 1 + n % 7 / 100) for n in range(2000)),
    ]
    row_io = measure_row_io(spark, lambda: store.merge(make_flat_book(spark, batch)))
    assert row_io.written < 1.1 * len(batch)
    assert_same_rows(
        store.features.read().drop("n_ticks"),
        book_features(make_flat_book(spark, [*HISTORY, *batch])),
    )


def test_merge_skips_null_keys_and_deduplicates_ticks(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.merge(make_flat_book(spark, HISTORY))
    null_key_ticks = [(100, 1, None, 0, 2.0), (101, 1, 2, None, 2.0)]
    valid_ticks = [LATE_TICK, (98, 2, 4, 20, None)]
    store.merge(
        make_flat_book(spark, [*null_key_ticks, *valid_ticks, *valid_ticks, HISTORY[2]])
    )
    expected_df = bucket_volatility(
        tick_prices(make_flat_book(spark, [*HISTORY, *valid_ticks]))
    )
    assert_same_rows(store.features.read(), expected_df)
    store.merge(make_flat_book(spark, [(102, None, 0, 0, 2.0), (103, None, 5, 0, 2.0)]))
    assert_same_rows(store.features.read(), expected_df)


def test_merge_returns_ingested_counts_per_bucket_without_rescanning_ticks(
    spark, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    assert_same_rows(
        store.merge(make_flat_book(spark, HISTORY), 0),
        [(*tick[1:3], 1) for tick in HISTORY],
    )
    batch_df = make_flat_book(
        spark,
        [
            *[LATE_TICK] * 50,
            (98, 2, 6, 0, None),
            (97, 2, 6, None, 1.0),
            (96, 2, None, 0, 1.0),
        ],
    )
    counts_df = store.merge(batch_df, 1)
    assert_same_rows(counts_df, [(1, 2, 50), (2, 6, 1)])
    assert measure_row_io(spark, counts_df.toArrow).read == 2
    assert (
        store.merge(batch_df, 1).isEmpty()
        and store.merge(make_flat_book(spark, []), 2).isEmpty()
    )


def test_merge_is_correct_with_tiered_compaction_and_version_expiry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickvol.sources.stored_table.FOLDERS_PER_TIER", 2)
    store = FeatureStore(spark, str(tmp_path), keep_versions=1)
    book = [
        (n, 7, time_id, n, 1 + n / 100)
        for n, time_id in enumerate([10, 20, 30, 10, 25, 40])
    ]
    for tick in book:
        store.merge(make_flat_book(spark, [tick]))
    assert_same_rows(
        store.features.read().drop("n_ticks"),
        book_features(make_flat_book(spark, book)),
    )
    assert (
        len(store.ticks.time_ranges) == 2
        and store.ticks.unused_folders() == store.features.unused_folders() == []
    )


def test_merge_stays_incremental_after_compaction(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.merge(make_flat_book(spark, HISTORY * 2))
    store.compact()
    compacted_version = store.features.version
    store.merge(make_flat_book(spark, [LATE_TICK]))
    assert store.ticks.read().count() == len(HISTORY) + 1
    assert store.features.read(since_version=compacted_version).count() == 2
    assert_same_rows(
        store.features.read().drop("n_ticks"),
        book_features(make_flat_book(spark, [*HISTORY, LATE_TICK])),
    )


def test_next_merge_recovers_interrupted_merge(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    FeatureStore(spark, str(tmp_path)).merge(make_flat_book(spark, HISTORY))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", raise_interrupted)
        FeatureStore(spark, str(tmp_path)).merge(make_flat_book(spark, [LATE_TICK]))

    store = FeatureStore(spark, str(tmp_path))
    assert_same_rows(
        store.features.read().drop("n_ticks"),
        book_features(make_flat_book(spark, HISTORY)),
    )
    store.merge(make_flat_book(spark, []))
    assert_same_rows(
        store.features.read().drop("n_ticks"),
        book_features(make_flat_book(spark, [*HISTORY, LATE_TICK])),
    )
