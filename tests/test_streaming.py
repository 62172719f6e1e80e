"""The streaming jobs give the batch results however the rows are cut, and wherever a job is stopped."""

import math

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_same_rows, make_flat_book
from tickvol.models.linear import LinearModel
from tickvol.models.store import load_models
from tickvol.plans import sql, streams
from tickvol.plans.dataset import Dataset
from tickvol.sources.schemas import SchemaError
from tickvol.sources.stored_table import StoredTable
from tickvol.streaming import book, closing, totals
from tickvol.streaming.replay import split_batches_by_hash, replay
from tickvol.streaming.runner import Pace

STREAMS = [
    streams.stream_scoring,
    streams.stream_closed_buckets,
    streams.stream_labelled_buckets,
    streams.stream_error_monitor,
    streams.stream_linear_refit,
]


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_a_crash_right_after_any_write_loses_and_repeats_nothing(
    spark, messy, monkeypatch, query
):
    commit, crashed = StoredTable._commit, set()

    def commit_then_crash(table, *args, **kwargs):
        commit(table, *args, **kwargs)
        if table.version == 2 and table.path not in crashed:
            crashed.add(table.path)
            raise InterruptedError

    def replay_with_restarts(deliveries, start):
        def start_until_it_survives():
            while True:
                running = start()
                try:
                    running.awaitTermination()
                    return running
                except StreamingQueryException as error:
                    assert "InterruptedError" in str(error)

        replay(deliveries, start_until_it_survives)

    monkeypatch.setattr(StoredTable, "_commit", commit_then_crash)
    monkeypatch.setattr(streams, "replay", replay_with_restarts)
    assert_matches_sql(query(spark, messy), messy, sql.statement(query.__name__))
    assert crashed


def test_ticks_can_arrive_in_any_order_and_twice(spark, messy, tmp_path):
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")
    first, second = split_batches_by_hash(Dataset(spark, messy).read("book_train"), 2)
    for delivery in (first, second, first):
        delivery.write.mode("append").parquet(inbox)
    book.stream_features(
        spark, inbox, output, Pace(max_files_per_batch=1)
    ).awaitTermination()

    table = StoredTable(spark, f"{output}/features")
    assert table.version == 3
    assert_matches_sql(table.read(), messy, sql.statement("stream_book_features"))


def test_a_bucket_is_emitted_when_its_stock_moves_on_and_never_revised(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")

    def deliver(*ticks):
        replay(
            {inbox: [make_flat_book(spark, ticks)]},
            lambda: closing.stream_closed_buckets(spark, inbox, output),
        )
        return (
            StoredTable(spark, f"{output}/closed")
            .read()
            .select("time_id", "vol", "n_ticks", "closed_by")
        )

    assert_same_rows(deliver((1, 7, 10, 5, 1.0), (2, 7, 10, 3, 1.0)), [])
    assert_same_rows(deliver((2, 7, 10, 3, 1.0), (3, 7, 20, 0, 2.0)), [(10, 0.0, 2, 3)])
    assert_same_rows(
        deliver((4, 7, 10, 9, 50.0), (5, 7, 30, 0, 2.0)),
        [(10, 0.0, 2, 3), (20, math.log(2), 1, 5)],
    )
    assert_same_rows(
        StoredTable(spark, f"{output}/late").read().select("tick_id", "bid_price1"),
        [(4, 50.0)],
    )


def test_a_running_stream_takes_in_files_as_they_come(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    running = book.stream_features(spark, str(inbox), output, Pace(every_seconds=1))
    try:
        make_flat_book(spark, [(1, 7, 10, 0, 1.0), (2, 7, 10, 1, 2.0)]).write.mode(
            "append"
        ).parquet(str(inbox))
        running.processAllAvailable()
    finally:
        running.stop()
    assert_same_rows(
        StoredTable(spark, f"{output}/features").read().select("row_id", "vol"),
        [("7-10", math.log(2))],
    )


def test_a_stream_reads_the_wide_integers_that_a_batch_reads(spark, tmp_path):
    ticks = make_flat_book(spark, [(1, 7, 10, 0, 1.0), (2, 7, 10, 1, 2.0)])
    wide = ticks.withColumns(
        {
            name: ticks[name].cast("bigint")
            for name, kind in ticks.dtypes
            if kind == "int"
        }
    )
    wide.write.parquet(str(tmp_path / "inbox"))
    book.stream_features(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output")
    ).awaitTermination()
    assert StoredTable(
        spark, f"{tmp_path}/output/features"
    ).read().first().vol == pytest.approx(math.log(2))


def test_a_stream_refuses_files_that_lack_a_column(spark, tmp_path):
    make_flat_book(spark, [(1, 7, 10, 0, 1.0)]).drop("tick_id").write.parquet(
        str(tmp_path / "inbox")
    )
    with pytest.raises(SchemaError, match="tick_id"):
        book.stream_features(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))


def test_every_batch_of_labels_leaves_a_loadable_model(spark, small, tmp_path):
    data = Dataset(spark, small)
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")
    deliveries = {inbox: split_batches_by_hash(data.read("train_targets"), 2)}
    replay(
        deliveries,
        lambda: totals.stream_linear_fit(
            spark, inbox, data.inputs.book, data.inputs.trades, output
        ),
    )
    first, last = load_models(spark, f"{output}/models")
    assert (
        first
        != last
        == LinearModel.from_row(
            StoredTable(spark, f"{output}/fit").read().first(), last.features
        )
    )
