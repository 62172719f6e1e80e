"""Synthetic market data for tests, with the invalid values, duplicates and skew that the library must handle."""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickvol.sources import schemas

STOCKS = [-3, 0, 1, 2, 7, 11, 40, 10**12]
TRAIN_TIMES = [-5, 0, *range(10, 160, 10), 2**40]
TEST_TIMES = [3, 15, 500, 501]
HOT_BUCKET = (7, 50)
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]

SCHEMAS = {
    "book_train": schemas.BOOK,
    "book_test": schemas.BOOK,
    "trade_train": schemas.TRADES,
    "trade_test": schemas.TRADES,
    "train_targets": schemas.TARGETS,
    "target_lines": schemas.TARGET_LINES,
    "past_forecasts": schemas.FORECASTS,
    "round_logs": schemas.ROUND_LOGS,
    "model_runs": schemas.MODEL_RUNS,
    "model_nodes": schemas.MODEL_NODES,
    "book_listing": schemas.BOOK_LISTING,
}


def write_market_data(folder: Path, with_rows: bool = True, seed: int = 1) -> str:
    return write_tables(folder, **(_tables(random.Random(seed)) if with_rows else {}))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _tables(rng: random.Random) -> dict[str, list[tuple]]:
    train_buckets = [(stock, time) for stock in STOCKS for time in TRAIN_TIMES]
    test_buckets = [(stock, time) for stock in [*STOCKS[1:], 99] for time in TEST_TIMES]
    tables = {
        "book_train": _generate_book(
            rng, _sample_buckets(rng, train_buckets), HOT_BUCKET
        ),
        "book_test": _generate_book(
            rng, [*_sample_buckets(rng, test_buckets), (99, 777)], (7, 15)
        ),
        "trade_train": _generate_trades(rng, _sample_buckets(rng, train_buckets)),
        "train_targets": _generate_targets(rng, _sample_buckets(rng, train_buckets)),
        "target_lines": _generate_target_lines(),
        "past_forecasts": _generate_forecasts(rng, train_buckets),
        "round_logs": _generate_round_logs(rng),
        "model_runs": _generate_model_runs(),
        "model_nodes": _generate_model_nodes(rng),
        "book_listing": _generate_listing(),
        "trade_test": _generate_trades(random.Random(0), test_buckets[::2]),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _sample_buckets(rng: random.Random, buckets: list[tuple]) -> list[tuple]:
    return [bucket for bucket in buckets if bucket == HOT_BUCKET or rng.random() < 0.9]


def _maybe_corrupt(
    rng: random.Random, value, replacements: list, probability: float = 0.03
):
    return rng.choice(replacements) if rng.random() < probability else value


def _level(bucket: tuple) -> float:
    return 0.001 * (1 + bucket[0] % 3 + bucket[1] % 7 / 3)


def _with_duplicates(
    rng: random.Random, rows: list[tuple], hot_row: tuple
) -> list[tuple]:
    """Duplicate 5% of the rows, then add skew by repeating ``hot_row`` until it is a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 20)
    return rows + [hot_row] * (len(rows) // 2)


def _with_arrival_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend arrival IDs in event-time order, delaying about 5% of the rows to simulate late-arriving data."""
    sorted_rows = sorted(rows, key=lambda row: (row[1] or 0, row[2] or 0))
    arrival_order = sorted(
        range(len(rows)),
        key=lambda idx: idx + _maybe_corrupt(rng, 0, [rng.randrange(len(rows))], 0.05),
    )
    return [
        (3 * rank - 100, *sorted_rows[idx]) for rank, idx in enumerate(arrival_order)
    ]


def _generate_book(
    rng: random.Random, buckets: list[tuple], hot_bucket: tuple
) -> list[tuple]:
    tick_times = [
        (bucket, rng.randrange(600))
        for bucket in buckets
        for _ in range(rng.randint(1, 12))
    ]
    tick_times += [
        (hot_bucket, rng.choice([300, rng.randrange(600)]))
        for _ in range(len(tick_times))
    ]
    rows = []
    for bucket, second in tick_times:
        mid_price = 1 + rng.gauss(0, _level(bucket) / 4)
        prices = [
            _maybe_corrupt(
                rng,
                mid_price + side * rng.uniform(-1e-5, 3e-4),
                EDGE_CASE_NUMBERS,
                0.02,
            )
            for side in (-1, 1, -2, 2)
        ]
        sizes = [
            _maybe_corrupt(rng, rng.randint(1, 500), [None, 0, -1, 2**31 - 1])
            for _ in range(4)
        ]
        sizes = _maybe_corrupt(rng, sizes, [[0] * 4, [2**31 - 1] * 4])
        second = _maybe_corrupt(
            rng, second, [None, -1, 0, 600, 601, 2**31 - 1, -(2**31)], 0.06
        )
        rows.append(
            (
                bucket[0],
                _maybe_corrupt(rng, bucket[1], [None], 0.01),
                second,
                *prices,
                *sizes,
            )
        )
    valid_quote = (0.999, 1.002, 0.998, 1.003, 10, 20, 30, 40)
    rows += [
        (*hot_bucket, 200, *valid_quote),
        (500, 10, None, *valid_quote),
        (501, 10, 700, *valid_quote),
    ]
    rows = _with_arrival_ids(rng, rows)
    return _with_duplicates(
        rng,
        rows,
        next(row for row in rows if row[1:] == (*hot_bucket, 200, *valid_quote)),
    )


def _generate_trades(rng: random.Random, buckets: list[tuple]) -> list[tuple]:
    trade_buckets = [bucket for bucket in buckets for _ in range(rng.randint(1, 6))]
    rows = [
        (
            stock,
            _maybe_corrupt(rng, time, [None]),
            _maybe_corrupt(rng, rng.randrange(600), [None, 300, 2**31 - 1]),
            _maybe_corrupt(rng, rng.gauss(1, 0.001), EDGE_CASE_NUMBERS, 0.08),
            _maybe_corrupt(rng, rng.randint(1, 900), [None, 0, -5, 2**40], 0.08),
            _maybe_corrupt(rng, rng.randint(1, 9), [None, 2**31 - 1]),
        )
        for stock, time in trade_buckets + [HOT_BUCKET] * (len(trade_buckets) // 2)
    ]
    return _with_duplicates(
        rng, _with_arrival_ids(rng, rows), (10**6, *HOT_BUCKET, 200, 1.0, 5, 1)
    )


def _generate_targets(rng: random.Random, buckets: list[tuple]) -> list[tuple]:
    rows = [
        (
            _maybe_corrupt(rng, stock, [None]),
            _maybe_corrupt(rng, time, [None]),
            _level((stock, time)) * rng.uniform(0.7, 1.3),
        )
        for stock, time in buckets + rng.sample(buckets, 10)
    ]
    rows = [
        (
            *key,
            (
                0.003
                if key[0] == 11
                else _maybe_corrupt(rng, target, EDGE_CASE_NUMBERS, 0.1)
            ),
        )
        for *key, target in rows
    ]
    rows += [(600, 10, 0.002), (600, 20, 0.004), (601, 1, 0.0), (601, 2, 0.0)]
    return _with_duplicates(rng, rows, (*HOT_BUCKET, 0.0031))


def _generate_target_lines() -> list[tuple]:
    # Synthetic CSV lines, deliberately malformed to exercise the parser.
    lines = [
        "\ufeffstock_id,time_id,target",
        '"stock_id", time_id ,target\r',
        "Stock_id,time_id,target",
        "\ufeff\ufeff1,10,0.1",
        None,
        "",
        " \t\r",
        '""',
        ",,",
        '"',
        "1,10",
        "1,10,0.1,",
        "1;10;0.1",
        "1,10,0.5," * 5000,
        "1,10,0.002",
        "1,10,0.003\r",
        ' "2" ,\t020\t,"3e-3"',
        '" 2",20,0.1',
        "7,50,.5",
        "7,60,5.",
        "900,1,-1E+2",
        "900,2,+0",
        "-1,10,0.1",
        "1.0,10,0.1",
        "\u0661,10,0.1",
        "1" * 19 + ",10,0.1",
        "9" * 18 + ",10,0.1",
        "1\n,10,0.1",
        "1,10,NaN",
        "1,10,Infinity",
        "1,10,1e999",
        "1,10,1e-999",
        "1,10,0.1d",
        "1,10,0x1p3",
        "1,10,.",
        "1,10,1e",
        "1,10,",
        "1,10,0.1\n",
        "1,10,\u00a00.1",
        '1,10,""0.1""',
        "1,10," + "1" * 70_000 + "x",
        "1,20,0." + "3" * 400,
    ]
    return [
        (5 * idx, f"delivery-{idx % 3}.csv", line) for idx, line in enumerate(lines)
    ]


def _generate_forecasts(rng: random.Random, buckets: list[tuple]) -> list[tuple]:
    rows = [
        (
            run_id,
            rng.randrange(n_folds),
            *bucket,
            _maybe_corrupt(
                rng, round(_level(bucket) * rng.uniform(0.6, 1.4), 4), EDGE_CASE_NUMBERS
            ),
        )
        for run_id, n_folds in ((1, 5), (2, 4), (30, 1))
        for bucket in _sample_buckets(rng, buckets) + [HOT_BUCKET] * 40
    ]
    rows += [(1, 7, 601, 1, 0.0), (2, 8, 601, 1, 0.0), (2, 8, 601, 2, 0.001)]
    return _with_duplicates(rng, rows, (2, 0, *HOT_BUCKET, 0.0029))


def _generate_round_logs(rng: random.Random) -> list[tuple]:
    rows = [(9, 0, 0, round_no, 0.1, None) for round_no in range(1, 40)]
    curve_keys = [
        (search, trial, split)
        for search in (1, 2)
        for trial in range(3)
        for split in range(rng.randint(1, 4))
    ]
    for curve_idx, curve_key in enumerate(curve_keys):
        error = 1.0
        for round_no in range(1, 900 if curve_idx == 0 else rng.randint(2, 90)):
            error += (
                rng.choice([-0.01, 0.0, 0.0, 0.01])
                if curve_idx
                else -0.001 * (round_no < 700)
            )
            if rng.random() < 0.85:
                logged_error = _maybe_corrupt(
                    rng, round(error, 3), [None, math.nan, math.inf, -math.inf], 0.1
                )
                rows.append(
                    (
                        *curve_key,
                        round_no,
                        _maybe_corrupt(rng, error / 100, [None, math.nan], 0.3),
                        logged_error,
                    )
                )
    return _with_duplicates(rng, rows, rows[100])


def _generate_model_runs() -> list[tuple]:
    tree_params = {"max_depth": 2, "num_leaves": 3, "min_data_in_leaf": 5}
    runs = [
        (1, "single", 1, None),
        (5, "single", 2, None),
        (4, "single", 2, None),
        (6, "single", 3, None),
        (7, "Single", 4, None),
        (8, "kfold", 1, None),
        (9, "kfold", 5, None),
        (20, "tuning", 1, json.dumps({**tree_params, "max_depth": 1})),
        (21, "tuning", 1, json.dumps({**tree_params, "boosting": "unheard-of"})),
        (22, "tuning", 2, json.dumps({**tree_params, "num_leaves": 0})),
        (23, "tuning", 3, json.dumps({**tree_params, "max_depth": "2"})),
        (24, "tuning", 4, json.dumps({**tree_params, "max_depth": True})),
        (25, "tuning", 5, json.dumps([tree_params])),
        (26, "tuning", 6, json.dumps(tree_params)[:-1]),
        (27, "tuning", 7, None),
    ]
    return [
        (run_id, kind, dt.datetime(2025, 1, day), params)
        for run_id, kind, day, params in runs
    ]


def _generate_model_nodes(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id, fold in [
        (1, 0),
        (4, 0),
        (5, 0),
        (5, 1),
        (6, 1),
        (7, 0),
        (8, 0),
        (8, 2),
        (8, 3),
    ]:
        for tree_no in rng.sample(range(1, 20), 6):
            for node_no in (n for n in range(1, 8) if rng.random() < 0.95):
                feature = (
                    _maybe_corrupt(
                        rng, rng.choice(["vol", "vol2"]), [None, "VOL"], 0.15
                    )
                    if node_no < 4
                    else None
                )
                threshold = _maybe_corrupt(
                    rng, rng.uniform(0.001, 0.005), EDGE_CASE_NUMBERS, 0.1
                )
                leaf_value = _maybe_corrupt(
                    rng, rng.gauss(4e-4, 3e-4), EDGE_CASE_NUMBERS[:4], 0.1
                )
                rows.append(
                    (run_id, fold, tree_no, node_no, feature, threshold, leaf_value)
                )
    return rows


def _generate_listing() -> list[tuple]:
    paths = [
        "book/stock_id=7",
        "book/stock_id=7",
        "a=1/stock_id=002",
        "=40",
        "stock_id=12345",
        f"x={10**12}",
        "7",
        "",
    ]
    paths += [
        f"stock_id={suffix}"
        for suffix in ("1/", "1 ", "1\n", "-3", "\u0661", "", "0" * 19)
    ]
    return [("watch", path) for path in paths] + [
        ("Watch", "stock_id=0"),
        ("Watch", "stock_id=7"),
    ]
