import json

import pandas as pd
import pytest

from tests.support import assert_matches_sql, connect_duckdb
from tickvol.cli import JOBS, main
from tickvol.plans import sql


@pytest.mark.parametrize("job", JOBS)
def test_job_help_lists_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--show" in capsys.readouterr().out


def test_end_to_end_from_partitioned_parquet_and_csv_labels(spark, small, tmp_path):
    for table in ("book_train", "trade_train"):
        connect_duckdb(small).sql(
            f"COPY {table} TO '{tmp_path / table}' (FORMAT parquet, PARTITION_BY stock_id)"
        )
    connect_duckdb(small).sql(f"COPY train_targets TO '{tmp_path}/train.csv' (HEADER)")
    inputs = {"book": "book_train", "trades": "trade_train", "targets": "train.csv"}
    (tmp_path / "inputs").write_text(
        "\n".join(f"--{option}={tmp_path / name}" for option, name in inputs.items())
    )

    main(["training-set", f"@{tmp_path}/inputs", f"--output={tmp_path}/rows"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rows"), small, sql.statement("training_set")
    )

    for job, options in {
        "train-linear": [],
        "train-boosted": ["--max-depth=2", "--seed=7"],
    }.items():
        run_dir = tmp_path / job
        main([job, f"@{tmp_path}/inputs", f"--output={run_dir}", *options])
        main(
            [
                "score",
                f"--book={small}/book_test.parquet",
                f"--model={run_dir}/model.json",
                f"--output={run_dir}/unseen",
            ]
        )
        predictions = pd.concat(
            map(pd.read_csv, (run_dir / "unseen/predictions").glob("*.csv"))
        )
        assert sorted(predictions.row_id) == sorted(
            connect_duckdb(small).sql(sql.statement("score_job")).df().row_id
        )
    settings = json.loads((tmp_path / "train-boosted/settings.json").read_text())
    assert (
        settings["params"]["max_depth"],
        settings["params"]["patience"],
        settings["seed"],
    ) == (2, 100, 7)


def test_runs_query_by_name(spark, small, tmp_path, capsys):
    main(
        [
            "query",
            "--name=best_trial",
            f"--folder={small}",
            f"--output={tmp_path}/result",
            "--show=3",
        ]
    )
    assert "median_rmspe" in capsys.readouterr().out


def test_existing_output_is_not_overwritten(spark, small, tmp_path, capsys):
    (tmp_path / "keep.txt").write_text("keep")
    with pytest.raises(SystemExit, match="1"):
        main(["features", f"--book={small}/book_train.parquet", f"--output={tmp_path}"])
    assert (
        "already exists" in capsys.readouterr().err and (tmp_path / "keep.txt").exists()
    )


def test_missing_input_fails_without_creating_output_folder(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            ["tune", f"--weighted-table={tmp_path}/absent", f"--output={tmp_path}/run"]
        )
    assert (
        "absent does not exist" in capsys.readouterr().err
        and not (tmp_path / "run").exists()
    )


def test_missing_column_fails_without_creating_output_folder(
    spark, small, tmp_path, capsys
):
    inputs = {
        "book": "trade_train",
        "trades": "trade_train",
        "targets": "train_targets",
    }
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "tune",
                *(
                    f"--{option}={small}/{name}.parquet"
                    for option, name in inputs.items()
                ),
                f"--output={tmp_path}/run",
            ]
        )
    assert (
        "lacks the required column" in capsys.readouterr().err
        and not (tmp_path / "run").exists()
    )
