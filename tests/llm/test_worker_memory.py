"""Tests that reused Python workers release memory allocated by earlier tasks."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from tickvol.llm import tasks

pytestmark = pytest.mark.skipif(
    sys.platform != "linux", reason="memory and threads are read from /proc"
)

SCRATCH_BYTES = 128 << 20
REPORT_SCHEMA = "report array<bigint>"

UDF_RUNNERS = {
    "column": lambda df, func: df.select(
        tasks.chunked_udf(lambda _: pa.array([func()]), "array<bigint>")("text")
    ),
    "batches": lambda df, func: tasks.map_batches(
        df, lambda _: [[[func()]]], REPORT_SCHEMA
    ),
    "groups": lambda df, func: tasks.map_groups(
        df, ["text"], lambda _: [[func()]], REPORT_SCHEMA
    ),
    "cogroups": lambda df, func: tasks.map_cogroups(
        df, df.toDF("text"), "text", lambda *_: [[[func()]]], REPORT_SCHEMA
    ),
    "runs": lambda df, func: tasks.map_sorted_groups(
        df, 1, lambda _: [(func(),)], REPORT_SCHEMA
    ),
}

TOKENIZER_THREAD_COUNT_SCRIPT = """
import os
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers
from tickvol.llm.tokenizing import CachingTokenizer

tokenizer, texts = Tokenizer(models.WordLevel({"?": 0, "a": 1}, "?")), pa.array(["a b", "b a"])
tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
before = len(os.listdir("/proc/self/task"))
[(_, ids, _)] = CachingTokenizer(tokenizer.to_str()).documents(texts, 9)
print(len(os.listdir("/proc/self/task")) - before, ids.tolist())
"""


@pytest.mark.parametrize("way", UDF_RUNNERS)
def test_worker_returns_freed_memory_to_os(spark, way):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_and_report_rss():
        buffers = [b"x" * (1 << 15) for _ in range(SCRATCH_BYTES >> 15)]
        # Keep a few buffers alive after the task to fragment the heap, so trimming its top is not enough.
        sys.surviving_pieces = buffers[63::64]
        return [os.getpid(), get_rss_bytes(os.getpid())]

    [[(pid, rss_during_task)]] = UDF_RUNNERS[way](
        spark.range(0, 1, 1, 1).selectExpr("string(id) AS text"),
        allocate_and_report_rss,
    ).collect()
    assert get_rss_bytes(pid) < rss_during_task - SCRATCH_BYTES / 2


def test_tokenizer_does_not_spawn_threads(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    command = [sys.executable, "-c", TOKENIZER_THREAD_COUNT_SCRIPT]
    root = Path(tasks.__file__).parents[2]
    assert (
        subprocess.check_output(command, cwd=root, text=True, timeout=60).strip()
        == "0 [1, 0, 9, 0, 1, 9]"
    )
