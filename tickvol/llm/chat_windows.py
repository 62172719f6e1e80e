"""Split conversations into training windows that fit a token budget, with a loss mask over the target responses.

Spans of whole turns are selected using prefix sums of token counts. Every window after the first repeats the system
turn and recent history as context. Repeated turns are excluded from the loss, so each response counts exactly once.

The turns are shuffled once. Very long conversations are first numbered in slices and split into *sections*, each
with copies of the turns its windows may need as context, so no single task processes the entire conversation.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm.chat_template import ChatTemplate
from tickvol.llm.tasks import (
    chunked_udf,
    sanitize_text,
    map_sorted_groups,
    materialize,
    estimate_num_tasks,
    estimate_text_bytes,
    with_salt_count,
)
from tickvol.llm.tokenizing import CachingTokenizer
from tickvol.operators.ordered import sum_of, with_running

SYSTEM_ROLE = "system"

_TURN_SORT_KEYS = ["unnumbered", "turn", "role", "beginning", "text_hash"]
_WINDOWS_SCHEMA = """conv_id bigint, first_turn bigint, n_turns int, n_repeated int, is_last boolean, n_tokens bigint,
    text string, loss_spans array<struct<start: int, length: int>>"""
_CHECKSUMS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint"""

# DuckDB reference query over ``conversations`` for the values ``conversation_checksums`` must compute from its windows.
CHECKSUMS_SQL = """
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text)) AS turns_sha256,
       sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
       sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text)) AS loss_sha256
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
GROUP BY conv_id
"""


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window. Token counts refer to the formatted text, including markers.

    Attributes:
        max_tokens: the maximum number of tokens per window.
        history_tokens, history_turns: limits on the preceding history that a window repeats as context.
        section_turns: the number of turns per section. Each section starts a new window, which bounds task memory.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    section_turns: int = 1024

    def __post_init__(self):
        if (
            not 0 <= self.history_tokens < self.max_tokens
            or not 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                "the history must be shorter than a window and than a section, and not negative"
            )


class Span(NamedTuple):
    """A window's turn indices: ``[history, start)`` is repeated context and ``[start, stop)`` are new turns."""

    history: int
    start: int
    stop: int


class _Turn(NamedTuple):
    conversation: str
    section: int
    conv_id: int | None
    is_copy: bool
    in_last_section: bool
    role: str
    header: str
    body: str
    n_tokens: int


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    target_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into one row per window. Other columns are ignored.

    A window's ``text`` contains ``n_repeated`` context turns followed by ``n_turns`` new turns, which start at the
    zero-based index ``first_turn`` in conversation ``conv_id``. ``is_last`` flags the conversation's final window.
    ``loss_spans`` locates, in zero-based code points, the escaped text of the new turns whose role is in
    ``target_roles``. Only a first turn with the role ``system`` is treated as the system turn.

    A null role or text is treated as empty. Rows with a null ``turn`` sort last. Rows with the same ``turn`` are all
    kept, including duplicates, with ties broken deterministically from role and text. Rows with a null ``conv_id``
    form one conversation. Turns are never truncated: one that does not fit alongside the system turn produces a window
    whose ``n_tokens`` exceeds the budget. Empty input produces no windows.
    """
    spark = conversations.sparkSession
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"),
        F.col("conv_id").cast("bigint"),
        F.isnull("turn").cast("int").alias("unnumbered"),
        F.zeroifnull("turn").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    keys = ["conversation", "section"]
    partitioned = _assign_sections(turns, budget).repartition(
        estimate_num_tasks(spark, estimate_text_bytes(conversations)), *keys
    )
    formatted = (
        _with_tiebreakers(partitioned)
        .sortWithinPartitions(*keys, *_TURN_SORT_KEYS)
        .withColumns(
            {"header": template.header("role"), "body": template.escape("text")}
        )
        .withColumn(
            "n_tokens",
            _token_count(
                spark,
                F.concat("header", "body", F.lit(template.footer)),
                tokenizer_path,
            ),
        )
    )
    build_windows = partial(
        _build_section_windows,
        budget=budget,
        footer=template.footer,
        target_roles=frozenset(target_roles),
    )
    return map_sorted_groups(
        formatted.select(*_Turn._fields), len(keys), build_windows, _WINDOWS_SCHEMA
    )


def choose_spans(
    n_tokens: Sequence[int], first_turn: int, has_system: bool, budget: WindowBudget
) -> Iterator[Span]:
    """Greedily pack turns into windows up to the token budget, starting at index ``first_turn``.

    History is trimmed to make room for a window's first new turn. The system turn (index 0) never counts as history.
    """
    prefix_sums = [0, *accumulate(n_tokens)]
    start = first_turn
    while start < len(n_tokens):
        n_pinned = int(has_system and start > 0)
        capacity = budget.max_tokens - prefix_sums[n_pinned]
        history_budget = min(budget.history_tokens, capacity - n_tokens[start])
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start] - history_budget,
            max(n_pinned, start - budget.history_turns),
            start,
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + capacity) - 1,
        )
        yield Span(history_start, start, stop)
        start = stop


def read_turns(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse windows back into one ``conv_id, turn, role, text`` row per turn, numbered from 0 per conversation."""
    turns = windows.select(
        "conv_id",
        "first_turn",
        F.posexplode(_non_repeated_turns(template)).alias("place", "own"),
    )
    return turns.selectExpr(
        "conv_id", "first_turn + place AS turn", "own.role", "own.text"
    )


def conversation_checksums(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums from windows to verify that no turn is lost, modified or trained on twice.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Single-window conversations are hashed before the
    shuffle. Partial SHA-256 digests cannot be merged, so longer ones are streamed through one task, window by window.
    """
    turn_texts = F.transform(
        _non_repeated_turns(template),
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(F.substr("text", span.start + 1, span.length)),
    )
    parsed = windows.withColumns(
        {"spoken": F.array_join(turn_texts, ""), "learnt": F.array_join(loss_texts, "")}
    )
    parts = parsed.withColumn(
        "is_whole", F.expr("first_turn = 0 AND is_last")
    ).selectExpr(
        "conv_id",
        "first_turn",
        "is_whole",
        *(
            f"if(is_whole, sha2({name}, 256), {name}) AS {name}_part"
            for name in ("spoken", "learnt")
        ),
        "array(n_turns, length(learnt), length(text), 1) AS sizes",
    )
    parts = materialize(parts, "read-back")
    [n_bytes] = parts.agg(
        F.sum(F.octet_length("spoken_part") + F.octet_length("learnt_part"))
    ).first()
    partitioned = parts.repartition(
        estimate_num_tasks(windows.sparkSession, n_bytes), "conv_id"
    )
    return map_sorted_groups(
        partitioned.sortWithinPartitions("conv_id", "first_turn"),
        1,
        _compute_checksums,
        _CHECKSUMS_SCHEMA,
    )


def _with_tiebreakers(turns: DataFrame) -> DataFrame:
    """Add the text prefix and hash that break ties in ``_TURN_SORT_KEYS``; the full text may be too long to sort on."""
    return turns.withColumns(
        {"beginning": F.substring("text", 1, 32), "text_hash": F.xxhash64("text")}
    )


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add ``section`` and ``in_last_section``, replicating possible context turns to later sections as ``is_copy``."""
    section_size = budget.section_turns
    counted = with_salt_count(turns, "conversation", F.lit(1), section_size)
    short_convs = counted.where("n_parts = 1")
    long_convs = counted.where("n_parts > 1")
    unsplit = short_convs.selectExpr(
        *turns.columns, "0L AS section", "false AS is_copy", "true AS in_last_section"
    )
    if long_convs.isEmpty():
        return unsplit
    long_convs = materialize(
        _with_tiebreakers(long_convs).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "long-conversations",
    )
    numbered = with_running(
        long_convs,
        ["conversation"],
        [*_TURN_SORT_KEYS, "row"],
        {"place": sum_of(F.lit(1))},
    )
    max_section = f"if(place = 0 AND role = '{SYSTEM_ROLE}', n_parts, (place + {budget.history_turns}) div {section_size})"
    replicated = numbered.withColumn(
        "section",
        F.expr(
            f"explode(sequence(place div {section_size}, least({max_section}, n_parts - 1)))"
        ),
    )
    is_copy = f"section > place div {section_size}"
    in_last_section = "section = n_parts - 1"
    return unsplit.union(
        replicated.selectExpr(*turns.columns, "section", is_copy, in_last_section)
    )


def _token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    tokenizer = CachingTokenizer.broadcast(spark, tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(offsets) - 1
                    for _, _, offsets in tokenizer.value.documents(texts, 0)
                ]
            )
        )

    return chunked_udf(count_tokens, "bigint", 4 << 20)(text)


def _build_section_windows(
    rows: Iterator[tuple],
    budget: WindowBudget,
    footer: str,
    target_roles: Collection[str],
) -> Iterator[tuple]:
    turns = list(map(_Turn._make, rows))
    first = turns[0]
    n_copies = sum(turn.is_copy for turn in turns)
    has_system = (
        first.role == SYSTEM_ROLE
        if first.section == 0
        else n_copies > budget.history_turns
    )
    for span in choose_spans(
        [turn.n_tokens for turn in turns], n_copies, has_system, budget
    ):
        context = (
            turns[: int(has_system and span.start > 0)]
            + turns[span.history : span.start]
        )
        window_turns = context + turns[span.start : span.stop]
        texts = [turn.header + turn.body + footer for turn in window_turns]
        new_turns = list(zip(window_turns, accumulate(map(len, texts), initial=0)))[
            len(context) :
        ]
        loss_spans = [
            (offset + len(turn.header), len(turn.body))
            for turn, offset in new_turns
            if turn.role in target_roles
        ]
        first_turn = first.section * budget.section_turns + span.start - n_copies
        is_last = first.in_last_section and span.stop == len(turns)
        n_tokens = sum(turn.n_tokens for turn in window_turns)
        yield first.conv_id, first_turn, len(new_turns), len(
            context
        ), is_last, n_tokens, "".join(texts), loss_spans


def _non_repeated_turns(template: ChatTemplate) -> Column:
    return F.filter(
        template.parse("text"), lambda _, index: index >= F.col("n_repeated")
    )


def _compute_checksums(parts: Iterator[tuple]) -> Iterator[tuple]:
    hashers, totals = (hashlib.sha256(), hashlib.sha256()), [0] * 4
    for conv_id, _, is_single_window, *texts, sizes in parts:
        totals = [total + size for total, size in zip(totals, sizes)]
        for hasher, text in zip(hashers, texts):
            hasher.update(text.encode())
    turns_sha256, loss_sha256 = (
        texts if is_single_window else (hasher.hexdigest() for hasher in hashers)
    )
    n_turns, loss_chars, formatted_chars, n_windows = totals
    yield conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_windows
