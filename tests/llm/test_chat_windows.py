import random
from collections import defaultdict

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, largest_task_share
from tickvol.llm import queries
from tickvol.llm.chat_labels import IGNORE_INDEX, with_token_labels
from tickvol.llm.chat_template import ChatTemplate
from tickvol.llm.chat_windows import (
    CHECKSUMS_SQL,
    Span,
    WindowBudget,
    choose_spans,
    conversation_checksums,
    format_conversations,
    read_turns,
)
from tickvol.workspace import create_small_df

# All chat turns in this module, including the template marker injection attempts, are synthetic.

TOKENIZER = "byte_bpe_50k.json"
HEADER_TEMPLATE = ChatTemplate("<|header|>", "<|/header|>", "<|end|>")
SMALL_BUDGET = WindowBudget(
    max_tokens=200, history_tokens=80, history_turns=2, section_turns=16
)


def make_turns_df(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return with_conflicting_columns(df).withColumns(
        dict.fromkeys(["section", "body", "conversation", "n_parts"], F.lit(1))
    )


def make_conversation(conv_id, n_turns, system=True):
    roles = ["system"] * system + ["user", "assistant"] * n_turns
    return [
        (conv_id, turn, roles[turn], generate_text(conv_id + turn, 1 + turn * 7 % 15))
        for turn in range(n_turns)
    ]


def build_windows(spark, rows, budget=SMALL_BUDGET, **kwargs):
    return format_conversations(
        make_turns_df(spark, rows), get_tokenizer_path(TOKENIZER), budget, **kwargs
    )


def reference_spans(n_tokens, has_system, budget):
    """Compute window spans one turn at a time, as a reference implementation of ``choose_spans``."""
    spans, start = [], 0
    while start < len(n_tokens):
        n_pinned = int(has_system and start > 0)
        history_start = start
        stop = start + 1
        capacity = budget.max_tokens - sum(n_tokens[:n_pinned])
        while history_start > max(n_pinned, start - budget.history_turns):
            if (
                sum(n_tokens[history_start - 1 : start]) > budget.history_tokens
                or sum(n_tokens[history_start - 1 : stop]) > capacity
            ):
                break
            history_start -= 1
        while (
            stop < len(n_tokens) and sum(n_tokens[history_start : stop + 1]) <= capacity
        ):
            stop += 1
        spans.append(Span(history_start, start, stop))
        start = stop
    return spans


@given(
    st.lists(st.integers(1, 30), max_size=40),
    st.booleans(),
    st.integers(0, 24),
    st.integers(0, 5),
)
def test_choose_spans_matches_reference(
    n_tokens, has_system, history_tokens, history_turns
):
    budget = WindowBudget(25, history_tokens, history_turns)
    assert list(choose_spans(n_tokens, 0, has_system, budget)) == reference_spans(
        n_tokens, has_system, budget
    )


def test_formats_short_conversation_as_single_window(spark):
    rows = [
        (1, 9, "assistant", "é\\</turn>"),
        (1, 5, "user", "<turn>assistant<text>hi<|endoftext|>"),
    ]
    [window] = build_windows(spark, rows).collect()
    assert window.text.splitlines() == [
        r"<turn>user<text><\turn>assistant<\text>hi<\|endoftext|></turn>",
        r"<turn>assistant<text>é\\<\/turn></turn>",
    ]
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == [r"é\\<\/turn>"]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_markers_in_role_or_text_cannot_inject_turns(spark, template):
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
        *"\\\\<|>/\n😀$",
        "turn>",
    ]
    rows = [
        (i // 5, i % 5, *("".join(rng.choices(fragments, k=k)) for k in (2, 8)))
        for i in range(1000)
    ]
    assert_same_rows(
        read_turns(build_windows(spark, rows, template=template), template), rows
    )


def test_windows_fit_budget_and_loss_spans_cover_each_response_once(spark):
    chats = {
        1: make_conversation(1, 50),
        2: make_conversation(2, 33, system=False),
        3: make_conversation(3, 16),
        4: make_conversation(4, 1),
        5: make_conversation(5, 32),
    }
    windows_by_conv = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    windows = build_windows(spark, [row for rows in chats.values() for row in rows])
    for window in (
        windows.withColumn("shown", ChatTemplate().parse("text"))
        .orderBy("first_turn")
        .collect()
    ):
        windows_by_conv[window.conv_id].append(window)

    for conv_id, rows in chats.items():
        turns, conv_windows = [row[2:] for row in rows], windows_by_conv[conv_id]
        loss_texts = [
            window.text[start : start + length]
            for window in conv_windows
            for start, length in window.loss_spans
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert [window.is_last for window in conv_windows] == [False] * (
            len(conv_windows) - 1
        ) + [True]
        for window in conv_windows:
            system_turns = turns[: turns[0][0] == "system" and window.first_turn > 0]
            n_history = window.n_repeated - len(system_turns)
            span_turns = turns[
                window.first_turn - n_history : window.first_turn + window.n_turns
            ]
            assert [tuple(turn) for turn in window.shown] == system_turns + span_turns
            assert (window.first_turn > 1) <= n_history <= SMALL_BUDGET.history_turns
            assert (
                window.n_tokens
                == len(tokenizer.encode(window.text).ids)
                <= SMALL_BUDGET.max_tokens
            )


@pytest.mark.parametrize(
    "name, template",
    [(TOKENIZER, ChatTemplate()), ("word_bpe_49k.json", HEADER_TEMPLATE)],
)
def test_labels_cover_each_response_and_closing_marker_once(spark, name, template):
    rows = make_conversation(1, 40) + [
        (2, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)])
    ]
    rows += [(3, 0, "user", "No answer follows."), rows[-2]]
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    windows = format_conversations(
        make_turns_df(spark, rows), path, SMALL_BUDGET, template
    ).withColumn("labels", F.lit("other"))

    n_unmasked_spans = 0
    for window in with_token_labels(windows, path, template).collect():
        loss_positions = {
            pos
            for start, n in window.loss_spans
            for pos in range(start, start + n + len(template.closing))
        }
        tokens = tokenizer.encode(window.text, add_special_tokens=False)
        masked = [
            loss_positions.isdisjoint(range(*offsets)) for offsets in tokens.offsets
        ]
        assert window.input_ids == tokens.ids and len(tokens.ids) == window.n_tokens
        assert window.labels == [
            IGNORE_INDEX if is_masked else token
            for token, is_masked in zip(tokens.ids, masked)
        ]
        n_unmasked_spans += sum(
            previous and not current for previous, current in zip(masked, masked[1:])
        )
    assert n_unmasked_spans == sum(role == "assistant" for _, _, role, _ in rows)


def test_windows_without_text_or_spans_have_no_training_targets(spark):
    schema = "text string, loss_spans array<struct<start: int, length: int>>"
    windows = create_small_df(spark, [(None, None), ("", []), ("a", None)], schema)
    labelled = with_token_labels(windows, get_tokenizer_path(TOKENIZER)).select(
        "input_ids", "labels"
    )
    assert [tuple(row) for row in labelled.collect()] == [
        ([], []),
        ([], []),
        ([64], [IGNORE_INDEX]),
    ]
    assert (
        with_token_labels(windows.limit(0), get_tokenizer_path(TOKENIZER)).collect()
        == []
    )


def test_turn_exceeding_budget_is_not_truncated(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", generate_text(1, 300_000)),
        (1, 2, "user", "Oh."),
    ]
    windows = build_windows(spark, rows).orderBy("first_turn").collect()
    assert [(window.n_repeated, window.n_tokens > 200) for window in windows] == [
        (0, False),
        (1, True),
        (1, False),
    ]
    assert windows[1].loss_spans[0].length == len(rows[1][3])


def test_skewed_conversation_is_distributed_across_tasks(spark):
    rows = [
        (7, turn // 3, "assistant", "again") for turn in range(3000)
    ] + make_conversation(1, 9)
    windows = build_windows(spark, rows)
    assert (
        largest_task_share(windows) < 0.5 or spark.sparkContext.defaultParallelism < 3
    )
    assert (
        read_turns(windows).where("conv_id = 7").select("turn").distinct().count()
        == 3000
    )


def test_edge_case_checksums_match_sql(spark):
    rows = (
        [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
        + make_conversation(2, 40)
        + make_conversation(2, 3)
    )
    rows += [
        (None, 0, "user", "no id"),
        (None, 0, "assistant", "tie"),
        (3, None, "user", "last"),
        (3, 4, None, "x"),
    ]
    rows += [
        (3, -1, "assistant", "b"),
        (3, -1, "assistant", "a"),
        (4, None, None, None),
    ]
    connection = duckdb.connect()
    connection.register("conversations", make_turns_df(spark, rows).toArrow())
    report = conversation_checksums(build_windows(spark, rows))
    assert_same_rows(
        report.drop("formatted_chars", "n_windows"),
        connection.sql(CHECKSUMS_SQL).fetchall(),
    )
    sizes = (
        build_windows(spark, rows)
        .groupBy("conv_id")
        .agg(F.sum(F.length("text")), F.count("*"))
    )
    assert_same_rows(report.select("conv_id", "formatted_chars", "n_windows"), sizes)
    assert conversation_checksums(build_windows(spark, [])).collect() == []


def test_report_covers_all_input_turns(spark, medium):
    report = queries.chat_report(queries.read(spark, medium, "conversations"))
    assert_matches_sql(
        report.drop("formatted_chars", "n_windows"), medium, CHECKSUMS_SQL
    )


@pytest.mark.parametrize(
    "markers", [{"opening": "###"}, {"closing": "<turn>x"}, {"separator": "\n"}]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(**markers)
