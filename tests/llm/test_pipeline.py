import re
from pathlib import Path

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tickvol.llm import queries
from tickvol.llm.tasks import materialize


def test_each_stage_removes_expected_content(spark, medium):
    labelled_df = queries.read(spark, medium, "documents").join(
        queries.read(spark, medium, "labels"), "doc_id"
    )
    toxic_text = (
        labelled_df.where("toxic = 1 AND quality = 1 AND lang = 'en'")
        .orderBy(-labelled_df.n_chars)
        .first()
        .text
    )
    clean_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    rows = [
        (20, clean_text),
        (21, f"{generate_text(3, 200)} {passage}"),
        (22, f"{generate_text(4, 200)}#{passage}"),
        (None, generate_text(5, 99)),
    ]
    rows += [
        (20, clean_text),
        (30, toxic_text),
        (31, "spam " * 99),
        (32, apply_random_edits(clean_text, 1, 2)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(33, f"A scrap:{passage}")]

    results = [
        documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], medium), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    ids = [{row.doc_id for row in result.collect()} for result in results]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {30},
        {31, *range(11)},
        {32},
        {33},
        set(),
    ]
    deduped_rows = results[-2].collect()
    assert {row.doc_id: row.text for row in deduped_rows} == {
        **dict(rows[:4]),
        22: f"{generate_text(4, 200)}#",
    }
    assert len(deduped_rows) == 4 and all(
        row.n_chars == len(row.text) for row in deduped_rows
    )


def test_empty_input(spark, small):
    docs_df = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small), name)
    assert docs_df.collect() == []


def test_end_to_end_run_packs_most_documents_without_duplicates(spark, small):
    input_texts = dict(
        queries.read(spark, small, "documents").select("doc_id", "text").collect()
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.glob("*/*/_SUCCESS"))
    first_pieces = corpus_pipeline.run(spark, small).where("piece = 0").collect()
    assert len(set(checkpoint_dir.glob("*/*/_SUCCESS")) - existing_markers) == len(
        corpus_pipeline.STAGES
    )
    assert (
        min(row.length for row in first_pieces) > corpus_pipeline.MIN_WORDS_AFTER_DEDUP
    )
    texts = [input_texts[row.doc_id] for row in first_pieces]
    assert len(input_texts) / 2 < len(texts) == len(set(texts))
    assert min(len(re.findall(r"\S+", text)) for text in texts) >= 50
