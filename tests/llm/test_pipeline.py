"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from collections import Counter

import corpus_pipeline
from lakeward.llm.queries import read_corpus_table
from lakeward.workspace import materialize_as_parquet
from tests.llm.corpus import (
    QUESTION,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    write_corpus,
)


def test_stages_drop_injected_bad_documents_and_retain_clean_ones(spark, tmp_path):
    texts = {n: random_text(n, 100) for n in range(1, 61)} | {0: random_text(0, 3000)}
    bad_texts = {
        70: None,
        71: "1 2 3",
        80: texts[1],
        81: f"{texts[0]} more",
        90: f"So: {QUESTION}",
    }
    rows = [
        (n, text, "en" if n % 7 else None, ["a", "b", None][n % 3], len(text or ""))
        for n, text in (texts | bad_texts).items()
    ]
    tables = {"documents": rows + rows[:2], "benchmark": [(1, QUESTION)]}
    corpus_dir = str(write_corpus(tmp_path, tables))

    docs = with_clashing_columns(read_corpus_table(spark, corpus_dir, "documents"))
    id_counts_by_stage = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_parquet(stage(spark, docs, corpus_dir))
        output_rows = docs.collect()
        assert preserves_clashing_columns(output_rows)
        id_counts_by_stage.append(Counter(row.doc_id for row in output_rows))

    identified, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert identified == Counter([*texts, 1, 2, 80, 81, 90])
    assert deduplicated == Counter([*texts, 90])
    assert decontaminated == Counter(list(texts))
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 3
    assert sharded == mixed and len(
        {(row.shard, row.slot) for row in output_rows}
    ) == len(output_rows)


def test_empty_corpus_produces_empty_shards(spark, empty_corpus):
    shards = corpus_pipeline.run(spark, empty_corpus)
    assert shards.isEmpty() and {"text", "shard", "slot"} <= set(shards.columns)


def test_pipeline_handles_edge_case_corpus(spark, odd_corpus):
    texts = [row.text for row in corpus_pipeline.run(spark, odd_corpus).collect()]
    assert texts and all(texts)
