"""The corpus pipeline on planted cases. The insult is made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from pollweave.execution import checkpoint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    reference_token_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text(900, 60)
ITEM = generate_text(901, 30)


def write_inputs(spark, input_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, None, "site", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    with_conflicting_columns(
        table(spark, rows + rows[:1], DOCUMENTS_SCHEMA)
    ).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, [(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = {
        doc_id: f"{generate_text(doc_id, 120)}\n{FOOTER}" for doc_id in range(10)
    } | dict(enumerate(EDGE_CASE_TEXTS, start=50))
    # Document 21 only becomes a near-duplicate of document 1 once the footer is removed.
    texts |= {
        20: f"{generate_text(20, 80)}. You idiot.",
        21: apply_random_edits(generate_text(1, 120), 0, 1),
    }
    texts |= {
        22: f"{generate_text(22, 50)} {apply_random_edits(ITEM, 0, 3)}",
        23: f"{FOOTER}\n",
    }
    input_dir = write_inputs(spark, tmp_path, texts)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    remaining_ids = set(texts)

    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20}, {23}, {21}, {22}]
    ):
        docs_df, remaining_ids = (
            checkpoint(stage(spark, docs_df, input_dir)),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == input_dtypes
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    results = collect_by_id(docs_df)
    assert (results[0]["text"], results[0]["n_chars"], results[0]["score"]) == (
        generate_text(0, 120),
        len(generate_text(0, 120)),
        "mine",
    )
    assert {
        doc_id
        for row in corpus_pipeline.run(spark, input_dir).collect()
        for doc_id in row.doc_ids
    } == remaining_ids


def test_keeps_one_of_four_near_duplicate_crawls_with_body_intact(spark, tmp_path):
    article = "\n".join(generate_text(seed, 40) for seed in (500, 501, 502))
    texts = {doc_id: f"menu\n{generate_text(doc_id, 60)}" for doc_id in range(96)}
    input_dir = write_inputs(
        spark,
        tmp_path,
        texts | {96 + n: f"menu\n{article}\nfetched {n}" for n in range(4)},
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = checkpoint(stage(spark, docs_df, input_dir))
    expected = [(doc_id, generate_text(doc_id, 60)) for doc_id in texts] + [
        (96, f"{article}\nfetched 0")
    ]
    assert_same_rows(docs_df.select("doc_id", "text"), expected)


def test_stages_handle_null_ids_threshold_ties_and_very_long_texts(spark, tmp_path):
    # Both land exactly on a threshold: 16 of 20 shingles give similarity 0.8, and 12 of the item's 30 words score 0.4.
    texts = {
        1: generate_text(1, 24),
        2: generate_text(1, 20),
        3: generate_text(901, 12),
        None: generate_text(4, 30),
        5: generate_text(5, 100_000),
    }
    extra_texts = {
        6: f"{generate_text(6, 100_000)}. You idiot.",
        7: f"{generate_text(901, 11)} x y z",
    }
    input_dir = write_inputs(spark, tmp_path, texts | extra_texts)
    docs_df, ids_per_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint(stage(spark, docs_df, input_dir))
        ids_per_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    assert ids_per_stage == [
        {1, 2, 3, None, 5, 7},
        {1, 2, 3, None, 5, 7},
        {1, 3, 5, 7},
        {1, 5, 7},
    ]
    sequences_df = corpus_pipeline.pack_sequences(
        spark, table(spark, texts.items()), input_dir
    )
    assert {
        doc_id
        for row in sequences_df.select("doc_ids").collect()
        for doc_id in row.doc_ids
    } == {1, 2, 3, 5}


def test_cli_writes_all_token_ids_of_retained_documents(spark, tmp_path, destination):
    clean_texts = {
        0: generate_text(0, 900),
        1: generate_text(1, 50),
        2: generate_text(2, 80),
    }
    corpus_pipeline.main(
        [write_inputs(spark, tmp_path, clean_texts | {3: ITEM}), destination]
    )
    written = [
        (doc_id, chunk.tolist())
        for row in spark.read.parquet(destination).collect()
        for doc_id, chunk in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u2"), row.offsets[1:])
        )
    ]
    encoded = zip(
        clean_texts,
        reference_token_ids("byte_bpe_50k.json", clean_texts.values(), end_id=0),
    )
    expected = [
        (doc_id, ids[max(end - 2048, 0) : end])
        for doc_id, ids in encoded
        for end in range(len(ids), 0, -2048)
    ]
    assert len(expected) > len(clean_texts) and sorted(written) == sorted(expected)


def test_cli_handles_empty_corpus(spark, tmp_path, destination):
    corpus_pipeline.main([write_inputs(spark, tmp_path, {}), destination])
    assert spark.read.parquet(destination).count() == 0
