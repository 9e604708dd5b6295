"""Corpus pipeline: remove toxic content, boilerplate, near-duplicates and benchmark contamination, then pack sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage processes full
texts of any length and returns an empty DataFrame for empty input. All stages except the last preserve the input
columns, regardless of their names; nulls in columns that a stage does not read pass through.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pollweave.llm import queries
from pollweave.llm.boilerplate import strip_boilerplate
from pollweave.llm.decontamination import drop_contaminated
from pollweave.llm.jaccard_join import drop_near_duplicates
from pollweave.llm.toxicity import drop_toxic
from pollweave.session import build_session
from pollweave.sources.files import create_scratch_folder
from pollweave.sources.tables import write_table

# Earlier stages have already increased executor memory usage, so packing uses a smaller word cache than standalone.
MAX_CACHED_WORDS = 450_000


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the grammar fitted to the training labels. The threshold is inclusive.

    Each row is scored independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    return drop_toxic(docs, queries.train_grammar(spark, docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines, update ``n_chars`` and drop documents that become empty.

    Null and empty texts are kept, as are lines exactly at the ratio threshold and articles shared only by their
    near-duplicates. Duplicate rows are counted once and are all kept. Null sources are treated as a single source.
    """
    cleaned = strip_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster linked by Jaccard similarity >= 0.8 over five-word shingles.

    Texts with no words are all kept. Rows with a null id are dropped; for duplicate ids, the maximum text is used.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item. The threshold is inclusive.

    Each row is scored independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences with token ``ids`` (little-endian uint16), ``doc_ids`` and ``offsets``.

    A null text is encoded as just the end-of-text token. Rows with a null id are dropped; for duplicate ids, the
    maximum text is used. Chunks of equal length are ordered by ``doc_id``.
    """
    return queries.build_training_sequences(docs, MAX_CACHED_WORDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new Parquet table for the sequences and their token ids"
    )
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
