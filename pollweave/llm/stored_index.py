"""A persistent signature index that supports incremental appends.

Each signature depends only on its own document, and the statistics behind the term weights are additive. New documents
are therefore appended as a new part without rewriting existing files, and rankings are identical to a full rebuild's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from pollweave.llm.corpus import select_unique_texts
from pollweave.llm.sieve import sparse_join
from pollweave.llm.signatures import SignatureIndex, build_index
from pollweave.sources import commits
from pollweave.sources.files import Folder

_EMPTY_MANIFEST = {"parts": [], "documents": 0, "terms": 0}
# Each signature block is a row of about 1 MB. By default, Parquet buffers 100 rows before checking their size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


class StoredIndex:
    """Signatures and term counts of a corpus, stored at ``path``. Texts stay in the corpus and must not be modified."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)

    def extend(self, documents_df: DataFrame) -> int:
        """Index documents with a new ``doc_id`` using :func:`build_index`, and return how many have at least one term.

        The input may be an incremental batch or the full corpus. A part becomes visible only once it is committed, so
        an interrupted call does not affect results and repeated calls are idempotent.
        """
        previous_commit = commits.last_commit(self._folder)
        manifest = previous_commit or _EMPTY_MANIFEST
        texts_df = documents_df.select(
            col("doc_id").cast("long").alias("doc_id"), "text"
        )
        if manifest["parts"]:
            indexed_ids_df = self._read(
                manifest, "blocks", "doc_ids array<long>"
            ).select(explode("doc_ids").alias("doc_id"))
            # Force a sort-merge join: Spark estimates explode's output at its input row count and would broadcast it.
            new_ids_df = (
                texts_df.select("doc_id")
                .distinct()
                .join(indexed_ids_df.hint("merge"), "doc_id", "left_anti")
            )
            texts_df = sparse_join(texts_df, new_ids_df, ["doc_id"], "left_semi")
        new_index = build_index(texts_df)
        if new_index.n_documents or not previous_commit:
            parts = manifest["parts"] + (
                [self._write(new_index)] if new_index.n_documents else []
            )
            totals = {
                "documents": manifest["documents"] + new_index.n_documents,
                "terms": manifest["terms"] + new_index.n_terms,
            }
            commits.write_commit(
                self._folder, previous_commit, {"parts": parts, **totals}
            )
        return new_index.n_documents

    def load(self, documents_df: DataFrame) -> SignatureIndex:
        """Load the index for searching. ``documents_df`` supplies all its texts; unindexed documents never match."""
        manifest = commits.last_commit(self._folder)
        if manifest is None:
            raise FileNotFoundError(f"no index has been stored at {self._path}")
        blocks_df = self._read(
            manifest,
            "blocks",
            "doc_ids array<long>, lengths array<long>, slices binary",
        )
        partial_counts_df = self._read(
            manifest, "vocabulary", "term long, holders long"
        )
        vocabulary_df = partial_counts_df.groupBy("term").agg(
            F.sum("holders").alias("holders")
        )
        return SignatureIndex(
            select_unique_texts(documents_df),
            blocks_df,
            vocabulary_df,
            manifest["documents"],
            manifest["terms"],
        )

    def _write(self, index: SignatureIndex) -> str:
        part = self._folder.create_own_folder("part")
        index.blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{self._path}/{part}/blocks"
        )
        index.vocabulary.write.parquet(f"{self._path}/{part}/vocabulary")
        return part

    def _read(self, manifest: commits.Commit, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{part}/{table}" for part in manifest["parts"])
        )
