"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains the tables ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabulary files
are loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, expr, lit

from pollweave.execution import checkpoint
from pollweave.llm import packing, quality, token_files, warc
from pollweave.llm.abuse_grammar import AbuseGrammar
from pollweave.llm.boilerplate import drop_boilerplate_lines
from pollweave.llm.corpus import materialize
from pollweave.llm.decontamination import with_contamination
from pollweave.llm.embedding_dedup import MatchConfig, cluster_embeddings
from pollweave.llm.encoding import tokenizer_path
from pollweave.llm.jaccard_join import cluster_by_jaccard
from pollweave.llm.pseudonyms import pseudonymise
from pollweave.llm.search import Bm25, search
from pollweave.llm.signatures import build_index
from pollweave.llm.token_counts import with_token_counts
from pollweave.llm.toxicity import fit_grammar, with_toxicity
from pollweave.sources.files import create_scratch_folder
from pollweave.sources.tables import table_path

log = logging.getLogger(__name__)

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.pollweave.pseudonymSecret"
_EXAMPLE_KEY = "example key, known to everyone"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate that selects the 25% of documents whose labels are held out for evaluation."""
    return expr("crc32(string(doc_id)) % 4 <=> 2")


def train_grammar(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> AbuseGrammar:
    return fit_grammar(
        documents_df, read(spark, data_dir, "labels").filter(~held_out())
    )


def _split_documents(documents_df: DataFrame, **options) -> DataFrame:
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    return packing.tokenize_and_split(
        documents_df, tokenizer_file, end_id=0, capacity=SEQUENCE_TOKENS, **options
    )


def build_training_sequences(
    documents_df: DataFrame, cached_words: int | None = None
) -> DataFrame:
    """Assemble the sequences planned by :func:`plan_packed_chunks`, with token ids as little-endian uint16."""
    chunks_df = materialize(
        _split_documents(documents_df, cached_words=cached_words, id_bytes=2)
    )
    return packing.assemble_sequences(
        chunks_df, packing.pack(chunks_df.drop("ids"), SEQUENCE_TOKENS)
    )


def plan_packed_chunks(documents_df: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks_df = _split_documents(documents_df)
    packed_df = packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "partition",
        "gap",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a grammar trained without the held-out labels."""
    documents_df = read(spark, data_dir, "documents")
    scored_df = with_toxicity(
        documents_df, train_grammar(spark, documents_df, data_dir)
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "worst_clause",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return cluster_by_jaccard(
        read(spark, data_dir, "documents"), shingle_words=4, percent=85
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files and read back each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir, min_bytes=0)
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rule and the learned decision list."""
    documents_df = read(spark, data_dir, "documents").select("doc_id", "text")
    statistics_df = checkpoint(quality.with_text_statistics(documents_df).drop("text"))
    rules = quality.learn_decision_list(statistics_df, read(spark, data_dir, "labels"))
    log.info("learned quality rules:\n%s", rules)
    return statistics_df.withColumn("kept", rules.verdict()).drop("n_lines")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = with_token_counts(
        read(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model")
    )
    n_bytes_expr = "bigint(zeroifnull(octet_length(text))) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes_expr, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item and report each document's best match."""
    flagged_df = with_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        "score",
        "n_items",
        "item_id",
        "span_start",
        "span_end",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's stream offset, token count and checksum."""
    token_dir = create_scratch_folder(spark, "tokens")
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(
        read(spark, data_dir, "documents"), token_dir, tokenizer_file, end_id=2
    )
    stored_df = (
        token_files.read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return token_files.with_stream_offset(stored_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned_df = drop_boilerplate_lines(read(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms, using the key configured in ``PSEUDONYM_KEY_SETTING``.

    If that config is unset, a publicly known example key is used and ``public_key`` is true.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _EXAMPLE_KEY)
    if key == _EXAMPLE_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymised_df = pseudonymise(read(spark, data_dir, "documents"), key.encode())
    pii_kinds = array_join("kinds", ",").alias("kinds")
    uses_example_key = lit(key == _EXAMPLE_KEY).alias("public_key")
    return pseudonymised_df.select(
        "doc_id", "text", "n_pseudonyms", pii_kinds, uses_example_key
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into training sequences."""
    return plan_packed_chunks(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and links at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(
        read(spark, data_dir, "embeddings"), MatchConfig(min_cosine=0.9)
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = build_index(read(spark, data_dir, "documents"))
    return search(
        index, read(spark, data_dir, "benchmark"), top=10, scoring=Bm25(k1=8, b=90)
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, max(coalesce(html, '')) AS payload FROM pages WHERE page_id IS NOT NULL GROUP BY page_id
), compared AS (
    SELECT *, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, i // 8 * 10 + 1, 10))::BIGINT >> 35 - i % 8 * 5) % 32
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM compared
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS total
    FROM documents
), lines AS (
    SELECT page, source, total, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered WHERE text <> '')
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS holders
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
), judged AS (
    SELECT *, bare <> '' AND holders >= 3 AND 100 * holders > 2 * total AS dropped FROM counted
), rebuilt AS (
    SELECT page, count(*) AS n_lines, count(*) FILTER (dropped) AS n_lines_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept
    FROM judged GROUP BY page
)
SELECT doc_id, source, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM numbered LEFT JOIN rebuilt USING (page)
"""
