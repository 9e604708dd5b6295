"""Round-trip tests for the range coder and token files."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollweave.llm import queries
from pollweave.llm.encoding import tokenizer_path
from pollweave.llm.range_coder import MAX_VOCABULARY_SIZE, compress, decompress
from pollweave.llm.token_files import (
    read_token_files,
    with_stream_offset,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import SPARK_EXCEPTIONS, assert_same_rows, collect_rows

VOCABULARY_FILE = "word_bpe_49k.json"


def bits_per_id(ids, vocabulary_size: int) -> float:
    ids = np.asarray(ids, np.uint32)
    compressed = compress(ids, vocabulary_size)
    assert np.array_equal(decompress(compressed, len(ids), vocabulary_size), ids)
    return 8 * len(compressed) / max(len(ids), 1)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 1, 299]) | st.integers(0, 299), max_size=40))
def test_short_blocks_round_trip(ids):
    bits_per_id(ids, 300)


@pytest.mark.parametrize("vocabulary_size", [1, 2, 50_000, MAX_VOCABULARY_SIZE])
def test_random_and_constant_ids_round_trip(vocabulary_size):
    random_ids = np.random.default_rng(0).integers(0, vocabulary_size, 200_001)
    assert bits_per_id(random_ids, vocabulary_size) < np.log2(vocabulary_size) + 1.5
    assert bits_per_id(np.full(50_000, vocabulary_size - 1), vocabulary_size) < 0.5


def test_compression_uses_every_context_order():
    rng = np.random.default_rng(0)
    order0_ids = rng.integers(0, 16, 200_000)
    successor = rng.permutation(1000)
    pair_successor = rng.integers(0, 64, (64, 64))
    order1_ids, order2_ids = [0], [0, 1]
    for draw in rng.integers(0, 20_000, 200_000).tolist():
        order1_ids.append(draw if draw < 1000 else successor[order1_ids[-1]])
        order2_ids.append(
            draw % 64 if draw < 1000 else pair_successor[order2_ids[-2], order2_ids[-1]]
        )
    assert (
        bits_per_id(order0_ids, 1000) < 4.4
        and bits_per_id(order1_ids, 1000) < 2
        and bits_per_id(order2_ids, 1000) < 2
    )


def test_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="below"):
        compress(np.array([5], np.uint32), 5)


def test_documents_round_trip_in_order_across_blocks_and_files(spark, destination):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 100_000),
                *(generate_text(seed, 40) for seed in range(30)),
            ],
            start=-5,
        )
    )
    rows = [*reversed(texts.items()), (9, texts[9]), (9, "a"), (None, "without an id")]
    write_token_files(
        with_conflicting_columns(table(spark, rows)),
        destination,
        tokenizer_path(VOCABULARY_FILE),
        2,
        block_ids=500,
    )
    ids = reference_token_ids(VOCABULARY_FILE, texts.values(), 2)
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        (np.array(token_ids, "<u4").tobytes() for token_ids in ids),
    )
    assert_same_rows(
        with_stream_offset(read_token_files(spark, destination)).select(
            "doc_id", "start", "ids"
        ),
        expected,
    )


def test_empty_table_writes_nothing(spark, destination):
    assert (
        write_token_files(
            make_documents_df(spark, []),
            destination,
            tokenizer_path(VOCABULARY_FILE),
            2,
        )
        == 0
    )
    assert with_stream_offset(read_token_files(spark, destination)).count() == 0


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-1],
        lambda data: data[:40] + bytes([data[40] ^ 1]) + data[41:],
    ],
)
def test_corrupted_block_fails_checksum(spark, destination, damage):
    write_token_files(
        make_documents_df(spark, [generate_text(0, 30)]),
        destination,
        tokenizer_path(VOCABULARY_FILE),
        2,
    )
    (file,) = Path(destination).glob("*.tok")
    # The block is corrupted on purpose.
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(SPARK_EXCEPTIONS, match="checksum"):
        read_token_files(spark, destination).collect()


def test_query_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(
            collect_rows(
                queries.read(spark, small_dir, "documents").select("doc_id", "text")
            )
        )
    )
    ids = reference_token_ids(VOCABULARY_FILE, texts, 2)
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_same_rows(queries.stored_token_ids(spark, small_dir), expected)
