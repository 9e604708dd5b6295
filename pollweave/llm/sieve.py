"""Bloom filter join of texts to a lookup table that matches few of them, avoiding a shuffle of the unmatched texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from pollweave.execution import checkpoint
from pollweave.operators.joins import lookup_join, salted_join, unique_column_name

# The Bloom filter is a table of at most this many 64-bit cells, about 24 MB when broadcast.
SIEVE_CELLS = 1 << 19


def sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` on integer keys, optimized for wide rows that are cheaper to scan twice than to shuffle.

    If the lookup table is too large to broadcast, a Bloom filter is built from its keys and only rows that pass the
    filter are shuffled. A saturated filter slows the join but does not change the result. The filter is skipped when
    there are more keys than bits.
    """
    return lookup_join(rows, lookup, keys, how, if_large=_bloom_filter_join)


def _bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if lookup.count() > 64 * SIEVE_CELLS:
        return salted_join(rows, lookup, keys, how)
    cell_col = unique_column_name("cell", rows)
    bits_col = unique_column_name("bits", rows)
    key_hash = xxhash64(*(col(key).cast("long") for key in keys))
    cell_index = pmod(shiftright(key_hash, 6), lit(SIEVE_CELLS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = checkpoint(
        lookup.groupBy(cell_index.alias(cell_col)).agg(bit_or(bit_mask).alias(bits_col))
    )

    probed_df = rows.withColumn(cell_col, cell_index).join(
        broadcast(bloom_df), cell_col, "left"
    )
    may_match = zeroifnull(bits_col).bitwiseAND(bit_mask) != 0
    joined_df = salted_join(
        probed_df.filter(may_match).drop(cell_col, bits_col), lookup, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        probed_df.filter(~may_match).drop(cell_col, bits_col), allowMissingColumns=True
    )
