"""Skew-tolerant joins between large tables and lookup tables of unknown size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    getbit,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pollweave.execution import MAX_BROADCAST_BYTES, checkpoint, observed_checkpoint

JoinFunction = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]

ROWS_PER_SALT = 100_000
_MAX_HOT_KEYS = 1000
_SAMPLED_SHARE = 0.01
_HASH_TABLE_BYTES_PER_ROW = 24
# Each Bloom filter row holds a block number and this many 64-bit words. The largest filter can still be broadcast.
_BLOOM_FILTER_WORDS = 4
_MAX_SCREEN_BLOCKS = 400_000
_KEYS_PER_BLOCK = 16
_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def unique_column_name(base_name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``tables``, ignoring case."""
    existing_names = {name.lower() for table in tables for name in table.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread each one across several tasks.

    Adaptive query execution alone is not enough: it detects skew by compressed size, and large numbers of identical
    rows compress to almost nothing.
    """
    salt_col = unique_column_name("salt", rows, lookup)
    num_salts_col = unique_column_name("salts", rows, lookup)
    hot_keys = broadcast(checkpoint(_find_hot_keys(rows, keys, num_salts_col)))
    num_salts = coalesce(num_salts_col, lit(1))
    # Salt by input partition ID, which separates identical rows and is stable across task retries.
    # Rows with a null join key never match, so they can take any salt.
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    row_salt = when(has_null_key, spark_partition_id()).otherwise(
        spark_partition_id() % num_salts
    )
    salted_rows = (
        rows.join(hot_keys, keys, "left")
        .withColumn(salt_col, row_salt)
        .drop(num_salts_col)
    )
    replicated_lookup = (
        lookup.join(hot_keys, keys, "left")
        .withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
        .drop(num_salts_col)
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)


def screened_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a :func:`salted_join` with a Bloom pre-filter, for lookups that match few rows.

    The lookup keys populate a broadcast Bloom filter. Rows that it rejects have no match and skip the shuffle.
    A saturated filter lets more false positives through to the join, which costs time but does not change the result.
    """
    # Equal values of different types have different hashes.
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return salted_join(rows, lookup, keys, how)
    block_col = unique_column_name("block", rows, lookup)
    words_col = unique_column_name("words", rows, lookup)
    key_hash = xxhash64(*keys)
    num_blocks = min(lookup.count() // _KEYS_PER_BLOCK + 1, _MAX_SCREEN_BLOCKS)
    block_index = shiftrightunsigned(key_hash, 6 * _BLOOM_FILTER_WORDS) % num_blocks
    bit_positions = [
        shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOOM_FILTER_WORDS)
    ]
    bitmasks = array(
        *(
            bit_or(call_function("shiftleft", lit(1).cast("long"), position))
            for position in bit_positions
        )
    )
    bloom_filter = broadcast(
        checkpoint(
            lookup.groupBy(block_index.alias(block_col)).agg(bitmasks.alias(words_col))
        )
    )
    might_match = [
        block_index == col(block_col),
        *(
            getbit(col(words_col)[word], position) == 1
            for word, position in enumerate(bit_positions)
        ),
    ]

    joined = salted_join(
        rows.join(bloom_filter, might_match, "left_semi"), lookup, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    if_large: JoinFunction = salted_join,
) -> DataFrame:
    """Run an inner, left, semi or anti join to a smaller table without sending all rows of a hot key to one task.

    The lookup is broadcast if its size in bytes is within the limit. Otherwise it is joined using ``if_large``.
    """
    keys = list(keys)
    if not _is_materialized(lookup):
        lookup = checkpoint_with_size(lookup)
    if size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), keys, how)
    return if_large(rows, lookup, keys, how)


def checkpoint_with_size(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and cache the size observed during the write, so :func:`size_in_bytes` needs no extra job."""
    checkpointed, metrics = observed_checkpoint(rows, size=_total_bytes(rows))
    _size_cache[checkpointed] = metrics["size"]
    return checkpointed


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate the memory ``rows`` would use in a broadcast hash table, including strings and arrays."""
    return (
        _size_cache[rows]
        if rows in _size_cache
        else rows.agg(_total_bytes(rows)).first()[0]
    )


def _total_bytes(rows: DataFrame) -> Column:
    return coalesce(
        F.sum(
            _estimate_value_bytes(struct("*"), rows.schema) + _HASH_TABLE_BYTES_PER_ROW
        ),
        lit(0),
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind.fields
            ),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _estimate_value_bytes(
            map_keys(value), keys_type
        ) + _estimate_value_bytes(map_values(value), values_type)
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            ),
            slot_bytes,
        )
    return slot_bytes


def _is_materialized(rows: DataFrame) -> bool:
    """Check whether the plan only projects or filters a checkpoint or local relation, making it cheap to re-read."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LocalRelation" or (
        plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()
    )


def _find_hot_keys(rows: DataFrame, keys: list[str], num_salts_col: str) -> DataFrame:
    """Find the most frequent keys in a sample and the salt count each needs. This affects performance, not results."""
    grouped_sample = rows.select(*keys).sample(_SAMPLED_SHARE, seed=0).groupBy(*keys)
    salt_counts = grouped_sample.agg(
        ceil(count("*") / (_SAMPLED_SHARE * ROWS_PER_SALT))
        .cast("int")
        .alias(num_salts_col)
    )
    return (
        salt_counts.filter(col(num_salts_col) > 1)
        .orderBy(desc(num_salts_col))
        .limit(_MAX_HOT_KEYS)
    )
