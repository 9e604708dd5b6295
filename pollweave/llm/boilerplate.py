"""Per-site line deduplication: remove boilerplate lines that appear on a large fraction of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    arrays_zip,
    btrim,
    call_function,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pollweave.execution import checkpoint
from pollweave.functions.numbers import array_sum
from pollweave.llm.corpus import quoted_columns, text_or_empty
from pollweave.operators.joins import lookup_join, unique_column_name

_TRIM_CHARS = " \t\v\f\r"
# Two pages with a smaller fraction of unique content than this have a similarity above 0.8.
_MIN_UNIQUE_CONTENT_RATIO = 0.1


def drop_boilerplate_lines(
    documents: DataFrame,
    host: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages of the same ``host``.

    A line must also appear on at least ``min_pages`` pages, otherwise small hosts would lose all their text. Text is
    split on line feeds, and lines are compared with surrounding whitespace trimmed. Blank lines and lines exactly at
    the ratio are kept. Adds or replaces ``n_lines`` and ``n_lines_dropped``. Use ``try_parse_url`` to extract the host
    from a URL.

    Every row is treated as a page and returned, including duplicates. A line counts once per page. Pages with a null
    host are grouped as one host. Null text stays null and, like empty text, has no lines but still counts as a page.
    Empty input returns no rows.

    ``copies_once`` prevents a frequently crawled article from being classified as boilerplate. Identical texts within
    a host then count as one page, and a line must appear on ``min_pages`` pages that are not near-duplicates, meaning
    that at least 10% of their text is in lines below the ratio.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be above 0")
    site_col, frequent_col, kept_col = (
        unique_column_name(name, documents) for name in ("site", "frequent", "kept")
    )
    keyed_df = documents.withColumn(site_col, xxhash64(col(host), col(host).isNull()))
    lines = split(text_or_empty(), "\n")
    line_hashes = transform(lines, _line_hash)
    line_sizes = transform(lines, octet_length)
    pages_df = keyed_df.select(
        col(site_col).alias("site"),
        line_hashes.alias("lines"),
        line_sizes.alias("sizes"),
    )
    if copies_once:
        pages_df = checkpoint(pages_df.distinct())
        boilerplate_df = _filter_by_unique_content(
            pages_df, _find_frequent_lines(pages_df, max_ratio, min_pages), min_pages
        )
    else:
        boilerplate_df = _find_frequent_lines(pages_df, max_ratio, min_pages)
    joined_df = lookup_join(
        keyed_df, boilerplate_df.toDF(site_col, frequent_col), [site_col]
    )

    hashed_lines = transform(
        lines, lambda line: struct(line.alias("text"), _line_hash(line).alias("hash"))
    )
    content_lines = F.filter(
        hashed_lines,
        lambda line: ~_sorted_array_contains(col(frequent_col), line["hash"]),
    )["text"]
    # Wrap the expression in a generator so that downstream filters do not evaluate it a second time.
    kept_lines = explode_outer(
        when(col(frequent_col).isNotNull(), array(content_lines))
    ).alias(kept_col)
    n_dropped = zeroifnull(size(lines) - array_size(kept_col)).cast("long")
    output_columns = {
        "text": when(n_dropped > 0, concat_ws("\n", kept_col)).otherwise(col("text")),
        "n_lines": when(col("text") != "", size(lines)).otherwise(0).cast("long"),
        "n_lines_dropped": n_dropped,
    }
    return (
        joined_df.select(*quoted_columns(documents), kept_lines)
        .withColumns(output_columns)
        .drop(kept_col)
    )


def strip_boilerplate(documents: DataFrame, host: str = "source") -> DataFrame:
    """Apply :func:`drop_boilerplate_lines` without adding columns, and drop pages that contained only boilerplate.

    Lines shared only by duplicates or near-duplicates are kept. Otherwise all of those pages could be emptied, whereas
    deduplication would have kept one.
    """
    cleaned_df = drop_boilerplate_lines(
        documents.select(host, "text", struct("*").alias("row")), host, copies_once=True
    )
    retained_df = cleaned_df.filter(
        (col("n_lines_dropped") == 0) | col("text").rlike(r"\S")
    )
    return retained_df.withColumn(
        "row", col("row").withField("text", col("text"))
    ).select("row.*")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _find_frequent_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted hashes of the boilerplate lines of each ``site``.

    Both counts are partially aggregated before the shuffle. Regardless of a site's page count, its array length is
    bounded by its average number of lines per page divided by ``max_ratio``.
    """
    lines_df = pages_df.select(
        "site", explode_outer(array_distinct("lines")).alias("line")
    )
    counts_df = (
        lines_df.filter("line <> xxhash64('')")
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
    )
    totals_df = (
        pages_df.groupBy("site")
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_pages)
    )
    line_stats_df = lookup_join(
        counts_df.filter(col("pages") >= min_pages), totals_df, ["site"], "inner"
    )
    frequent_df = line_stats_df.filter(col("pages") / col("total") > max_ratio)
    return frequent_df.groupBy("site").agg(
        sort_array(collect_list("line")).alias("lines")
    )


def _filter_by_unique_content(
    pages_df: DataFrame, frequent_df: DataFrame, min_pages: int
) -> DataFrame:
    """Keep each site's frequent lines that appear on at least ``min_pages`` pages with enough unique content."""
    joined_df = lookup_join(
        pages_df, frequent_df.withColumnRenamed("lines", "frequent"), ["site"], "inner"
    )
    shared_lines = F.filter(
        arrays_zip("lines", "sizes"),
        lambda line: _sorted_array_contains(col("frequent"), line["lines"]),
    )
    shared_df = joined_df.select(
        "site", "sizes", explode_outer(array(shared_lines)).alias("shared")
    )
    unique_pages_df = shared_df.filter(
        array_sum(col("shared.sizes"))
        <= (1 - _MIN_UNIQUE_CONTENT_RATIO) * array_sum(col("sizes"))
    )
    by_line = unique_pages_df.select(
        "site", explode(array_distinct("shared.lines")).alias("line")
    ).groupBy("site", "line")
    boilerplate_df = by_line.count().filter(col("count") >= min_pages)
    return boilerplate_df.groupBy("site").agg(
        sort_array(collect_list("line")).alias("lines")
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search. ``array_contains`` would take quadratic time on a long page of boilerplate."""

    def search_step(low: Column, bit: Column) -> Column:
        probe = low + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, probe) <= value, probe).otherwise(low)

    bits = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0))
    return sorted_array[aggregate(bits, lit(0), search_step)] == value
