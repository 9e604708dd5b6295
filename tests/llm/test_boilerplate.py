"""Tests for boilerplate removal based on the fraction of a host's pages that contain each line."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from pollweave.llm import queries
from pollweave.llm.boilerplate import drop_boilerplate_lines, strip_boilerplate
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, collect_rows

PAGES_SCHEMA = "doc_id long, source string, text string"
LONG_PAGE = "\n".join(f"line {i}\nmenu" for i in range(50_000))
EDGE_CASE_PAGES = [
    (None, source, text)
    for source in (None, "", "a")
    for text in [*EDGE_CASE_TEXTS, "menu\n\nx"] * 3
]
EDGE_CASE_PAGES += [(1, "a", LONG_PAGE)]


def test_drops_lines_by_per_host_page_frequency(spark, either_join):
    pages = [
        (1, "a", "menu\nfirst\nhalf\n\nmenu", "first\nhalf\n", 2),
        (2, "a", "  menu\r\nhalf\n\nown\nown\nown", "half\n\nown\nown\nown", 1),
        (3, "a", "menu", "", 1),
        (4, "a", None, None, 0),
        (5, "b", "menu\nalone", "menu\nalone", 0),
        (None, None, "footer\nx", "x", 1),
        (None, None, "footer\ny", "y", 1),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [page[:3] for page in pages], PAGES_SCHEMA),
        "n_lines_dropped",
        "_site",
        "_kept",
    )
    cleaned_df = drop_boilerplate_lines(pages_df, max_ratio=0.5, min_pages=2)
    expected = [
        (doc_id, text, num_dropped, "mine") for doc_id, _, _, text, num_dropped in pages
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines_dropped", "_page"), expected
    )
    assert cleaned_df.columns == [*pages_df.columns, "n_lines"]


def test_strip_boilerplate_preserves_duplicate_articles(spark, either_join):
    bodies = ["title\narticle"] * 5 + [f"story {i}" for i in range(10)]
    pages_df = table(
        spark,
        [(doc_id, "a", f"menu\n{body}") for doc_id, body in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    assert_same_rows(
        strip_boilerplate(pages_df).select("doc_id", "text"), list(enumerate(bodies))
    )
    assert drop_boilerplate_lines(pages_df).filter("text = ''").count() == 5


def test_drops_all_template_lines_regardless_of_template_length(spark):
    templates = {
        str(size): "\n".join(map(str, range(size)))
        for size in (1, 2, 3, 4, 5, 8, 9, 30_000)
    }
    pages = [
        (n, host, f"\n{template}\nstory {n}")
        for host, template in templates.items()
        for n in range(3)
    ]
    cleaned_df = drop_boilerplate_lines(table(spark, pages, PAGES_SCHEMA)).select(
        "text", "n_lines_dropped"
    )
    assert_same_rows(cleaned_df, [(f"\nstory {n}", int(host)) for n, host, _ in pages])


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_PAGES, [], None], ids=["odd", "empty", "generated"]
)
def test_query_matches_reference_sql(spark, medium_dir, tmp_path, rows):
    pages_df = (
        queries.read(spark, medium_dir, "documents")
        if rows is None
        else table(spark, rows, PAGES_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect().register("documents", pages_df.toArrow())
    expected = connection.sql(queries.TEXTS_WITHOUT_BOILERPLATE_SQL).to_arrow_table()
    assert_same_table(queries.texts_without_boilerplate(spark, str(tmp_path)), expected)
    assert rows == [] or any(expected["n_lines_dropped"].to_pylist())


def test_query_matches_python_reference(spark, medium_dir):
    pages = collect_rows(
        queries.read(spark, medium_dir, "documents").select("doc_id", "source", "text")
    )
    pages_per_source = Counter(source for _, source, _ in pages)
    pages_per_line = Counter(
        (source, line)
        for _, source, text in pages
        for line in set(map(str.strip, text.split("\n")))
    )

    def should_keep_line(source: str, line: str) -> bool:
        return (
            not line
            or pages_per_line[source, line] < 3
            or 50 * pages_per_line[source, line] <= pages_per_source[source]
        )

    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if should_keep_line(source, line.strip())
            ),
        )
        for doc_id, source, text in pages
    ]
    assert_same_rows(
        queries.texts_without_boilerplate(spark, medium_dir).select("doc_id", "text"),
        expected,
    )
