"""Test atomic commits to published tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from pollweave.sources.files import Folder
from pollweave.sources.published import PublishedTable
from tests.support import (
    SPARK_EXCEPTIONS,
    assert_same_rows,
    list_data_files,
    inject_failure,
)


def make_numbers_df(spark, *values):
    return spark.createDataFrame(
        [(value // 10, value) for value in values], "tens int, value int"
    )


def test_failed_write_preserves_previous_version(spark, destination):
    table = PublishedTable(spark, destination)
    table.replace(make_numbers_df(spark, 1), {"source": "first"})
    with pytest.raises(SPARK_EXCEPTIONS):
        table.replace(inject_failure(make_numbers_df(spark, 2)), {"source": "second"})
    assert_same_rows(table.read(), [(0, 1)])
    assert table.note() == {"source": "first"}
    assert_same_rows(table.replace(make_numbers_df(spark, 3)), [(0, 3)])


def test_replace_retains_at_most_two_copies_and_can_read_from_same_table(
    spark, destination
):
    table = PublishedTable(spark, destination)
    table.replace(make_numbers_df(spark, 0))
    for version in range(2, 10):
        table.replace(table.read().withColumn("value", col("value") + 1))
        assert table.last_commit()["version"] == version
    assert_same_rows(table.read(), [(0, 8)])
    assert Folder(spark, destination).entries() == ["_commits", "copy-0", "copy-1"]


def test_merge_rewrites_only_affected_partitions(spark, destination):
    table = PublishedTable(spark, destination, col("tens"))
    table.replace(make_numbers_df(spark, 1, 2, 11, 21))
    unaffected_files = list_data_files(table.read(["2"]))
    table.merge(
        make_numbers_df(spark, 3, 11, 31), lambda df: df.filter("value NOT IN (1, 11)")
    )
    assert_same_rows(table.read(), make_numbers_df(spark, 2, 3, 21, 31))
    assert list_data_files(table.read(["2"])) == unaffected_files
    assert sorted(table.last_commit()["parts"]) == ["0", "2", "3"]


def test_reading_unpublished_table_raises(spark, destination):
    with pytest.raises(FileNotFoundError):
        PublishedTable(spark, destination).read()


def test_commit_file_is_never_overwritten(spark, destination):
    folder = Folder(spark, destination)
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"
