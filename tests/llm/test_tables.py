"""Stored tables outlive the block they are made in only if asked to."""

from __future__ import annotations

import pytest

from tickflow.llm.tables import stored, temporary_tables
from tickflow.sources.paths import is_directory


def folder(df) -> str:
    return df.inputFiles()[0].rsplit("/", 1)[0]


def test_temporary_tables_are_removed(spark):
    with temporary_tables(spark) as keep:
        first = folder(stored(spark.range(5), "first"))
        with temporary_tables(spark) as keep_inner:
            second = folder(stored(spark.range(6), "second"))
            third = keep_inner(spark.range(7), "third")
        assert not is_directory(spark, second)
        inner = folder(third)
        assert third.count() == 7
        fourth = keep(third.where("id > 1"), "fourth")
    assert not is_directory(spark, first)
    assert not is_directory(spark, inner)
    assert fourth.count() == 5
    assert stored(fourth, "fifth").count() == 5


def test_removed_after_an_error(spark):
    with pytest.raises(ValueError), temporary_tables(spark):
        made = folder(stored(spark.range(5), "first"))
        raise ValueError
    assert not is_directory(spark, made)
