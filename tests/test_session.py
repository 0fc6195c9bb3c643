"""Jobs that leave nothing but their result in the shared folder."""

from __future__ import annotations

import os

import pytest

from lapsekit.session import new_table_path, result_only, write_table


def exists(path: str) -> bool:
    return os.path.exists(path.removeprefix("file:"))


def test_tables_on_the_way_are_deleted(spark):
    paths = []

    def table(name):
        paths.append(new_table_path(spark, name))
        return write_table(spark.range(5), paths[-1])

    @result_only
    def inner(session):
        return table("inner").filter("id > 1")

    @result_only
    def outer(session, least):
        return inner(session).union(table("outer")).filter(f"id > {least}")

    kept = table("kept")
    found = outer(spark, 2)
    assert sorted(r.id for r in found.collect()) == [3, 3, 4, 4] and kept.count() == 5
    assert [exists(p) for p in paths] == [True, False, False]

    @result_only
    def failing(session):
        table("failing")
        raise KeyError("made up")

    with pytest.raises(KeyError):
        failing(spark)
    assert not exists(paths[-1]) and exists(paths[0])
