"""File-path selection over line tables."""

from __future__ import annotations

import pytest

from logweave.sources.lines import distinct_lines, select_files

FILES = [
    "/logs/shop/web0000/access-20250303.log.gz",
    "/logs/shop/web0000/access-20250327.log",
    "/logs/shop/web0001/access-20250303.log.gz",
    "/logs/edge/fra3/edge0000/edge-20250303.log.gz",
    "/logs/shop/web0000/old/access-20250101.log.gz",
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame([(f, 0, "x") for f in FILES], "file string, offset bigint, value string")


@pytest.mark.parametrize(
    "path, expected",
    [
        ("/logs/", FILES),
        ("/logs/shop/", [f for f in FILES if f.startswith("/logs/shop/")]),
        ("/logs/shop/*/access-*.log.gz", [FILES[0], FILES[2]]),
        ("/logs/shop/web000?/access-20250303.log.gz", [FILES[0], FILES[2]]),
        ("/logs/shop/web0000/access-20250327.log", [FILES[1]]),
        ("/logs/shop/web0000", []),
        ("/nothing/*", []),
        ("/logs/*/fra3/*/edge-*.log.gz", [FILES[3]]),
    ],
)
def test_select_files(table, path, expected):
    assert sorted(r.file for r in select_files(table, path).collect()) == sorted(expected)


def test_glob_special_characters_are_literal(spark):
    df = spark.createDataFrame([("/a/b+c(1).log", 0, "x"), ("/a/bbc1.log", 0, "x")], "file string, offset bigint, value string")
    assert [r.file for r in select_files(df, "/a/b+c(?).log").collect()] == ["/a/b+c(1).log"]


def test_distinct_lines_keeps_one_copy(spark):
    rows = [("/f", 1, "a"), ("/f", 1, "a"), ("/f", 2, "a"), ("/g", 1, "a")]
    df = spark.createDataFrame(rows, "file string, offset bigint, value string")
    assert distinct_lines(df).count() == 3
