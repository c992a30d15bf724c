"""Text sinks: names, contents and order of the written files."""

from __future__ import annotations

import gzip
import os

import pytest
from logweave.operators.parse import access_log
from logweave.sources.lines import read_log_files

# Made-up log lines for the test.
LINES = [
    '10.0.0.2 [08/Mar/2024:09:15:02 +0800] "GET /a/b-c/d HTTP/1.1" 200 1 1',
    '10.0.0.1 [08/Mar/2024:10:15:02 +0800] "GET /a-b/c/d HTTP/1.1" 200 1 2',
    '10.0.0.1 [08/Mar/2024:10:15:03 +0800] "GET /a-b/c/d HTTP/1.1" 404 1 2',
]


def read_text(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def report_files(spark, out):
    """Lines of every report file, found through the manifest."""
    manifest = spark.read.parquet(f"{out}/manifest").collect()
    assert sorted(f"folder={r.folder}" for r in manifest) == sorted(n for n in os.listdir(f"{out}/files") if "=" in n)
    return {r.file: read_text(f"{out}/files/folder={r.folder}") for r in manifest}


def test_read_log_files_plain_compressed_nested(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "a" / "b").mkdir(parents=True)
    (root / "top.log").write_text(LINES[0] + "\n" + LINES[1] + "\r\n")
    with gzip.open(root / "a" / "b" / "deep.log.gz", "wt") as fh:
        fh.write(LINES[2] + "\n\n")
    rows = read_log_files(spark, str(root)).collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.file.endswith("deep.log.gz")) == 2
    assert access_log(read_log_files(spark, str(root)), columns=("status",)).where("status = 404").count() == 1
