"""Archived objects hold exactly each raw file's lines, in order, across reruns."""

from __future__ import annotations

import os
from collections import defaultdict

from pluvio.sources import archive, tables
from tests.conftest import data_root


def test_archive_round_trip_and_rerun(spark, scratch):
    data = os.path.join(data_root(), "sf0.1")
    raw = tables.raw_lines(spark, data)
    files = defaultdict(list)
    for r in raw.collect():
        files[r.file_path].append((r.line_number, r.line))
    root = os.path.join(scratch, "objects")
    for attempt in range(2):
        report = archive.archive_raw_files(raw, root, os.path.join(scratch, f"report{attempt}"), "/backup/raw/")
        rows = {r.file_path: r for r in report.collect()}
        assert set(rows) == set(files)
        for path, lines in files.items():
            assert rows[path].archive_path == "backup/raw/" + path
            assert rows[path].lines == len(lines)
            with open(os.path.join(root, rows[path].archive_path), encoding="utf-8") as fh:
                text = fh.read()
            assert text == "".join(line + "\n" for _, line in sorted(lines))


def test_no_archive_root_skips(spark):
    raw = tables.raw_lines(spark, os.path.join(data_root(), "sf0.001"))
    assert archive.archive_raw_files(raw, None, "unused") is None
