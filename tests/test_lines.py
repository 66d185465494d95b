"""Numbered lines of text files that are read in many splits."""

from __future__ import annotations

import os

import pytest

from pluvio.sources.lines import number_lines, scan_lines
from pluvio.streaming import pipelines
from pluvio.streaming.sources import raw_file_stream

SPLIT_BYTES = 64

# Made-up files: lines shorter and much longer than a split, empty ones, and several ways to end a file.
FILES = {
    "a.json": "\n".join(f"line {i} " + "é" * (i % 40) for i in range(300)) + "\n",
    "b.json": "x" * 1000 + "\n\n\n" + "y" * 500 + "\r\nlast, without an end",
    "deep/er/c.json": "\n" * 200,
    "same.json": "same\n" * 100,
    "empty.json": "",
}


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _write(root: str) -> list[tuple]:
    """Write the files and return every (file_path, line_number, line)."""
    expected = []
    for name, text in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
        parts = text.removesuffix("\n").split("\n") if text else []
        expected += [(name, i, line) for i, line in enumerate(parts, 1)]
    return sorted(expected)


@pytest.mark.parametrize("broadcast_below", ["10MB", "-1"])
def test_lines_of_split_files_keep_their_numbers(spark, scratch, small_splits, broadcast_below):
    expected = _write(scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_below)
    try:
        scanned = scan_lines(spark, scratch, "*.json")
        assert scanned.where("file_path = 'a.json'").select("split_start").distinct().count() > 50
        assert sorted(map(tuple, number_lines(scanned).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_folder_of_empty_files_has_no_lines(spark, scratch):
    open(os.path.join(scratch, "empty.json"), "w").close()
    assert number_lines(scan_lines(spark, scratch)).collect() == []


def test_streamed_lines_are_quarantined_with_their_numbers(spark, scratch, small_splits):
    expected = _write(f"{scratch}/landing")
    out = [f"{scratch}/{name}" for name in ("bronze", "quarantine", "checkpoint")]
    pipelines.raw_to_bronze(raw_file_stream(spark, f"{scratch}/landing", 2), *out).awaitTermination()
    rejected = pipelines.read_batches(spark, out[1], ["file_path", "line_number", "line"])
    assert sorted(map(tuple, rejected.collect())) == expected
