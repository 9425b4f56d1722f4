"""Tests for compressed deliveries and lakes."""

import gzip
import random
import re

import pyarrow.parquet as pq
import pytest
from hooplake.sources.csv import csv_scan, csv_write
from tests.support import assert_rows, list_data_files, make_df, settings

NOTES_SCHEMA = "note STRING, again STRING"
ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SINGLE_TASK_CONFIG = {"spark.sql.files.minPartitionNum": 1}


def _write_part_files(directory, contents: list[bytes], suffix: str = ".csv.gz") -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for index, content in enumerate(contents):
        (directory / f"part-{index}{suffix}").write_bytes(
            gzip.compress(content) if suffix.endswith(".gz") else content
        )
    return str(directory)


def test_gzipped_parts_are_small_and_round_trip(spark, tmp_path):
    schema = "number INT, note STRING"
    rows = [
        (number, 'a "note",\nin two lines' if number % 3 else None)
        for number in range(9000)
    ]
    csv_write(
        make_df(spark, rows, schema).repartition(3), f"{tmp_path}/notes.csv", gzip=True
    )
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 8 * len(
        rows
    )
    assert_rows(csv_scan(spark, f"{tmp_path}/notes.csv", schema), rows)


@pytest.mark.parametrize("batch_lines", [1, 3, 10_000])
def test_gzipped_parts_preserve_null_duplicate_and_edge_case_rows(
    spark, tmp_path, batch_lines
):
    # Synthetic data, including a byte that is invalid UTF-8.
    parts = {
        b'note,again\n,\n"",\na,b\na,b\n': [
            (None, None),
            (None, None),
            ("a", "b"),
            ("a", "b"),
        ],
        b'\n\r\n\n\n"NOTE",Again\r\n\n"a\n\nb,c\n",""\r\n\n': [("a\n\nb,c\n", None)],
        b"\xef\xbb\xbfnote,again\nnote,again\n\xff,\0": [
            ("note", "again"),
            ("�", "\0"),
        ],
        b'note,again\n6-10","\nnote,again\n"': [('6-10"', "\nnote,again\n")],
        b"note,again": [],
        b"\n\n": [],
        b"": [],
    }
    expected = [row for rows in parts.values() for row in rows]
    with settings(spark, SINGLE_TASK_CONFIG | {ARROW_BATCH_SIZE_SETTING: batch_lines}):
        assert_rows(
            csv_scan(
                spark,
                _write_part_files(tmp_path / "plain", list(parts), ".csv"),
                NOTES_SCHEMA,
            ),
            expected,
        )
        assert_rows(
            csv_scan(
                spark,
                _write_part_files(tmp_path / "gzipped", list(parts)),
                NOTES_SCHEMA,
            ),
            expected,
        )
