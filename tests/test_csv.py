"""Tests for whole-file and split CSV reads and conversion. All files are synthetic; some are deliberately malformed."""

import csv as python_csv
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hooplake.errors import InvalidArgument
from hooplake.sources import csv
from hooplake.sources.schemas import SCHEMAS
from tests.support import (
    SPARK_ERRORS,
    assert_rows,
    make_df,
    get_physical_plan,
    settings,
)

SCHEMA = "note STRING, id INT, again STRING"
SINGLE_LINE_NOTES = [
    None,
    "NULL",
    "# note",
    " padded ",
    " ",
    'a "b", c',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "Zoé 🏀",
    ",",
]
MULTILINE_NOTES = [
    "two\nlines",
    "\n",
    "\n\ngaps\n\n",
    '"\n"',
    "a\rb",
    'x",1,"y\nx",2,"y',
    "long\n" * 2000,
]

BLOCK_BYTES = "spark.sql.files.maxPartitionBytes"
SMALL_BLOCK_CONFIG = {BLOCK_BYTES: 4096}

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_OPTIMIZED_BYTES = 8000


@pytest.fixture(params=[3, 11, 2**27], ids="blocks of {}".format)
def any_blocks(request, spark):
    with settings(spark, {BLOCK_BYTES: request.param}):
        yield


def _rows(notes: list, count: int = 400) -> list[tuple]:
    short_notes = [note for note in notes if len(note or "") < 100]
    all_notes = notes + random.Random(1).choices(short_notes, k=count)
    return [(note, row_id, note) for row_id, note in enumerate(all_notes)]


def _write_csv_file(directory, rows, newline="\n", encoding="utf-8") -> str:
    with open(directory / "notes.csv", "w", newline="", encoding=encoding) as file:
        python_csv.writer(file, lineterminator=newline).writerows(
            [("note", "id", "again"), *rows]
        )
    return str(directory / "notes.csv")


def test_write_and_scan_round_trip(spark, tmp_path):
    schema = f"{SCHEMA}, day DATE, moment TIMESTAMP_NTZ"
    # This timestamp falls in New York's daylight saving time gap.
    rows = [
        (*row, date(2021, 3, 14), datetime(2021, 3, 14, 2, 30, 0, 7))
        for row in _rows(SINGLE_LINE_NOTES + MULTILINE_NOTES)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        csv.csv_write(
            make_df(spark, [*rows, ("", None, "", None, None)], schema),
            f"{tmp_path}/notes.csv",
        )
        assert_rows(
            csv.csv_scan(spark, f"{tmp_path}/notes.csv", schema), [*rows, (None,) * 5]
        )


@pytest.mark.parametrize(
    ("newline", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_records_are_reassembled_across_blocks(spark, tmp_path, newline, encoding):
    rows = _rows(SINGLE_LINE_NOTES + MULTILINE_NOTES)
    with settings(spark, SMALL_BLOCK_CONFIG):
        assert_rows(
            csv.split_scan(
                spark, _write_csv_file(tmp_path, rows, newline, encoding), SCHEMA
            ),
            rows,
        )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_preserves_line_breaks_within_fields(spark, tmp_path, newline):
    rows = _rows(["a\r\nb", "a\nb", "a\rb", "\r", "\r\n"], count=0)
    assert_rows(
        csv.csv_scan(spark, _write_csv_file(tmp_path, rows, newline), SCHEMA), rows
    )


def test_large_file_of_single_line_records_is_split_without_shuffle(spark, tmp_path):
    rows = _rows(SINGLE_LINE_NOTES, count=2000)
    path = _write_csv_file(tmp_path, rows)
    with settings(spark, SMALL_BLOCK_CONFIG):
        df = csv.csv_scan(spark, path, SCHEMA)
        assert_rows(df, rows)
        assert df.rdd.getNumPartitions() > 4
        assert "Exchange" not in get_physical_plan(df)


@pytest.mark.parametrize(
    "text",
    [
        pytest.param("note,id,again\na,1,b,extra\n", id="extra field"),
        pytest.param(
            'note,id,again\n"a\nb",1,b,extra\n', id="extra field after a line feed"
        ),
        pytest.param('note,id,again\n"a\nb",1\n', id="missing field"),
        pytest.param('note,id,again\n"a\nb",one,c\n', id="not a number"),
        pytest.param('again,id,note\n"a\nb",1,c\n', id="columns swapped"),
        pytest.param('note,id,again\n"a,1,b\nc,2,d\n', id="quote never closed"),
        pytest.param('note,id,again\n"a\nb",1,c\n   \nd,2,e\n', id="a line of spaces"),
        pytest.param('note,id,again\n"a"b,1,c\n', id="text after a closing quote"),
        pytest.param(
            "note,id,again\na\rb,1,c\n", id="a carriage return outside quotes"
        ),
    ],
)
def test_rejects_malformed_csv(spark, tmp_path, any_blocks, text):
    (tmp_path / "notes.csv").write_text(text)
    with pytest.raises(SPARK_ERRORS) as exc_info:
        csv.csv_scan(spark, f"{tmp_path}/notes.csv", SCHEMA).collect()
    assert csv.is_malformed_csv(exc_info.value)


@pytest.mark.parametrize(
    "value", ["2021-03-04 and more,", ",2021-03-04T10:00:00+02:00"]
)
def test_rejects_dates_and_timestamps_with_trailing_text(spark, tmp_path, value):
    (tmp_path / "times.csv").write_text(f"day,moment\n{value}\n")
    with pytest.raises(SPARK_ERRORS, match="MALFORMED_CSV_RECORD"):
        csv.csv_scan(
            spark, f"{tmp_path}/times.csv", "day DATE, moment TIMESTAMP_NTZ"
        ).collect()


def test_edge_cases_parse_consistently_across_block_sizes(spark, tmp_path, any_blocks):
    parts = {
        'note,id,again\n"a\nb",1,$12￿345\n': [("a\nb", 1, "$12￿345")],
        'note,id,again\n6-10",2,"a\nb"\n5\'2",3,\0': [
            ('6-10"', 2, "a\nb"),
            ("5'2\"", 3, "\0"),
        ],
        "note,id,again\na,4,x\r\nb,5,y\r\n": [("a", 4, "x"), ("b", 5, "y")],
        '\n\r\n"NOTE",Id,again\n\n"a\n\n",6,""\n\n': [("a\n\n", 6, None)],
        "note,id,again": [],
    }
    for index, text in enumerate(parts):
        (tmp_path / f"part-{index}.csv").write_bytes(text.encode())
    assert_rows(
        csv.csv_scan(spark, str(tmp_path), SCHEMA),
        [row for rows in parts.values() for row in rows],
    )


@pytest.mark.parametrize("block_bytes", [97, 2**27])
def test_scan_matches_python_csv_reader_on_random_files(spark, tmp_path, block_bytes):
    rng, expected = random.Random(block_bytes), []

    def generate_field() -> str:
        text = "".join(rng.choices('a é;;"" \\\n\n\r￿', k=rng.choice([0, 1, 2, 5, 60])))
        can_be_unquoted = not (text.startswith('"') or set(text) & set(";\r\n"))
        return (
            text
            if can_be_unquoted and rng.random() < 0.7
            else '"' + text.replace('"', '""') + '"'
        )

    for index in range(3):
        records = (
            f"{generate_field()};{generate_field()}"
            + rng.choice(["\n", "\r\n", "\n\n"])
            for _ in range(80)
        )
        (tmp_path / f"{index}.csv").write_bytes(f"a;b\n{''.join(records)}".encode())
        with open(tmp_path / f"{index}.csv", newline="", encoding="utf-8") as file:
            _, *rows = filter(None, python_csv.reader(file, delimiter=";", strict=True))
        expected += [tuple(value or None for value in row) for row in rows]
    with settings(
        spark,
        {BLOCK_BYTES: block_bytes, "spark.sql.execution.arrow.maxRecordsPerBatch": 4},
    ):
        assert_rows(csv.csv_scan(spark, str(tmp_path), delimiter=";"), expected)


@pytest.mark.parametrize("cores", [2, 8])
def test_file_with_few_long_lines_is_partitioned_across_all_cores(
    spark, tmp_path, cores
):
    rows = [("long " * 10_000 + "\nend", row_id, "x" * 50_000) for row_id in range(40)]
    with settings(spark, {"spark.sql.files.minPartitionNum": cores}):
        df = csv.split_scan(spark, _write_csv_file(tmp_path, rows), SCHEMA)
    assert df.sparkSession is spark
    assert_rows(df, rows)
    assert len(set(df.select(F.spark_partition_id()).collect())) >= cores


def test_filter_on_typed_column_is_not_applied_to_header(spark, tmp_path):
    df = csv.csv_scan(
        spark, _write_csv_file(tmp_path, [("a", 1, "b"), ("c", None, "d")]), SCHEMA
    )
    assert_rows(df.where("id IS NOT NULL").join(spark.range(3), "id"), [(1, "a", "b")])


def test_dialect_supports_custom_null_value(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("a|b\nNA|'x|''y'\n")
    assert_rows(
        csv.csv_scan(spark, str(tmp_path), delimiter="|", quote="'", null_text="NA"),
        [(None, "x|'y")],
    )
    with pytest.raises(InvalidArgument):
        csv.csv_scan(spark, str(tmp_path), delimiter='"')


def test_columns_default_to_string_without_schema(spark, tmp_path):
    df = csv.csv_scan(spark, _write_csv_file(tmp_path, [("12:30", 7, "a\nb")]))
    assert df.columns == ["note", "id", "again"]
    assert_rows(df, [("12:30", "7", "a\nb")])


def test_conversion_replaces_only_the_file_extension(spark, tmp_path):
    directory = tmp_path / "drop.csv.d"
    directory.mkdir()
    parquet_path = csv.csv_to_parquet(
        spark, _write_csv_file(directory, [("a", 1, "b")]), SCHEMA
    )
    assert parquet_path == f"{directory}/notes.parquet"
    assert_rows(spark.read.parquet(parquet_path), [("a", 1, "b")])


def test_conversion_rejects_non_csv_extension(spark, tmp_path):
    (tmp_path / "notes.csv.txt").write_text("note\na\n")
    with pytest.raises(InvalidArgument, match="does not end in .csv"):
        csv.csv_to_parquet(spark, f"{tmp_path}/notes.csv.txt")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.csv.txt"]


def test_scan_with_schema_inference(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "id,MP,FG.pct,seen\n7,12:30,.5,2021-03-09 10:00:00\n"
    )
    df = csv.csv_scan(spark, f"{tmp_path}/lines.csv", infer=True)
    assert df.dtypes == [
        ("id", "bigint"),
        ("MP", "string"),
        ("FG.pct", "double"),
        ("seen", "timestamp_ntz"),
    ]
    assert_rows(df, [(7, "12:30", 0.5, datetime(2021, 3, 9, 10))])


def test_header_validation_ignores_only_case_and_quoting(spark, tmp_path):
    file = tmp_path / "lines.csv"
    schema = "`équipe` STRING, `+/-` INT, `a.b (c)` INT"
    file.write_text('ÉQUIPE,"+/-",A.B (C)\nOwls,1,2\n', encoding="utf-8")
    assert_rows(csv.csv_scan(spark, str(file), schema), [("Owls", 1, 2)])
    file.write_text("équipe,+/-,axb (c)\nOwls,1,2\n", encoding="utf-8")
    with pytest.raises(SPARK_ERRORS, match="the header is not"):
        csv.csv_scan(spark, str(file), schema).collect()


@pytest.mark.parametrize("table", SCHEMAS)
def test_scan_codegen_stays_within_jit_method_size_limit(
    spark, small_delivery, capsys, table
):
    csv.csv_scan(spark, f"{small_delivery}/{table}.csv", SCHEMAS[table]).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_OPTIMIZED_BYTES


def test_empty_and_null_fields_are_null_with_or_without_quotes(spark, tmp_path):
    lines = [
        'a,b,"c"',
        ",,",
        ",,",
        '"",NA,"NA"',
        '"""""","""NA""", NA',
        'a""b,"a""b"," "',
    ]
    (tmp_path / "notes.csv").write_text("\n".join(lines))
    df = csv.csv_scan(spark, str(tmp_path), null_text="NA")
    assert df.columns == ["a", "b", "c"]
    assert_rows(
        df, [*3 * [(None, None, None)], ('""', '"NA"', " NA"), ('a""b', 'a"b', " ")]
    )
