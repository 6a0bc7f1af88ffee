"""Tests for reading landing files. All lines are synthetic, and many are deliberately malformed."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from martkit.functions.parsing import parse_count
from martkit.sources.files import (
    CsvField,
    CsvSchema,
    LandingFolder,
    read_evolved_json,
    read_files,
)
from tests.comparing import assert_rows, rows_of, table

CSV_SCHEMA = CsvSchema(
    (CsvField("name", required=True), CsvField("n", parse_count), CsvField("note"))
)
EDGE_CASE_FILE_NAMES = ["a (copy).csv", "b+c%20.csv", "Ярск.csv", "[x]{y}*?.csv"]


def test_csv_lines_are_parsed_strictly(spark):
    valid_lines = {
        "a,1, b ": ("a", 1, " b "),
        '"a,""b""","07",""': ('a,"b"', 7, None),
        'a,,"' + '""' * 20_000 + '"': ("a", None, '"' * 20_000),
    }
    corrupt_lines = [
        "a,1",
        "a,1,b,",
        ",1,b",
        "a,x,b",
        'a,1,"open',
        'a,1,b"c',
        'a,1,"b"c',
        ' "a",1,b',
        " ",
    ]
    lines_df = table(
        spark, "line string", zip([*valid_lines, *corrupt_lines, "", "name,n,note"])
    )
    expected = [(*fields, None) for fields in valid_lines.values()]
    assert_rows(
        CSV_SCHEMA.parse(lines_df),
        expected + [(None, None, None, line) for line in corrupt_lines],
    )


def test_short_lines_parse_if_and_only_if_they_are_valid_csv(spark):
    def generate_strings(max_length):
        return [
            "".join(chars)
            for n in range(max_length + 1)
            for chars in product('a,"', repeat=n)
        ]

    decoded_values = {
        '"' + text.replace('"', '""') + '"': text for text in generate_strings(4)
    }
    decoded_values |= {"a" * n: "a" * n for n in range(7)}
    records_by_line = {
        f"{left},{right}": (
            decoded_values[left] or None,
            decoded_values[right] or None,
            None,
        )
        for left, right in product(decoded_values, repeat=2)
    }
    lines = generate_strings(7)[1:]
    schema = CsvSchema((CsvField("x"), CsvField("y")))
    parsed_df = schema.parse(table(spark, "line string", zip(lines)))
    assert_rows(
        parsed_df, [records_by_line.get(line, (None, None, line)) for line in lines]
    )


def test_reading_plain_files_preserves_names_and_lines(spark, tmp_path):
    for name in EDGE_CASE_FILE_NAMES:
        (tmp_path / name).write_bytes(b"one\rline\n\n")
    expected = [
        (name, line)
        for name in sorted(EDGE_CASE_FILE_NAMES)
        for line in ("", "one\rline")
    ]
    assert (
        rows_of(LandingFolder(spark, str(tmp_path)).read(), "file_name", "line")
        == expected
    )


def test_partitioned_files_are_read_like_plain_files(spark, location):
    lines_df = table(
        spark,
        "file_name string, line string",
        [(name, "x") for name in EDGE_CASE_FILE_NAMES],
    )
    for _ in range(2):
        lines_df.write.partitionBy("file_name").mode("append").text(location)
    partitioned_rows = rows_of(
        LandingFolder(spark, location).read(), "file_name", "line"
    )
    assert partitioned_rows == rows_of(lines_df.union(lines_df))

    Path(location, "plain.csv").write_text("y")
    Path(location, "archive").mkdir()
    Path(location, "archive", "old.csv").write_text("z")
    folder = LandingFolder(spark, location)
    assert rows_of(folder.read()) == sorted([*partitioned_rows, ("plain.csv", "y")])
    sizes = dict(rows_of(folder.list_files(), "file_name", "bytes"))
    assert sizes == dict.fromkeys(EDGE_CASE_FILE_NAMES, 4) | {"plain.csv": 1}
    assert rows_of(folder.read_listed(folder.list_files())) == rows_of(folder.read())


def test_crlf_and_lf_files_parse_identically(spark, tmp_path):
    content = b'a,1,\na,2,"quoted"\n\nbroken\n'
    (tmp_path / "lf").write_bytes(content)
    (tmp_path / "crlf").write_bytes(content.replace(b"\n", b"\r\n"))
    parsed_df = CSV_SCHEMA.parse(LandingFolder(spark, str(tmp_path)).read())
    records = [
        (None, None, None, "broken"),
        ("a", 1, None, None),
        ("a", 2, "quoted", None),
    ]
    assert rows_of(parsed_df) == [
        (name, *record) for name in ("crlf", "lf") for record in records
    ]


def test_listing_does_not_open_files_and_only_selected_files_are_read(spark, tmp_path):
    for name in EDGE_CASE_FILE_NAMES:
        (tmp_path / name).write_text("x")
    (tmp_path / "nothing.csv").touch()
    (tmp_path / "unreadable.gz").write_text("opening this would fail")
    folder = LandingFolder(spark, str(tmp_path))
    files_df = folder.list_files()
    assert rows_of(files_df.filter("bytes != 1"), "file_name", "bytes") == [
        ("nothing.csv", 0),
        ("unreadable.gz", 23),
    ]
    lines_df = folder.read_listed(files_df.filter("bytes <= 1"))
    assert rows_of(lines_df) == sorted((name, "x") for name in EDGE_CASE_FILE_NAMES)


@pytest.mark.parametrize("file_format, good", [("csv", "1"), ("json", '{"n": 1}')])
def test_malformed_records_are_preserved(spark, tmp_path, file_format, good):
    (tmp_path / "extract").write_text(f"{good}\nbroken\n")
    df = read_files(spark, str(tmp_path), file_format, StructType.fromDDL("n int"))
    assert rows_of(df) == [(None, "broken"), (1, None)]


def test_json_reader_handles_schema_evolution(spark, tmp_path):
    (tmp_path / "old.json").write_text('{"id": 1, "paid": ""}\n{"id": 2}\n')
    (tmp_path / "new.json").write_text(
        '{"id": 3, "amount": " 5", "status": "back"}\n{"id": 4,\n'
    )
    schema = StructType.fromDDL("id int, amount string, status string")
    df = read_evolved_json(
        spark, str(tmp_path), schema, {"amount": "paid"}, {"status": "sold"}
    )
    assert rows_of(df.filter("corrupt_line IS NULL").drop("corrupt_line")) == [
        (1, "", "sold"),
        (2, None, "sold"),
        (3, " 5", "back"),
    ]
    assert '{"id": 4,' in [row.corrupt_line for row in df.collect()]
