"""Tests for CSV file I/O and raw line parsing. All data, including malformed lines, is synthetic."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from creditloom.plans.files import build_dictionary_lookup
from creditloom.sources import csv_files
from creditloom.sources.csv_files import (
    HeaderMismatchError,
    find_csv,
    read_csv,
    write_csv,
)
from creditloom.sources.csv_lines import parse_valid_lines, parse_lines
from tests.helpers import rows_of

SCHEMA = "id long, note string, amount double"
NOTES = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    "dos\r\nline",
    "cr\r",
    "\\",
    '\\"',
    "#",
    "工房",
    "NULL",
]


def parse_to_rows(table, lines):
    lines_df = table(enumerate(lines), "line_id long, text string")
    return [
        row[2:]
        for row in rows_of(parse_lines(lines_df, "text", StructType.fromDDL(SCHEMA)))
    ]


def test_round_trip_preserves_values_and_converts_empty_strings_to_null(
    spark, table, tmp_path
):
    rows = [(2**63 - 1 - i, note, i / 7) for i, note in enumerate(NOTES)] * 2 + [
        (None, None, None)
    ]
    path = write_csv(table([*rows, (1, "", 1e-300)], SCHEMA), str(tmp_path), "notes")
    expected_df = table([*rows, (1, None, 1e-300)], SCHEMA)
    assert rows_of(read_csv(spark, path, expected_df.schema)) == rows_of(expected_df)


def test_infers_schema_with_uppercase_names_crlf_and_nan(spark, tmp_path):
    (tmp_path / "Loans.CSV").write_bytes(b"ID,AMOUNT\r\n1,2.5\r\n2,NaN\r\n")
    loans_df = read_csv(spark, find_csv(spark, str(tmp_path), "loans"))
    assert loans_df.dtypes == [("id", "bigint"), ("amount", "double")]
    assert rows_of(loans_df) == [(1, 2.5), (2, None)]


def test_infers_numeric_type_only_if_all_values_are_numeric(spark, tmp_path):
    lines = [
        "late,day,truth,suffix,huge,blank",
        *["1,2024-01-31,true,1d,1,"] * 3000,
        f"x,,,2,{2**63},",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes] == [
        *["string"] * 4,
        "double",
        "bigint",
    ]


@pytest.mark.parametrize("kind, single_line", [("long", False), ("string", True)])
def test_large_file_is_split_across_partitions(spark, tmp_path, kind, single_line):
    (tmp_path / "a.csv").write_text(
        "id,value\n" + "".join(f"{i},7\n" for i in range(20_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    df = read_csv(
        session,
        str(tmp_path),
        StructType.fromDDL(f"id long, value {kind}"),
        single_line=single_line,
    )
    ids, partition_ids = zip(*rows_of(df.selectExpr("id", "spark_partition_id()")))
    assert ids == tuple(range(20_000)) and len(set(partition_ids)) > 3


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Return a session with 32 KB input splits, and treat every file as large."""
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    return session


def test_large_file_without_schema_is_split_even_with_multiline_fields(
    small_splits, tmp_path
):
    notes = {i: ["plain", "a,b", 'say "hi"'][i % 3] for i in range(40_000)} | {
        30_000: "1,x\n2,y"
    }
    for name, ids in {
        "whole.csv": range(20_000),
        "50% spanning.csv": range(20_000, 40_000),
    }.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([("id", "note"), *((i, notes[i]) for i in ids)])
    rows = rows_of(
        read_csv(small_splits, str(tmp_path)).selectExpr(
            "id", "note", "spark_partition_id()"
        )
    )
    assert [row[:2] for row in rows] == list(notes.items())
    assert (
        len({row[2] for row in rows[:20_000]}) > 3
        and len({row[2] for row in rows[20_000:]}) > 3
    )


def write_notes(path, notes, line_end="\n", encoding="UTF-8", header=("id", "note")):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *enumerate(notes)])


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_fields_spanning_splits_and_batches_match_unsplit_read(
    small_splits, tmp_path, monkeypatch, encoding
):
    rng = random.Random(0)
    fragments = ["word", "é", ",", '"', "\n", "\r\n", "\r", " ", "\\", "\n7,x\n"]
    for name, line_end in {"unix.csv": "\n", "dos 100%.csv": "\r\n"}.items():
        notes = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(6_000)
        ]
        write_notes(
            tmp_path / name,
            [*notes, 'a "long" text\n' * 8_000, *notes[:9]],
            line_end,
            encoding,
        )
    small_splits.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    split_rows = rows_of(
        read_csv(small_splits, str(tmp_path), encoding=encoding).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    monkeypatch.undo()
    assert [row[:2] for row in split_rows] == rows_of(
        read_csv(small_splits, str(tmp_path), encoding=encoding)
    )
    assert (
        len(split_rows) == 12_020
        and max(Counter(row[2] for row in split_rows).values()) < 3_000
    )


def test_reads_file_with_ambiguous_record_boundaries(small_splits, tmp_path):
    """The long quoted field looks like CSV records, and the splits that fall inside it contain no quotes."""
    notes = ["first", "7,x\n" * 40_000, "last"]
    write_notes(tmp_path / "a b.csv", notes)
    write_notes(tmp_path / "c.csv", ["two\nlines"])
    assert rows_of(read_csv(small_splits, str(tmp_path))) == sorted(
        [*enumerate(notes), (0, "two\nlines")]
    )


@pytest.mark.parametrize(
    "text", ['note,id\n1,"a\nb"\n', 'id,note\nx,"a\nb"\n', 'id,note\n1,"a\nb",2\n']
)
def test_multiline_read_fails_on_header_mismatch_or_malformed_record(
    small_splits, tmp_path, text
):
    write_notes(tmp_path / "a.csv", ["two\nlines"] * 9)
    (tmp_path / "b.csv").write_text(text)
    with pytest.raises(Exception, match="header|MALFORMED_RECORD"):
        read_csv(
            small_splits, str(tmp_path), StructType.fromDDL("id long, note string")
        ).collect()


@pytest.mark.parametrize(
    "body",
    [
        '5" disk,"a\nb"',
        '"a""\n""b",c',
        '"a\rb",c',
        '"a"b,c',
        '"' + 'x""' * 50_000 + '",c',
    ],
    ids=[
        "even quotes",
        "doubled quotes",
        "carriage return",
        "stray quote",
        "very many quotes",
    ],
)
def test_multiline_detection_does_not_change_parsed_rows(
    small_splits, tmp_path, monkeypatch, body
):
    (tmp_path / "a.csv").write_bytes(f"one,two\n{body}\n".encode())
    actual = rows_of(read_csv(small_splits, str(tmp_path)))
    monkeypatch.undo()
    assert actual == rows_of(read_csv(small_splits, str(tmp_path)))


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau.csv"):
        find_csv(spark, str(tmp_path), "bureau")


@pytest.mark.parametrize(
    "header, problem",
    [("id,amount,note", "order"), ("id,note,sum", "missing .'amount'.")],
)
def test_read_fails_on_header_mismatch(spark, tmp_path, header, problem):
    (tmp_path / "a.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(HeaderMismatchError, match=problem):
        read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA))


def test_read_fails_on_header_mismatch_in_later_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note,amount\n1,2,3\n4,5,6\n")
    (tmp_path / "b.csv").write_text("amount,note,id\n1,2,3\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA)).collect()


@pytest.mark.parametrize(
    "limit, ids", [(0, []), (1, [9]), (4, [9, 8, 7, 6]), (99, [9, 8, 7, 6, 5, 4])]
)
def test_limit_returns_first_rows_in_file_order(spark, tmp_path, limit, ids):
    (tmp_path / "a.csv").write_text("id\n9\n8\n")
    (tmp_path / "b.csv").write_text("id\n7\n6\n5\n4\n")
    limited_df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("id long"), limit=limit
    )
    assert [row.id for row in limited_df.collect()] == ids


def test_column_dictionary_is_read_as_latin1(spark, tmp_path):
    lines = [
        "line_no,table_name,column_name,description,special",
        "3,t,term,later,",
        '1,t,term,"Durée, en\n""mois""",',
        "2,t,Term,,",
        "4,t,Term,too late,",
        "5,t,,nameless,",
    ]
    (tmp_path / "column_dictionary.csv").write_text(
        "\n".join(lines), encoding="latin-1"
    )
    assert rows_of(build_dictionary_lookup(spark, str(tmp_path))) == [
        ("Term", None, 2, 1),
        ("term", 'Durée, en\n"mois"', 2, 2),
    ]


def test_malformed_lines_report_first_error(table):
    expected_errors = {
        None: "field_count",
        "": "field_count",
        "1,a": "field_count",
        "1,a,2,": "field_count",
        '1,"a,2': "field_count",
        '1,a,2,"': "field_count",
        ",a,x": "missing_id",
        '"",a,2': "missing_id",
        **dict.fromkeys(
            ["1.0,a,2", " 1,a,2", "9223372036854775808,a,2", "١,a,2"], "bad_number"
        ),
        **{
            f"1,a,{number}": "bad_number"
            for number in ("NaN", "Infinity", "1e999", "1d", "0x1p3", "2 ", "2\n", ".")
        },
    }
    assert parse_to_rows(table, expected_errors) == [
        (error, None, None, None) for error in expected_errors.values()
    ]


def test_parses_valid_lines_and_skips_headers(table):
    lines = [
        "ID,NOTE,AMOUNT",
        '"id",x',
        '+1,"a,""b""",-.5e1',
        '"-2",,',
        '3, 5" disk ,7.',
        f'4,"{"x" * 200_000}",1',
    ]
    assert parse_to_rows(table, lines) == [
        (None, 1, 'a,"b"', -5.0),
        (None, -2, None, None),
        (None, 3, ' 5" disk ', 7.0),
        (None, 4, "x" * 200_000, 1.0),
    ]


def test_csv_writer_lines_round_trip(table):
    rng = random.Random(0)
    notes = ["".join(rng.choices('a,"\n \\é', k=rng.randint(1, 6))) for _ in range(500)]
    records = [(i, note, rng.uniform(-1, 1) ** 21) for i, note in enumerate(notes)]

    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return (buffer.getvalue().removesuffix("\r\n"),)

    lines_df = table(map(serialize_record, records), "text string")
    assert (
        rows_of(
            parse_valid_lines(lines_df, "text", StructType.fromDDL(SCHEMA)).drop("text")
        )
        == records
    )


def test_schema_inference_unpivots_only_sample_and_type_mismatches(
    spark, tmp_path, monkeypatch
):
    mismatched_lines = [
        "1,0.5,1,1,1,a",
        f"1,1,{2**63},1,1,a",
        '1,1,1,"1,1",1,a',
        f"{2**63 - 1},1,1,1,1,a",
        "1,1,1,1,1e,a",
    ]
    (tmp_path / "loans.csv").write_text(
        "\n".join(["a,b,c,d,e,f", *["-1,,NaN,4,2.5e3,x"] * 3000, *mismatched_lines])
    )
    unpivoted_counts = []
    stack_values = csv_files.stack_values

    def stack_values_spy(df, *args, **kwargs):
        unpivoted_counts.append(df.count())
        return stack_values(df, *args, **kwargs)

    monkeypatch.setattr(csv_files, "stack_values", stack_values_spy)
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path / "loans.csv")).dtypes]
    assert dtypes == ["bigint", "double", "double", "string", "string", "string"]
    assert unpivoted_counts == [1000, len(mismatched_lines)]
