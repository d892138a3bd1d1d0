"""Tests for gzipped CSV files. All data is synthetic."""

from pathlib import Path

from creditloom.sources import csv_files
from creditloom.sources.csv_files import read_csv, write_csv
from tests.helpers import rows_of


def test_gzipped_csv_is_smaller_and_round_trips_above_large_file_threshold(
    spark, table, tmp_path, monkeypatch
):
    df = table(
        [(i, 'two\nlines, "工房"', i / 4) for i in range(4000)],
        "id long, note string, x double",
    )
    plain_path, gzip_path = (
        write_csv(df, str(tmp_path), name, compressed=name == "packed")
        for name in ("plain", "packed")
    )
    plain_bytes, gzip_bytes = (
        sum(file.stat().st_size for file in Path(path).glob("part-*"))
        for path in (plain_path, gzip_path)
    )
    assert gzip_bytes < plain_bytes / 3
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1)
    assert (
        rows_of(read_csv(spark, gzip_path, df.schema))
        == rows_of(read_csv(spark, gzip_path))
        == rows_of(df)
    )
