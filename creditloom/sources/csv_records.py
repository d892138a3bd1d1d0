"""Split CSV files with multiline quoted fields into records in parallel using speculative parsing (Ge et al., 2019).

A task that starts in the middle of a file cannot know whether it is inside a quoted field. It guesses from the first
quote adjacent to an ordinary character, and joins its lines into records accordingly. Only the fragments at batch
boundaries are shuffled, to be merged with the rest of their records.

The guesses are then validated. The records are contiguous, so if each is well formed, they match what a sequential
reader would produce. Files that fail validation fall back to a sequential read.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.ordering import with_running_totals
from creditloom.sources.folders import base_name, read_first_bytes
from creditloom.workspace import stored

# In a valid record, quotes either enclose a whole field or are escaped by doubling inside a quoted field.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# In a well-formed file, an ordinary character adjacent to a quote is always inside a quoted field.
_INSIDE_QUOTES_PATTERN = re.compile(r'(?<=")[^",\n]|[^",\n](?=")')
_FIRST_LINE_END_PATTERN = re.compile(rb"[^\r\n]*+(\r?\n)")
_HEADER_BYTES = 2**16
_DECODERS = {
    "UTF-8": F.make_valid_utf8,
    "ISO-8859-1": lambda line: F.decode(line.cast("binary"), "ISO-8859-1"),
}
_FRAGMENT_SCHEMA = (
    "file string, split long, line long, text string, begins long, is_at_end boolean"
)


class CsvRecords(NamedTuple):
    """The successfully split ``files``, and ``rows`` with the ``text`` of each of their non-header records."""

    files: set[str]
    rows: DataFrame | None


def split_into_records(
    spark: SparkSession,
    files: Sequence[str],
    column_names: Sequence[str],
    encoding: str,
) -> CsvRecords:
    """Materialise the records of the well-formed files whose header matches ``column_names``.

    The files must be in one directory, be encoded in UTF-8 or ISO-8859-1, and use LF or CRLF line endings. If a file's
    first line ends in CRLF, every CRLF is normalised to LF, even inside quoted fields, as in Spark's multiline reader.
    """
    decode = _DECODERS.get(encoding.upper())
    header_matches = {
        file: _FIRST_LINE_END_PATTERN.match(
            read_first_bytes(spark, file, _HEADER_BYTES)
        )
        for file in files
        if decode
    }
    line_endings = {
        file: header_match[1]
        for file, header_match in header_matches.items()
        if header_match
    }
    if not line_endings:
        return CsvRecords(set(), None)

    def read_lines(line_ending: bytes) -> DataFrame:
        text = decode(F.col("value"))
        return spark.read.text(
            [file for file in line_endings if line_endings[file] == line_ending],
            lineSep="\n",
        ).select(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            (
                text if line_ending == b"\n" else F.regexp_replace(text, r"\r\z", "")
            ).alias("text"),
        )

    lines_df = reduce(
        DataFrame.union, map(read_lines, sorted(set(line_endings.values())))
    )
    records_df = _merge_fragments(
        stored(lines_df.mapInArrow(_build_fragments, _FRAGMENT_SCHEMA), "csv-pieces")
    )
    text = F.col("text")
    is_header_mismatch = F.col("is_header") & (
        F.lower(F.translate(text, '"', "")) != ",".join(column_names).lower()
    )
    # Spark's single-record parser treats U+FFFF as the end of a record.
    invalid_files_df = (
        records_df.filter(
            is_ambiguous_record(text) | text.contains("\uffff") | is_header_mismatch
        )
        .select("file")
        .distinct()
    )
    invalid_names = [row.file for row in invalid_files_df.collect()]
    decoded_invalid_names = set(map(unquote, invalid_names))
    valid_df = records_df.filter(
        ~F.col("file").isin(invalid_names) & ~F.col("is_header") & (text != "")
    ).select(text)
    return CsvRecords(
        {file for file in line_endings if base_name(file) not in decoded_invalid_names},
        valid_df,
    )


def is_ambiguous_record(text: Column) -> Column:
    """Flag text that may not be exactly one record: it has a stray or unclosed quote, or is only whitespace."""
    return (text.contains('"') & ~text.rlike(_VALID_RECORD_PATTERN)) | (
        (text < "!") & text.rlike(r"\A[\x00-\x20]++\z")
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments across batch boundaries, returning ``file``, ``text`` and ``is_header`` for each record."""
    sort_key = F.struct("split", "line")
    numbered_df = with_running_totals(
        fragments_df.filter("is_at_end"), sort_key, ["begins"], ["file"]
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct(sort_key, "text")))["text"]
    merged_df = numbered_df.groupBy("file", "begins_running").agg(
        F.array_join(sorted_fragments, "\n").alias("text")
    )
    boundary_df = stored(
        merged_df.selectExpr("file", "text", "begins_running = 1 AS is_header"),
        "csv-seams",
    )
    return (
        fragments_df.filter("NOT is_at_end")
        .selectExpr("file", "text", "false AS is_header")
        .union(boundary_df)
    )


def _build_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each record's lines within a batch into a fragment. ``begins`` marks fragments that start a record."""
    current_split, in_quotes = None, False
    for batch in _slice_batches_by_split(batches):
        file = batch["file"][0].as_py()
        offset = batch["split"][0].as_py()
        if (file, offset) != current_split:
            current_split = (file, offset)
            in_quotes = offset > 0 and _likely_starts_inside_quotes(batch["text"])
        quote_counts = pc.count_substring(batch["text"], '"').to_numpy()
        quote_parity = np.append(in_quotes, quote_counts).cumsum() % 2
        start_indices = np.union1d(0, np.flatnonzero(quote_parity[:-1] == 0))
        grouped_lines = pa.ListArray.from_arrays(
            np.append(start_indices, len(batch)), batch["text"]
        )
        positions = {
            name: batch[name].take(start_indices) for name in ("file", "split", "line")
        }
        flags = {
            "begins": 1 - quote_parity[start_indices],
            "is_at_end": (start_indices == 0) | (start_indices == start_indices[-1]),
        }
        yield pa.record_batch(
            positions
            | {
                "text": pc.binary_join(
                    grouped_lines, pa.scalar("\n", batch["text"].type)
                )
            }
            | flags
        )
        in_quotes = quote_parity[-1]


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            )
        )
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield batch[start:end]


def _likely_starts_inside_quotes(lines: pa.Array) -> bool:
    text = "\n".join(lines.filter(pc.match_substring(lines, '"')).to_pylist())
    quoted_char_match = _INSIDE_QUOTES_PATTERN.search(text)
    return (
        quoted_char_match is not None
        and text.count('"', 0, quoted_char_match.start()) % 2 == 0
    )
