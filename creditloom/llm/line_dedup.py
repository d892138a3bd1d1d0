"""Corpus-wide line deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window of lines is a fingerprint. Identical windows select the same line, so every
duplicate run of that length is detected. Positions are joined on their fingerprint, and matches are extended backwards
and forwards to full windows, which overlap to cover the entire run. All positions of a fingerprint are extended
together, so even a line shared by a third of the corpus never causes a pairwise join.

Winnowing gives no guarantee for shorter duplicates, so lines outside duplicate runs are then compared individually.
Lines are compared by 128-bit hashes. Only built-in SQL functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.documents import deduplicate_by_id, sanitize_text, join_doc_results
from creditloom.llm.expressions import let, index_range
from creditloom.llm.shuffles import materialize, with_group_stats

WINDOW_LINES = 4

_TRIM_CHARS = " \t\x0b\x0c\r"


def without_repeated_runs(
    docs: DataFrame, run_lines: int = 1, close_gaps: bool = False
) -> DataFrame:
    """Remove from ``text`` every run of ``run_lines`` or more lines that has an earlier occurrence.

    The default removes every duplicate line, regardless of length or context: runs are winnowed with a window of
    ``WINDOW_LINES``, and a second pass finds shorter duplicates. Any other ``run_lines`` is used as the window size.

    An occurrence is earlier if it starts in a document with a smaller id, or on an earlier line of the same document.
    Runs are detected on the original input. Lines are trimmed before comparison, and blank lines are ignored. Blank
    lines inside a deleted window of ``run_lines`` lines are deleted with it; with ``close_gaps``, so are all blank
    lines that only separate two deleted lines. ``deleted_lines`` holds the zero-based numbers of the deleted lines.

    Documents are retained even if all their lines are deleted, and null text becomes an empty string. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    if run_lines < 1:
        raise ValueError("A run has at least one line.")
    docs = deduplicate_by_id(docs)
    lines = materialize(hash_lines(docs), "line-hashes")
    if run_lines == 1:
        in_runs = materialize(
            _collect_by_document(find_duplicate_windows(lines, WINDOW_LINES)),
            "repeated-runs",
        )
        duplicates = in_runs.union(_shorter_repeats(lines, in_runs))
    else:
        numbers_with_blanks = F.sequence(F.array_min("numbers"), F.array_max("numbers"))
        duplicates = find_duplicate_windows(lines, run_lines).withColumn(
            "numbers", numbers_with_blanks
        )
    annotated = join_doc_results(
        docs,
        _collect_by_document(duplicates).withColumnRenamed("numbers", "deleted_lines"),
    )
    if close_gaps:
        annotated = annotated.withColumn(
            "deleted_lines", let(F.split(sanitize_text(), "\n"), _fill_blank_gaps)
        )

    def join_kept_lines(doc_lines: Column) -> Column:
        kept_numbers = F.array_except(index_range(F.size(doc_lines)), "deleted_lines")
        return F.array_join(
            F.transform(kept_numbers, lambda line_number: doc_lines[line_number]), "\n"
        )

    text = F.when(F.isnull("deleted_lines"), sanitize_text()).otherwise(
        let(F.split(sanitize_text(), "\n"), join_kept_lines)
    )
    return annotated.withColumns(
        {"text": text, "deleted_lines": F.coalesce("deleted_lines", F.array())}
    )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``lines``, an array of ``hash``, ``check`` and ``number`` structs. Blank lines are null."""

    def hash_line(content: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(content).alias("hash"), F.xxhash64(
            F.lit("check"), content
        ).alias("check")
        return F.when(content != "", F.struct(*hashes, line_number.alias("number")))

    trimmed_lines = F.transform(F.split(sanitize_text(), "\n"), _trim_line)
    return docs.select("doc_id", F.transform(trimmed_lines, hash_line).alias("lines"))


def select_fingerprints(hashed: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per line selected by winnowing, with its context (``around``) and its index in it (``at``)."""

    def winnow(lines: Column) -> Column:
        def select_min_index(start: Column) -> Column:
            return start + _argmin(F.slice(lines, start + 1, window_lines)["hash"])

        def with_context(index: Column) -> Column:
            offset = F.least(index, F.lit(window_lines - 1))
            context = F.slice(lines, index - offset + 1, offset + window_lines)
            return F.struct(
                lines[index]["hash"].alias("fingerprint"),
                offset.alias("at"),
                context.alias("around"),
            )

        return F.transform(
            F.array_distinct(
                F.transform(
                    index_range(F.size(lines) - window_lines + 1), select_min_index
                )
            ),
            with_context,
        )

    return hashed.select("doc_id", F.inline(let(F.array_compact("lines"), winnow)))


def find_duplicate_windows(hashed: DataFrame, window_lines: int) -> DataFrame:
    """Return ``doc_id`` and line ``numbers`` for each window of :func:`hash_lines` output that also occurs earlier."""
    fingerprints = materialize(
        select_fingerprints(hashed, window_lines), "line-fingerprints"
    )
    matches = with_group_stats(
        fingerprints, "fingerprint", F.col("doc_id"), min_total=2
    )
    # Extend each match, ``back`` lines backwards and the remainder forwards, to recover the windows that selected it.
    candidates = matches.withColumn("back", F.explode(F.sequence(F.lit(0), "at")))
    window = F.slice("around", F.col("at") - F.col("back") + 1, window_lines)
    full_windows = candidates.filter(
        (F.size(window) == window_lines) & (_argmin(window["hash"]) == F.col("back"))
    )
    return _find_duplicate_lines(full_windows, window)


def get_original_texts(cleaned: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of each original that contains every line of the cleaned document with its id."""
    line_hashes = F.transform(
        F.split(sanitize_text(), "\n"), lambda line: F.xxhash64(line)
    )
    cleaned_hashes = cleaned.select("doc_id", line_hashes.alias("kept")).hint(
        "shuffle_hash"
    )
    joined = originals.select("doc_id", "text").join(cleaned_hashes, "doc_id")
    return joined.filter(F.size(F.array_except("kept", line_hashes)) == 0).drop("kept")


def _shorter_repeats(hashed: DataFrame, in_runs: DataFrame) -> DataFrame:
    """Find duplicate lines outside duplicate runs. A first occurrence is never in such a run, so it is compared too."""
    remaining_numbers = F.array_except(
        F.array_compact(F.col("lines")["number"]), F.coalesce("numbers", F.array())
    )
    remaining_lines = F.transform(
        remaining_numbers, lambda line_number: F.col("lines")[line_number]
    )
    exploded = join_doc_results(hashed, in_runs).select(
        "doc_id", F.explode(remaining_lines).alias("line")
    )
    return _find_duplicate_lines(exploded, F.array("line"))


def _find_duplicate_lines(df: DataFrame, lines: Column) -> DataFrame:
    """Return ``doc_id`` and line ``numbers`` for all but the earliest row in each group with identical ``lines``."""
    content_key = F.struct(
        *(F.xxhash64(lines[field]).alias(field) for field in ("hash", "check"))
    )
    occurrences = materialize(
        df.select(
            "doc_id", content_key.alias("content"), lines["number"].alias("numbers")
        ),
        "line-uses",
    )
    position = F.struct("doc_id", F.col("numbers")[0].alias("first_line"))
    duplicates = with_group_stats(occurrences, "content", position, min_total=2).filter(
        position > F.col("group_first")
    )
    return duplicates.select("doc_id", "numbers")


def _collect_by_document(duplicates: DataFrame) -> DataFrame:
    line_numbers = F.array_sort(F.array_distinct(F.flatten(F.collect_list("numbers"))))
    return duplicates.groupBy("doc_id").agg(line_numbers.alias("numbers"))


def _fill_blank_gaps(lines: Column) -> Column:
    """Extend ``deleted_lines`` to cover gaps between deleted lines that contain only blank lines."""
    deleted = F.col("deleted_lines")

    def include_preceding_gap(line_number: Column, index: Column) -> Column:
        start = F.when(index > 0, deleted[index - 1] + 1).otherwise(line_number)
        is_blank = F.forall(
            F.slice(lines, start + 1, line_number - start),
            lambda line: _trim_line(line) == "",
        )
        return F.sequence(F.when(is_blank, start).otherwise(line_number), line_number)

    return F.flatten(F.transform(deleted, include_preceding_gap))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _argmin(hashes: Column) -> Column:
    return F.array_position(hashes, F.array_min(hashes)).cast("int") - 1
