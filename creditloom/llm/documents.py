"""Conventions and helpers shared by all operators on document tables.

- Null text is treated as empty, and invalid UTF-8 bytes are treated as the replacement character.
- Text is never truncated, regardless of length.
- A word is a run of characters other than ASCII whitespace.
- A column added by an operator overwrites any input column of the same name. No other names are reserved.
- Empty input produces empty output.
- Row-wise operators return a result for every row, regardless of its id. Operators that compare documents need
  unique ids, so they call :func:`deduplicate_by_id` first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by the empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def has_words() -> Column:
    """Return whether the text contains any non-whitespace character."""
    return sanitize_text().rlike(WORD_PATTERN)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, dropping null ids. Among duplicates, keep the row whose text sorts last.

    If there are no duplicates, only the ids are shuffled.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    row = F.struct("*")
    ranked = docs_with_id.select(
        "doc_id",
        row.alias("row"),
        F.struct(sanitize_text(), F.to_json(row)).alias("rank"),
    )
    return (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a 64-bit integer and the full, sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has at most one row per ``doc_id``. Unmatched documents get nulls.

    The results are the smaller side, so a shuffle hash join builds on them and avoids sorting the texts.
    """
    result_columns = [column for column in results.columns if column != "doc_id"]
    return docs.drop(*result_columns).join(
        results.hint("shuffle_hash"), "doc_id", "left"
    )
