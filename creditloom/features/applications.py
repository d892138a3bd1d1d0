"""Features derived from the application tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, LABEL, string_columns
from creditloom.functions.bands import Bins
from creditloom.functions.numeric import nullify_days_sentinel, ratio, years_ago
from creditloom.operators.encode import (
    MAX_CATEGORIES,
    EMPTY_VOCABULARY,
    OrdinalEncoding,
    Vocabulary,
)
from creditloom.operators.reshape import stack_values, union_all

NOT_AVAILABLE = "XNA"
BINARY_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")
_UNLABELLED_FLAG = "is_unlabelled"

# Affordability ratios, as name -> (numerator, denominator).
RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}

# Bin edges and labels used in reports for age, employment tenure, credit amount and income.
AGE_BINS = Bins(
    [0, 20, 30, 40, 50, 100], ["0-20", "20-30", "30-40", "40-50", "50 above"]
)
TENURE_BINS = Bins(
    [0, 5, 10, 20, 30, 40, 50, 60, 150],
    ["0-5", "5-10", "10-20", "20-30", "30-40", "40-50", "50-60", "60 above"],
)
_AMOUNT_EDGES = range(0, 1_000_001, 100_000)
_AMOUNT_LABELS = [
    "0-100K",
    "100K-200K",
    "200k-300k",
    "300k-400k",
    "400k-500k",
    "500k-600k",
    "600k-700k",
    "700k-800k",
    "800k-900k",
    "900k-1M",
    "1M Above",
]
CREDIT_BINS = Bins([*_AMOUNT_EDGES, 10_000_000], _AMOUNT_LABELS)
INCOME_BINS = Bins([*_AMOUNT_EDGES, 1_100_000], _AMOUNT_LABELS)


def binned_features() -> dict[str, tuple[Column, Bins]]:
    """Return the input expression and bins for each binned feature."""
    return {
        "age_group": (F.floor(years_ago("days_birth")), AGE_BINS),
        "employment_year": (F.floor(years_ago("days_employed")), TENURE_BINS),
        "amt_credit_range": (F.col("amt_credit"), CREDIT_BINS),
        "amt_income_range": (F.col("amt_income_total"), INCOME_BINS),
    }


def union_valid_applications(
    labelled_df: DataFrame, unlabelled_df: DataFrame
) -> DataFrame:
    """Union labelled and unlabelled applications so they get the same columns, dropping rows with gender ``XNA``.

    Unlabelled rows have a null label. Rows with a null gender are kept.
    """
    return union_all([labelled_df, unlabelled_df]).filter(
        ~F.col("code_gender").eqNullSafe(NOT_AVAILABLE)
    )


class ApplicationStats(NamedTuple):
    """Application row count and the distinct values used to fit the codes and vocabulary. ``None`` means unknown."""

    n_rows: int | None = None
    two_valued: Sequence[Row] | None = None
    other_texts: Sequence[Row] | None = None


def take_tally(applications: DataFrame) -> ApplicationStats:
    """Collect the row count and distinct string values in one scan. Return empty stats if cardinality is too high."""
    non_binary_columns = _non_binary_string_columns(applications)
    # Append a non-null constant column whose value count gives the total row count.
    flagged_df = _with_unlabelled_flag(applications).withColumn("_any", F.lit(""))
    unpivoted_df = stack_values(
        flagged_df,
        [*BINARY_COLUMNS, *non_binary_columns, "_any"],
        [_UNLABELLED_FLAG, APPLICANT_ID],
        "string",
    )
    min_id = F.min(APPLICANT_ID).alias(APPLICANT_ID)
    n_rows = F.count("*").alias("n_rows")
    counts_df = unpivoted_df.groupBy("place", "value", _UNLABELLED_FLAG).agg(
        min_id, n_rows
    )
    is_binary = F.col("place") < len(BINARY_COLUMNS)
    relative_index = F.col("place") - F.when(is_binary, 0).otherwise(
        len(BINARY_COLUMNS)
    )
    rows = (
        counts_df.withColumns({"is_coded": is_binary, "place": relative_index})
        .limit(MAX_CATEGORIES + 1)
        .collect()
    )
    if len(rows) > MAX_CATEGORIES:
        return ApplicationStats()
    return ApplicationStats(
        n_rows=sum(
            row.n_rows
            for row in rows
            if not row.is_coded and row.place == len(non_binary_columns)
        ),
        two_valued=[row for row in rows if row.is_coded],
        other_texts=[
            row
            for row in rows
            if not row.is_coded and row.place < len(non_binary_columns)
        ],
    )


def learn_codes(
    applications: DataFrame, found: Sequence[Row] | None = None
) -> OrdinalEncoding:
    """Fit ordinal codes for the binary columns in order of first appearance: labelled rows first, then by applicant id.

    Skips the scan if ``found`` provides the precomputed values from :class:`ApplicationStats`.
    """
    return OrdinalEncoding.learn(
        _with_unlabelled_flag(applications),
        BINARY_COLUMNS,
        section=_UNLABELLED_FLAG,
        position=APPLICANT_ID,
        found=found,
    )


def learn_vocabulary(
    applications: DataFrame,
    with_missing: bool = False,
    found: Sequence[Row] | None = None,
) -> Vocabulary:
    """Fit a one-hot vocabulary for the non-binary string columns. Skips the scan if ``found`` provides their values."""
    return Vocabulary.learn(
        applications, _non_binary_string_columns(applications), with_missing, found
    )


def build_application_features(
    applications: DataFrame,
    codes: OrdinalEncoding,
    vocabulary: Vocabulary = EMPTY_VOCABULARY,
) -> DataFrame:
    """Build numeric features: ordinal codes, cleaned values, affordability ratios and optional one-hot indicators."""
    cleaned_df = codes.encode(applications).withColumn(
        "days_employed", nullify_days_sentinel("days_employed")
    )
    features_df = cleaned_df.withColumns(
        {name: ratio(*operands) for name, operands in RATIOS.items()}
    )
    return vocabulary.with_indicators(features_df).drop(*string_columns(features_df))


def _non_binary_string_columns(applications: DataFrame) -> list[str]:
    return [
        column
        for column in string_columns(applications)
        if column not in BINARY_COLUMNS
    ]


def _with_unlabelled_flag(applications: DataFrame) -> DataFrame:
    return applications.withColumn(_UNLABELLED_FLAG, F.isnull(LABEL))
