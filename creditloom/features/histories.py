"""Feature groups that aggregate credit history tables to one row per applicant.

Each group is a single aggregation of its table: statistics, segments and category shares are all computed in
one pass. Shares are computed for the categories in the given vocabulary.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, BUREAU_CREDIT_ID, numeric_columns
from creditloom.functions.numeric import nullify_days_sentinel, clip_at_zero, ratio
from creditloom.operators.aggregate import (
    SUMMARY_STATISTICS,
    ROW_COUNT,
    AggregationSpec,
    aggregate,
    repartition_by_key,
    build_aggregate_exprs,
    aggregate_with_skew,
)
from creditloom.operators.encode import EMPTY_VOCABULARY, Vocabulary
from creditloom.operators.joins import attach

# Per-column aggregations that the models expect for each history table.
BUREAU_MONTH_STATISTICS = {"months_balance": ("min", "max", "size")}
BUREAU_STATISTICS = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
PREVIOUS_STATISTICS = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
POS_CASH_STATISTICS = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
INSTALLMENT_STATISTICS = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}

# Date columns of previous loans that may contain the missing-date sentinel.
LOAN_DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Row-level columns derived before aggregation, mapped to their input columns.
DERIVED_COLUMN_INPUTS = {
    "app_credit_perc": ("amt_application", "amt_credit"),
    "payment_perc": ("amt_payment", "amt_instalment"),
    "payment_diff": ("amt_payment", "amt_instalment"),
    "dpd": ("days_entry_payment", "days_instalment"),
    "dbd": ("days_entry_payment", "days_instalment"),
}
FEATURE_PREFIXES = (
    "buro_",
    "active_",
    "closed_",
    "prev_",
    "approved_",
    "refused_",
    "pos_",
    "instal_",
    "cc_",
)


def required_columns() -> dict[str, set[str]]:
    """Return the columns each history table must have to build its features."""

    def get_input_columns(spec: AggregationSpec) -> set[str]:
        return {
            APPLICANT_ID,
            *(
                source
                for column in spec
                for source in DERIVED_COLUMN_INPUTS.get(column, [column])
            ),
        }

    return {
        "bureau": {
            BUREAU_CREDIT_ID,
            "credit_active",
            *get_input_columns(BUREAU_STATISTICS),
        }
        - {*build_aggregate_exprs(BUREAU_MONTH_STATISTICS)},
        "bureau_balance": {BUREAU_CREDIT_ID, *BUREAU_MONTH_STATISTICS},
        "previous_application": {
            "name_contract_status",
            *get_input_columns(PREVIOUS_STATISTICS),
        },
        "pos_cash_balance": get_input_columns(POS_CASH_STATISTICS),
        "installments_payments": get_input_columns(INSTALLMENT_STATISTICS),
        "credit_card_balance": {APPLICANT_ID},
    }


def build_bureau_features(
    bureau_df: DataFrame,
    balance_df: DataFrame,
    bureau_vocabulary: Vocabulary = EMPTY_VOCABULARY,
    balance_vocabulary: Vocabulary = EMPTY_VOCABULARY,
    n_partitions: int | None = None,
    skewed_applicant_ids: Collection = (),
    skewed_credit_ids: Collection = (),
) -> DataFrame:
    """Aggregate credits from other lenders: overall (``buro_``) and for the ``active_`` and ``closed_`` segments.

    Monthly balances are aggregated per credit first, so each credit has equal weight regardless of its history length.
    With ``n_partitions``, rows are repartitioned before aggregation, except those with skewed applicant or credit ids.
    """
    balance_share_exprs = build_aggregate_exprs(
        _category_share_spec(balance_df, balance_vocabulary)
    )
    share_spec = _category_share_spec(bureau_df, bureau_vocabulary) | dict.fromkeys(
        balance_share_exprs, ("mean",)
    )

    def aggregate_by_credit(df: DataFrame) -> DataFrame:
        return aggregate(
            balance_vocabulary.with_indicators(df),
            BUREAU_CREDIT_ID,
            build_aggregate_exprs(BUREAU_MONTH_STATISTICS) | balance_share_exprs,
        )

    def aggregate_by_applicant(df: DataFrame) -> DataFrame:
        return aggregate(
            bureau_vocabulary.with_indicators(df),
            APPLICANT_ID,
            build_aggregate_exprs(BUREAU_STATISTICS | share_spec, "buro_")
            | _segment_aggregations(
                BUREAU_STATISTICS, "credit_active", ["Active", "Closed"]
            ),
        )

    per_credit_df = aggregate_with_skew(
        balance_df,
        BUREAU_CREDIT_ID,
        aggregate_by_credit,
        n_partitions,
        skewed_credit_ids,
    )
    joined_df = attach(
        repartition_by_key(bureau_df, BUREAU_CREDIT_ID, n_partitions),
        [per_credit_df],
        BUREAU_CREDIT_ID,
    )
    return aggregate_with_skew(
        joined_df,
        APPLICANT_ID,
        aggregate_by_applicant,
        n_partitions,
        skewed_applicant_ids,
    )


def clean_previous(previous: DataFrame) -> DataFrame:
    """Replace sentinel dates in previous applications with null and add the requested-to-offered amount ratio."""
    cleaned_dates = {
        column: nullify_days_sentinel(column)
        for column in LOAN_DATE_COLUMNS
        if column in previous.columns
    }
    return previous.withColumns(
        {**cleaned_dates, "app_credit_perc": ratio("amt_application", "amt_credit")}
    )


def previous_block(
    previous: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Aggregate previous applications to this lender: overall (``prev_``), ``approved_`` and ``refused_``."""
    return aggregate(
        clean_previous(vocabulary.with_indicators(previous)),
        APPLICANT_ID,
        build_aggregate_exprs(
            PREVIOUS_STATISTICS | _category_share_spec(previous, vocabulary), "prev_"
        )
        | _segment_aggregations(
            PREVIOUS_STATISTICS, "name_contract_status", ["Approved", "Refused"]
        ),
    )


def pos_cash_block(
    balances: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances into recency and delinquency features (``pos_``)."""
    spec = POS_CASH_STATISTICS | _category_share_spec(balances, vocabulary)
    return _aggregate_with_count(vocabulary.with_indicators(balances), spec, "pos_")


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Add each payment's paid ratio, shortfall, days past due and days before due.

    Both day counts are 0 when either date is null, so a missed payment is not counted as late.
    """
    delay = F.col("days_entry_payment") - F.col("days_instalment")
    return payments.withColumns(
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": F.col("amt_instalment") - F.col("amt_payment"),
            "dpd": clip_at_zero(delay),
            "dbd": clip_at_zero(-delay),
        }
    )


def installment_block(
    payments: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Aggregate past installments into payment completeness and timeliness features (``instal_``)."""
    spec = INSTALLMENT_STATISTICS | _category_share_spec(payments, vocabulary)
    return _aggregate_with_count(
        with_payment_features(vocabulary.with_indicators(payments)), spec, "instal_"
    )


def credit_card_block(
    balances: DataFrame, vocabulary: Vocabulary = EMPTY_VOCABULARY
) -> DataFrame:
    """Compute summary statistics for each numeric and indicator column of monthly credit card balances (``cc_``)."""
    encoded_df = vocabulary.with_indicators(balances)
    return _aggregate_with_count(
        encoded_df,
        dict.fromkeys(numeric_columns(encoded_df), SUMMARY_STATISTICS),
        "cc_",
    )


def _category_share_spec(
    df: DataFrame, vocabulary: Vocabulary
) -> dict[str, Sequence[str]]:
    return dict.fromkeys(vocabulary.column_names(df), ("mean",))


def _segment_aggregations(
    spec: AggregationSpec, column: str, values: Sequence[str]
) -> dict[str, str]:
    segments = (
        build_aggregate_exprs(spec, f"{value.lower()}_", where=f"{column} = '{value}'")
        for value in values
    )
    return {name: sql for segment in segments for name, sql in segment.items()}


def _aggregate_with_count(
    df: DataFrame, spec: AggregationSpec, prefix: str
) -> DataFrame:
    return aggregate(
        df,
        APPLICANT_ID,
        build_aggregate_exprs(spec, prefix) | {f"{prefix}count": ROW_COUNT},
    )
