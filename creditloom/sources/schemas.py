"""Schemas of the lender's source files and feeds, with columns in file order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


_APPLICATION_ATTRIBUTES = (
    (
        TEXT,
        "name_contract_type code_gender flag_own_car flag_own_realty name_type_suite name_income_type",
    ),
    (
        TEXT,
        "name_education_type name_family_status name_housing_type occupation_type organization_type",
    ),
    (TEXT, "weekday_appr_process_start"),
    (
        LONG,
        "cnt_children days_birth days_employed days_registration days_id_publish region_rating_client",
    ),
    (LONG, "hour_appr_process_start flag_mobil flag_email flag_document"),
    (DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price cnt_fam_members"),
    (
        DOUBLE,
        "ext_source_1 ext_source_2 ext_source_3 region_population_relative own_car_age",
    ),
    (
        DOUBLE,
        "apartments_avg livingarea_avg def_cnt_social_circle cnt_bureau_enquiries",
    ),
)

APPLICATION_SCHEMA = _build_schema((LONG, "sk_id_curr"), *_APPLICATION_ATTRIBUTES)

APPLICATION_SOURCE_SCHEMAS = {
    "application_train": _build_schema(
        (LONG, "sk_id_curr"), (INT, "target"), *_APPLICATION_ATTRIBUTES
    ),
    "application_test": APPLICATION_SCHEMA,
}

HISTORY_SOURCE_SCHEMAS = {
    "bureau": _build_schema(
        (LONG, "sk_id_bureau sk_id_curr"),
        (TEXT, "credit_active credit_currency credit_type"),
        (
            LONG,
            "days_credit days_credit_enddate days_enddate_fact days_credit_update credit_day_overdue",
        ),
        (LONG, "cnt_credit_prolong"),
        (
            DOUBLE,
            "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue",
        ),
        (DOUBLE, "amt_credit_max_overdue amt_annuity"),
    ),
    "bureau_balance": _build_schema(
        (LONG, "sk_id_bureau months_balance"), (TEXT, "status")
    ),
    "previous_application": _build_schema(
        (LONG, "sk_id_prev sk_id_curr"),
        (
            TEXT,
            "name_contract_type name_contract_status code_reject_reason name_client_type",
        ),
        (TEXT, "name_goods_category channel_type name_yield_group"),
        (
            DOUBLE,
            "amt_application amt_credit amt_annuity amt_down_payment amt_goods_price",
        ),
        (DOUBLE, "rate_down_payment cnt_payment"),
        (
            LONG,
            "hour_appr_process_start sellerplace_area days_decision days_first_drawing days_first_due",
        ),
        (LONG, "days_last_due_1st_version days_last_due days_termination"),
    ),
    "pos_cash_balance": _build_schema(
        (LONG, "sk_id_curr sk_id_prev months_balance"),
        (DOUBLE, "cnt_instalment cnt_instalment_future"),
        (LONG, "sk_dpd sk_dpd_def"),
        (TEXT, "name_contract_status"),
    ),
    "installments_payments": _build_schema(
        (LONG, "sk_id_curr sk_id_prev"),
        (DOUBLE, "num_instalment_version"),
        (LONG, "num_instalment_number days_instalment days_entry_payment"),
        (DOUBLE, "amt_instalment amt_payment"),
    ),
    "credit_card_balance": _build_schema(
        (LONG, "sk_id_curr sk_id_prev months_balance"),
        (
            DOUBLE,
            "amt_balance amt_credit_limit_actual amt_drawings_current amt_drawings_atm_current",
        ),
        (DOUBLE, "amt_inst_min_regularity amt_payment_current"),
        (LONG, "cnt_drawings_current sk_dpd sk_dpd_def"),
        (TEXT, "name_contract_status"),
    ),
}

SOURCE_SCHEMAS = {**APPLICATION_SOURCE_SCHEMAS, **HISTORY_SOURCE_SCHEMAS}

COLUMN_DICTIONARY_SCHEMA = _build_schema(
    (LONG, "line_no"), (TEXT, "table_name column_name description special")
)
COLUMN_DICTIONARY_ENCODING = "ISO-8859-1"

APPLICATION_LINES_SCHEMA = _build_schema(
    (LONG, "line_id"), (TEXT, "file_name"), (TIME, "exported_at"), (TEXT, "line_text")
)
SCORE_REQUESTS_SCHEMA = _build_schema(
    (LONG, "request_id sk_id_curr"), (TIME, "requested_at received_at")
)
