"""Shared column name constants and helpers for selecting columns by data type."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

APPLICANT_ID = "sk_id_curr"
BUREAU_CREDIT_ID = "sk_id_bureau"
PREVIOUS_APPLICATION_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, BUREAU_CREDIT_ID, PREVIOUS_APPLICATION_ID)

LABEL = "target"
REPAID, DEFAULTED = 0, 1
CLASSES = (REPAID, DEFAULTED)

EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
# Categorical columns that advisers and reports use to segment applicants.
DEMOGRAPHIC_COLUMNS = (
    "code_gender",
    "name_family_status",
    "flag_own_car",
    "flag_own_realty",
    "name_education_type",
    "occupation_type",
    "name_contract_type",
    "name_income_type",
)


def string_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding ids and the label."""
    numeric_names = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_names if name not in (*ID_COLUMNS, LABEL)]
