"""Incrementally update repayment features from a stream of payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID
from creditloom.features.histories import INSTALLMENT_STATISTICS, with_payment_features
from creditloom.operators.aggregate import aggregate, build_aggregate_exprs
from creditloom.operators.reshape import union_all
from creditloom.sources.batched_tables import UpsertedTable
from creditloom.sources.schemas import SOURCE_SCHEMAS
from creditloom.streaming.feeds import Feed, without_copies

_VERSION_COLUMN = "num_instalment_version"


def stream_installment_features(
    spark: SparkSession, payments: Feed, output_dir: str
) -> DataFrame:
    """Maintain and return the ``instal_`` feature table, matching a full recompute over all payments so far.

    The state is a fixed-size row per applicant, and each micro-batch writes only the applicants it changed.
    """
    features = _aggregate_running_features(
        payments.read(spark, SOURCE_SCHEMAS["installments_payments"])
    )
    table = UpsertedTable(spark, output_dir, features.schema, key=APPLICANT_ID)
    payments.run(features, table.upsert)
    return table.read()


def _aggregate_running_features(payments: DataFrame) -> DataFrame:
    """Aggregate payments per applicant. Streaming lacks distinct counts, so union in one row per plan version."""
    # Adding 0.0 normalizes -0.0 to 0.0; the state store would otherwise treat them as different keys.
    versions = payments.select(
        APPLICANT_ID, (F.col(_VERSION_COLUMN) + 0.0).alias(_VERSION_COLUMN)
    ).dropna()
    versions = without_copies(versions, versions.columns)
    combined_df = union_all(
        [
            with_payment_features(payments)
            .drop(_VERSION_COLUMN)
            .withColumn("is_payment", F.lit(True)),
            versions,
        ]
    )
    count_exprs = {
        f"instal_{_VERSION_COLUMN}_nunique": f"count({_VERSION_COLUMN})",
        "instal_count": "count(is_payment)",
    }
    return aggregate(
        combined_df,
        APPLICANT_ID,
        build_aggregate_exprs(INSTALLMENT_STATISTICS, "instal_") | count_exprs,
    )
