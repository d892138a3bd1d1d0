"""Build the feature table by joining valid applications with their five history feature groups."""

import math
import re
import warnings
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import APPLICANT_ID, BUREAU_CREDIT_ID, LABEL, string_columns
from creditloom.concurrency import run_concurrently, map_concurrently
from creditloom.features import applications, histories
from creditloom.functions.names import unique_column_names
from creditloom.functions.sql_text import quoted
from creditloom.operators.aggregate import (
    STATISTICS,
    repartition_by_key,
    aggregate_with_skew,
)
from creditloom.operators.encode import (
    MAX_CATEGORIES,
    EMPTY_VOCABULARY,
    OrdinalEncoding,
    Vocabulary,
)
from creditloom.operators.joins import attach, attach_packed, build_bloom_filter
from creditloom.operators.reshape import stack_values
from creditloom.sources.schemas import HISTORY_SOURCE_SCHEMAS
from creditloom.sources.tables import read_document

Sources = Mapping[str, DataFrame]
SkewedKeys = Mapping[str, Collection]

ENCODING = "encoding"
APPLICATIONS = "applications"

# Each application uses about 20 KB of task memory during aggregation, sorting and joining.
TASK_APPLICATIONS = 12_500
MAX_KEY_ROWS = 1_000_000
_MIN_PARTITIONS = 4
_KEY_SAMPLE = 0.001


class MissingColumnsError(ValueError):
    """Raised when the source tables lack columns required to build the features."""


@dataclass(frozen=True)
class SourceProfile:
    """Distinct string values (``texts``) and skewed keys (``crowded``), collected in one scan per history table.

    A table is omitted if it has no string columns or exceeds the vocabulary size limit.
    :meth:`FeatureEncoding.learn` and :func:`detect_skewed_keys` then fall back to scanning it themselves.

    ``tally`` holds the application row count and the values for the codes and vocabulary, also from a single scan.
    """

    texts: Mapping[str, Sequence[Row]] = field(default_factory=dict)
    crowded: SkewedKeys = field(default_factory=dict)
    tally: applications.ApplicationStats = field(
        default_factory=applications.ApplicationStats
    )

    @classmethod
    def take(cls, sources: Sources) -> Self:
        """Profile the sources by counting string values over all rows and join keys over a sample, in the same pass."""
        validate_columns(sources)

        def collect_value_counts(name: str) -> list[Row]:
            history_df = sources[name]
            join_key = _get_join_key(name)
            string_cols = string_columns(sources[name])
            projected_df = history_df.select(
                *map(quoted, string_cols),
                F.when(F.rand(0) < _KEY_SAMPLE, F.col(join_key)).alias("_key"),
            )
            counts_df = (
                stack_values(projected_df, projected_df.columns, value_type="string")
                .groupBy("place", "value")
                .count()
            )
            is_key = F.col("place") == len(string_cols)
            typed_key = F.when(
                is_key, F.col("value").cast(projected_df.schema["_key"].dataType)
            )
            return (
                counts_df.filter(~is_key | _is_skewed())
                .withColumn("key", typed_key)
                .limit(MAX_CATEGORIES + 1)
                .collect()
            )

        table_names = [
            name for name in HISTORY_SOURCE_SCHEMAS if string_columns(sources[name])
        ]
        application_stats, *value_counts = run_concurrently(
            sources["bureau"].sparkSession,
            partial(applications.take_tally, _get_applications(sources)),
            *(partial(collect_value_counts, name) for name in table_names),
        )
        complete_counts = {
            name: rows
            for name, rows in zip(table_names, value_counts)
            if len(rows) <= MAX_CATEGORIES
        }
        return cls(
            {
                name: [row for row in rows if row.key is None]
                for name, rows in complete_counts.items()
            },
            {
                name: sorted(row.key for row in rows if row.key is not None)
                for name, rows in complete_counts.items()
            },
            application_stats,
        )


EMPTY_PROFILE = SourceProfile()


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted categorical encodings. Stored with a model so that new data produces the same feature columns."""

    codes: OrdinalEncoding
    vocabularies: Mapping[str, Vocabulary]

    @classmethod
    def learn(
        cls,
        sources: Sources,
        categories: bool = True,
        missing_as_category: Collection[str] = HISTORY_SOURCE_SCHEMAS,
        census: SourceProfile = EMPTY_PROFILE,
    ) -> Self:
        """Fit the ordinal codes and, if ``categories`` is true, the vocabularies for indicators and category shares.

        Null is a separate category in the tables listed in ``missing_as_category`` (histories or ``applications``).
        Tables already profiled in ``census`` are not rescanned.
        """
        validate_columns(sources)
        applications_df = _get_applications(sources)
        stats = census.tally
        if not categories:
            return cls(applications.learn_codes(applications_df, stats.two_valued), {})

        def learn_history_vocabulary(name: str) -> Vocabulary:
            history_df = sources[name]
            return Vocabulary.learn(
                history_df,
                string_columns(history_df),
                name in missing_as_category,
                census.texts.get(name),
            )

        codes, *vocabularies = run_concurrently(
            applications_df.sparkSession,
            partial(applications.learn_codes, applications_df, stats.two_valued),
            partial(
                applications.learn_vocabulary,
                applications_df,
                APPLICATIONS in missing_as_category,
                stats.other_texts,
            ),
            *(
                partial(learn_history_vocabulary, name)
                for name in HISTORY_SOURCE_SCHEMAS
            ),
        )
        return cls(
            codes, dict(zip([APPLICATIONS, *HISTORY_SOURCE_SCHEMAS], vocabularies))
        )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        """Deserialize an encoding from a stored document."""
        vocabularies = {
            name: Vocabulary(**fields)
            for name, fields in document["vocabularies"].items()
        }
        return cls(OrdinalEncoding(**document["codes"]), vocabularies)

    def of(self, table: str) -> Vocabulary:
        """Return the vocabulary for ``table``, or an empty vocabulary if it has none."""
        return self.vocabularies.get(table, EMPTY_VOCABULARY)

    def features_from(self, column: str, features: Iterable[str]) -> list[str]:
        """Filter ``features`` to ``column`` and those derived from it: indicators, shares, statistics and ratios."""
        derived_inputs = applications.RATIOS | histories.DERIVED_COLUMN_INPUTS
        stems = [
            re.escape(column),
            *(
                name
                for name, operands in derived_inputs.items()
                if column.lower() in operands
            ),
        ]
        for vocabulary in self.vocabularies.values():
            indicators = zip(
                vocabulary.entries(), unique_column_names(vocabulary.names())
            )
            stems += [
                rf"{name}(_\d+)?"
                for (source, _), name in indicators
                if source.lower() == column.lower()
            ]
        stem, prefix, statistic = map(
            "|".join, (stems, histories.FEATURE_PREFIXES, STATISTICS)
        )
        pattern = re.compile(
            f"({stem})|({prefix})({stem})(_({statistic})){{1,2}}", re.IGNORECASE
        )
        return list(filter(pattern.fullmatch, features))


def read_encoding(spark: SparkSession, folder: str) -> FeatureEncoding:
    """Read the encoding stored with a feature table or model."""
    return FeatureEncoding.from_document(read_document(spark, folder, ENCODING))


def validate_columns(sources: Sources, encoding: FeatureEncoding | None = None) -> None:
    """Raise :class:`MissingColumnsError` if the sources lack any column required to build the features.

    If ``encoding`` is given, the string columns used for its indicators and shares are also required.
    """
    categorical_columns = {
        name: set(encoding.of(name).categories if encoding else ())
        for name in (APPLICATIONS, *HISTORY_SOURCE_SCHEMAS)
    }
    ratio_columns = {name for pair in applications.RATIOS.values() for name in pair}
    application_columns = {
        APPLICANT_ID,
        *applications.BINARY_COLUMNS,
        *ratio_columns,
        *categorical_columns[APPLICATIONS],
    }
    required = {
        "application_test": application_columns,
        "application_train": {LABEL, *application_columns},
    }
    required |= {
        name: columns | categorical_columns[name]
        for name, columns in histories.required_columns().items()
    }
    present = {
        table: set(map(str.lower, sources[table].columns))
        for table in required
        if table in sources
    }
    missing = {
        table: sorted(set(map(str.lower, required[table])) - names)
        for table, names in present.items()
    }
    if errors := [
        f"{table} lacks {', '.join(names)}" for table, names in missing.items() if names
    ]:
        raise MissingColumnsError(f"The features cannot be built: {'; '.join(errors)}.")


def filter_sources_by_applications(
    applications_df: DataFrame, sources: Sources
) -> Sources:
    """Restrict the sources to the given applications, applying Bloom filters to the history tables at scan time.

    The few false positives are dropped later, when the feature groups are joined.
    """
    applicant_filter = build_bloom_filter(applications_df, APPLICANT_ID)
    filtered_histories = {
        name: applicant_filter(sources[name])
        for name in HISTORY_SOURCE_SCHEMAS
        if name != "bureau_balance"
    }
    filtered_histories["bureau_balance"] = build_bloom_filter(
        filtered_histories["bureau"], BUREAU_CREDIT_ID
    )(sources["bureau_balance"])
    empty_train_df = applications_df.limit(0).withColumn(LABEL, F.lit(None).cast("int"))
    return {
        "application_train": empty_train_df,
        "application_test": applications_df,
        **filtered_histories,
    }


def detect_skewed_keys(
    sources: Sources, census: SourceProfile = EMPTY_PROFILE
) -> SkewedKeys:
    """Return each history table's join keys that have too many rows for one task, estimated from a sample.

    At most about one key is returned per ``MAX_KEY_ROWS`` rows. Tables profiled in ``census`` are not rescanned.
    """

    def detect_in_table(name: str) -> list:
        if name in census.crowded:
            return list(census.crowded[name])
        join_key = _get_join_key(name)
        counts_df = (
            sources[name]
            .select(join_key)
            .dropna()
            .sample(_KEY_SAMPLE, seed=0)
            .groupBy(join_key)
            .count()
        )
        return sorted(row[0] for row in counts_df.filter(_is_skewed()).collect())

    return dict(
        zip(
            HISTORY_SOURCE_SCHEMAS,
            map_concurrently(
                sources["bureau"].sparkSession, detect_in_table, HISTORY_SOURCE_SCHEMAS
            ),
        )
    )


def estimate_partition_count(
    sources: Sources, crowded_apart: bool = False, census: SourceProfile = EMPTY_PROFILE
) -> int | None:
    """Estimate the number of partitions needed to build the full feature table without spilling.

    Return ``None`` if the sources are small, or if :func:`detect_skewed_keys` finds skewed keys and the caller does
    not handle them separately (``crowded_apart``).
    """
    n_rows = (
        _get_applications(sources).count()
        if census.tally.n_rows is None
        else census.tally.n_rows
    )
    n_partitions = math.ceil(n_rows / TASK_APPLICATIONS)
    if n_partitions <= _MIN_PARTITIONS:
        return None
    return (
        n_partitions
        if crowded_apart or not any(detect_skewed_keys(sources, census).values())
        else None
    )


def feature_table(
    sources: Sources,
    encoding: FeatureEncoding,
    only: Collection[str] | None = None,
    n_partitions: int | None = None,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Build one feature row per valid application. History features are null if the applicant has no such history.

    Each history table is aggregated to one row per applicant before joining, and all joins share the same
    partitioning. If ``only`` is given, only those features are computed and returned.

    With ``n_partitions`` from :func:`estimate_partition_count`, only narrow source rows are shuffled, never wide ones.
    Rows with skewed keys (``crowded``) are not repartitioned; each task partially aggregates them map-side.
    """
    crowded = crowded or dict.fromkeys(HISTORY_SOURCE_SCHEMAS, ())

    def aggregate_history(name: str, build_fn: Callable[..., DataFrame]) -> DataFrame:
        aggregate_fn = partial(build_fn, vocabulary=encoding.of(name))
        return aggregate_with_skew(
            sources[name], APPLICANT_ID, aggregate_fn, n_partitions, crowded[name]
        )

    bureau_tables = ("bureau", "bureau_balance")
    feature_groups = [
        histories.build_bureau_features(
            *(sources[name] for name in bureau_tables),
            *map(encoding.of, bureau_tables),
            n_partitions,
            *map(crowded.get, bureau_tables),
        ),
        aggregate_history("previous_application", histories.previous_block),
        aggregate_history("pos_cash_balance", histories.pos_cash_block),
        aggregate_history("installments_payments", histories.installment_block),
        aggregate_history("credit_card_balance", histories.credit_card_block),
    ]
    applications_df = repartition_by_key(
        _get_applications(sources), APPLICANT_ID, n_partitions
    )
    application_features_df = applications.build_application_features(
        applications_df, encoding.codes, encoding.of(APPLICATIONS)
    )
    if only is None:
        return attach_packed(application_features_df, feature_groups, APPLICANT_ID)
    joined_df = attach(application_features_df, feature_groups, APPLICANT_ID)
    return joined_df.select(
        APPLICANT_ID,
        LABEL,
        *(name for name in feature_names(joined_df) if name in only),
    )


def build_core_features(
    sources: Sources, only: Collection[str] | None = None
) -> DataFrame:
    """Build the feature table without indicators or category shares, so its schema does not depend on data values."""
    return feature_table(
        sources, FeatureEncoding.learn(sources, categories=False), only
    )


def core_columns(sources: Sources, encoding: FeatureEncoding) -> list[str]:
    """Return the output columns of :func:`build_core_features` without scanning any data."""
    return feature_table(sources, FeatureEncoding(encoding.codes, {})).columns


def labelled(table: DataFrame) -> DataFrame:
    """Return the applications with a known outcome (non-null label)."""
    return table.filter(F.col(LABEL).isNotNull())


def unlabelled(table: DataFrame) -> DataFrame:
    """Return the applications awaiting a decision (null label)."""
    return table.filter(F.col(LABEL).isNull())


def feature_names(
    table: DataFrame,
    ignore: Iterable[str] = (),
    encoding: FeatureEncoding | None = None,
) -> list[str]:
    """Return the model input columns in schema order, excluding the id, the label and features derived from ``ignore``.

    ``encoding`` maps string columns to their indicators and shares. Warns if an ignored name matches no feature.
    """
    features = [
        column
        for column in table.columns
        if column.lower() not in (APPLICANT_ID, LABEL)
    ]
    ignored = {
        name: (encoding or FeatureEncoding(OrdinalEncoding({}), {})).features_from(
            name, features
        )
        for name in ignore
    }
    if unmatched := [name for name, matches in ignored.items() if not matches]:
        warnings.warn(
            f"No feature comes of the columns to ignore {unmatched}.", stacklevel=2
        )
    return [
        name
        for name in features
        if not any(name in matches for matches in ignored.values())
    ]


def _get_applications(sources: Sources) -> DataFrame:
    return applications.union_valid_applications(
        sources["application_train"], sources["application_test"]
    )


def _get_join_key(table_name: str) -> str:
    return BUREAU_CREDIT_ID if table_name == "bureau_balance" else APPLICANT_ID


def _is_skewed() -> Column:
    """Return whether a key's sampled ``count`` implies more than ``MAX_KEY_ROWS`` rows in the full table."""
    return F.col("count") > MAX_KEY_ROWS * _KEY_SAMPLE
