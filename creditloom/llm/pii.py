"""PII detection and redaction for email addresses, IP addresses, card numbers, phone numbers, keys and tokens.

High-recall patterns generate overlapping candidate spans (:mod:`~creditloom.llm.pii_candidates`). Spans in a strict,
validated format are marked certain. Boosted trees score the rest by format and context, and the calibrated probability
is compared with a threshold for each kind. The trees are compiled to one SQL expression, so detection is a single scan.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from types import MappingProxyType
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.columns import LABEL
from creditloom.functions.draws import random_index
from creditloom.functions.sql_text import double_literal
from creditloom.llm.documents import sanitize_text
from creditloom.llm.expressions import let, prefix_scan
from creditloom.llm.pii_candidates import extract_candidates, features
from creditloom.models.examples import Examples
from creditloom.models.learners import Boosting, LinearModel, Logistic
from creditloom.models.trees import TreeEnsemble, load_trees, save_trees
from creditloom.operators.preprocess import FEATURES
from creditloom.operators.sampling import WEIGHT
from creditloom.sources.tables import read_document, write_document
from creditloom.workspace import stored

# Minimum probability for redacting a span. If a false negative costs as much as c false positives, use 1 / (1 + c).
THRESHOLDS = MappingProxyType(
    {"email": 0.4, "ip": 0.5, "card": 0.25, "phone": 0.4, "secret": 0.25}
)
BOOSTING_PARAMS = Boosting(
    n_trees=20,
    learning_rate=0.4,
    max_depth=6,
    row_fraction=1,
    column_fraction=1,
    min_leaf_rows=5,
)

_MODEL_NAME = "span_model"
_UTF32_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees that score candidate spans, and a linear model that calibrates their margin to log-odds."""

    trees: TreeEnsemble
    calibration: LinearModel

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder, overwriting any existing model."""
        save_trees(spark, self.trees, folder, _MODEL_NAME)
        write_document(
            spark,
            {"features": self.trees.features, **asdict(self.calibration)},
            folder,
            _MODEL_NAME,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :meth:`save`."""
        document = read_document(spark, folder, _MODEL_NAME)
        return cls(
            load_trees(spark, folder, _MODEL_NAME, document.pop("features")),
            LinearModel(**document),
        )

    def probability_sql(self, features_sql: str) -> str:
        """SQL for the probability of personal data, given SQL for the array of feature values."""
        slope, intercept = map(
            double_literal,
            (self.calibration.coefficients[0], self.calibration.intercept),
        )
        return f"1 / (1 + exp(-({intercept} + {slope} * ({_tree_ensemble_sql(self.trees, features_sql)}))))"


def train_span_model(
    examples: DataFrame, boosting: Boosting = BOOSTING_PARAMS
) -> SpanModel:
    """Train a model on rows of ``text`` and annotated ``spans``, each with ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches an annotated span. A quarter of the texts is held out for calibration.
    """
    span = F.col("span")
    feature_cols = features(span)
    is_positive = F.exists(
        "spans", lambda annotation: _span_key(annotation) == _span_key(span)
    )
    candidates = examples.select(
        "text", "spans", F.explode(extract_candidates(sanitize_text())).alias("span")
    )
    labeled = stored(
        candidates.filter(~span["is_certain"]).select(
            F.array(*feature_cols.values()).alias("numbers"),
            F.coalesce(is_positive, F.lit(False)).cast("int").alias(LABEL),
            F.lit(1.0).alias(WEIGHT),
            (random_index("text", 4, 0, "calibration") == 0).alias("is_set_aside"),
        ),
        "pii-examples",
    )
    train = labeled.filter("NOT is_set_aside")
    holdout = labeled.filter("is_set_aside")
    if train.isEmpty() or holdout.isEmpty():
        raise ValueError("The examples hold too few uncertain spans to learn from.")
    trees = boosting.fit(
        Examples(
            train.withColumnRenamed("numbers", FEATURES),
            train.count(),
            list(feature_cols),
        )
    )
    # The lambda forces interpreted evaluation. Codegen for the trees would exceed the JVM method size limit.
    margin = F.expr(
        f"transform(array(numbers), own -> {_tree_ensemble_sql(trees, 'own')})"
    )
    margins = stored(holdout.withColumn(FEATURES, margin), "pii-margins")
    return SpanModel(
        trees, Logistic().fit(Examples(margins, holdout.count(), ["margin"]))
    )


def with_pii_spans(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Add ``spans``: the personal data in each whole text, by ``start``.

    A span has a ``kind``, ``start`` and ``end`` in code points from 0, a ``probability`` and ``is_certain``. Certain
    spans all stay. Another one stays if it reaches its kind's threshold and lies within no span that stays; of equal
    ones, the likelier. Null and empty texts have no spans. Each row is searched alone, whatever its id.
    """
    threshold_map = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    )

    def with_features(span: Column) -> Column:
        return span.withField(
            "numbers", F.when(~span["is_certain"], F.array(*features(span).values()))
        )

    def with_sort_keys(span: Column) -> Column:
        sort_keys = [
            span["start"],
            -span["end"],
            ~span["is_certain"],
            -span["probability"],
        ]
        return F.struct(
            *(key.alias(f"rank_{i}") for i, key in enumerate(sort_keys)),
            span.alias("span"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: span["is_certain"]
                | (span["end"] > max_ends[index]),
            )

        return let(_running_max_end(spans), filter_by_max_end)

    scored = F.expr(
        "transform(spans, span -> struct(span.kind, span.start, span.end, "
        f"if(span.is_certain, 1D, {model.probability_sql('span.numbers')}) AS probability, span.is_certain))"
    )
    accepted = F.filter(
        scored,
        lambda span: span["is_certain"]
        | (span["probability"] >= threshold_map[span["kind"]]),
    )
    candidates = docs.withColumn(
        "spans", F.transform(extract_candidates(sanitize_text()), with_features)
    )
    return candidates.withColumn(
        "spans",
        let(
            F.sort_array(F.transform(accepted, with_sort_keys))["span"],
            drop_nested_spans,
        ),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` from :func:`with_pii_spans` in ``text`` with placeholders by kind, such as ``[EMAIL]``.

    Overlapping spans share the placeholder of the first span. Null text becomes an empty string.
    """
    spans = F.col("spans")

    def redact_text(context: Column) -> Column:
        # UTF-32 is fixed-width and allows random access. With UTF-8, every substring would scan from the start.
        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = F.substring(
                context["utf32"], _UTF32_BYTES * start + 1, _UTF32_BYTES * (end - start)
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded_slice), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prev_end = context["reached"][index]
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(
            F.element_at(context["reached"], -1), F.length(sanitize_text())
        )
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    context = F.struct(
        F.encode(sanitize_text(), "UTF-32").alias("utf32"),
        _running_max_end(spans).alias("reached"),
    )
    return docs.withColumn(
        "text",
        F.when(F.size(spans) > 0, let(context, redact_text)).otherwise(sanitize_text()),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _span_key(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def _tree_ensemble_sql(trees: TreeEnsemble, features_sql: str) -> str:
    def compile_node(node: int) -> str:
        if trees.left[node] == node:
            return double_literal(trees.value[node])
        split_condition = f"{features_sql}[{trees.feature[node]}] <= {double_literal(trees.threshold[node])}"
        return f"if({split_condition}, {compile_node(trees.left[node])}, {compile_node(trees.right[node])})"

    return " + ".join(map(compile_node, trees.roots))
