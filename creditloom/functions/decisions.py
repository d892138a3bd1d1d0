"""Column expressions that convert model scores into lending decisions and score records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numeric import as_column

REFUSAL_THRESHOLD = 0.5
SCORE_RECORD_SCHEMA = "prediction int, proba double"


def default_probability(margin: Column | str) -> Column:
    """Convert a log-odds margin to a probability of default."""
    return 1 / (1 + F.exp(-as_column(margin)))


def prediction(p_default: Column | str) -> Column:
    """Return 1 if the probability of default exceeds ``REFUSAL_THRESHOLD``, else 0."""
    return (as_column(p_default) > REFUSAL_THRESHOLD).cast("int")


def decision(predicted_label: Column | str) -> Column:
    """Map a predicted default (1) to ``refused`` and a predicted repayment (0) to ``granted``."""
    return F.when(as_column(predicted_label) == 1, "refused").when(
        as_column(predicted_label) == 0, "granted"
    )


def risk_pct(p_default: Column | str) -> Column:
    """Return the probability as a percentage rounded to two decimal places."""
    return F.bround(as_column(p_default) * 100, 2)


def risk_band(risk: Column | str) -> Column:
    """Bucket a risk percentage into four equal-width bands. Lower bounds are inclusive."""
    risk = as_column(risk)
    return (
        F.when(risk < 25, "0-25")
        .when(risk < 50, "25-50")
        .when(risk < 75, "50-75")
        .when(risk <= 100, "75-100")
    )


def score_record(p_default: Column | str) -> Column:
    """Build the scoring service response as a struct. Its ``proba`` is the probability of repayment."""
    p_default = as_column(p_default)
    record = F.struct(
        prediction(p_default).alias("prediction"), (1 - p_default).alias("proba")
    )
    return F.when(p_default.isNotNull(), record)


def parse_score_record(response: Column | str) -> Column:
    """Parse a JSON response into a :func:`score_record` struct."""
    return F.from_json(response, SCORE_RECORD_SCHEMA)
