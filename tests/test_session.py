"""Tests for Spark settings that apply only while computing wide tables."""

from creditloom.models.training import TrainingPipeline, TrainingSet
from creditloom.operators.preprocess import Vectoriser
from creditloom.session import (
    MAX_COMPILED_METHOD_BYTES,
    HUGE_METHOD_LIMIT_KEY,
    compilable_code,
)


def test_huge_method_limit_is_set_during_vectorisation(spark, table):
    limits = []

    def vectorise(df, columns):
        limits.append(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        return Vectoriser.for_trees(df, columns)

    df = table([(1, 0, 1.0), (2, 1, 2.0)], "sk_id_curr long, target int, x double")
    TrainingSet.prepare(df, TrainingPipeline(["x"], vectorise))
    assert (
        limits == [MAX_COMPILED_METHOD_BYTES]
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    )


def test_huge_method_limit_context_is_reentrant_and_respects_user_override(spark):
    with compilable_code(spark):
        with compilable_code(spark):
            pass
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == MAX_COMPILED_METHOD_BYTES
    spark.conf.set(HUGE_METHOD_LIMIT_KEY, "9000")
    try:
        with compilable_code(spark):
            assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "9000"
        assert spark.conf.get(HUGE_METHOD_LIMIT_KEY) == "9000"
    finally:
        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
