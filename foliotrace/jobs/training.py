"""Train the judge and topic models and persist their outputs."""

from __future__ import annotations

import time
from types import ModuleType

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from foliotrace.operators import quality_model, tool_model, topics
from foliotrace.operators.skew import repartition_across_cores
from foliotrace.sources.commits import replace_table
from foliotrace.sources.workspace import find, materialize


def load_model(spark: SparkSession, store_dir: str) -> LogisticRegressionModel:
    """Load the latest model that a training job saved in ``store_dir``."""
    success_markers = find(spark, store_dir, "model-*/data/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"No model has been stored in {store_dir}")
    return LogisticRegressionModel.load(
        success_markers[-1].removesuffix("/data/_SUCCESS")
    )


def _train(trainer: ModuleType, examples: DataFrame, store_dir: str) -> DataFrame:
    """Fit and save a model, then write ``scores`` for all examples and ``quality`` metrics for the holdout set."""
    examples = materialize(examples, "examples")
    model_dir = f"{store_dir}/model-{time.time_ns()}"
    trainer.fit(examples).save(model_dir)
    # Reload the model: a newly fitted one serializes its training summary, and so the session, into every task.
    scores = replace_table(
        trainer.score(examples, LogisticRegressionModel.load(model_dir)),
        f"{store_dir}/scores",
    )
    replace_table(trainer.quality(scores), f"{store_dir}/quality")
    return scores


def train_quality_judge(
    traces: DataFrame, assessments: DataFrame, store_dir: str
) -> DataFrame:
    """Train a quality model on expert labels and return a score for every trace, including unreviewed ones."""
    return _train(quality_model, quality_model.examples(traces, assessments), store_dir)


def train_tool_expectation(cases: DataFrame, store_dir: str) -> DataFrame:
    """Train a model that predicts tool usage from questions and return a score for every case and tool."""
    return _train(
        tool_model, tool_model.examples(repartition_across_cores(cases)), store_dir
    )


def find_topics(cases: DataFrame, store_dir: str, k: int = 20) -> DataFrame:
    """Return each case's ``terms`` and ``topic``, and write topic descriptions to ``<store_dir>/topics``."""
    assigned = topics.assign_topics(
        repartition_across_cores(cases.select("case_id", "inputs.query")), "query", k
    ).drop("query")
    assigned = replace_table(assigned, f"{store_dir}/questions")
    replace_table(topics.describe_topics(assigned), f"{store_dir}/topics")
    return assigned
