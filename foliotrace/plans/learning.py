"""Queries that use the logs to train judge, tool prediction and topic models and to revise guidelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliotrace.jobs import guidelines, training
from foliotrace.models.calls import model_name
from foliotrace.models.hosted import HostedModel
from foliotrace.models.offline import avoids_quoted_wording
from foliotrace.sources.tables import read_table, read_tables
from foliotrace.sources.workspace import create_scratch_dir


def learned_quality_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on expert-labeled traces and predict the probability of a poor rating for every trace."""
    traces, assessments = read_tables(spark, data_dir, "agent_traces", "assessments")
    return training.train_quality_judge(
        traces, assessments, create_scratch_dir(spark, "quality")
    )


def learned_tool_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the evaluation cases and predict the probability that each case's question triggers each tool."""
    return training.train_tool_expectation(
        read_table(spark, data_dir, "eval_cases"), create_scratch_dir(spark, "tools")
    )


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each evaluation question to one of twenty topics."""
    topic_assignments = training.find_topics(
        read_table(spark, data_dir, "eval_cases"), create_scratch_dir(spark, "topics")
    )
    return topic_assignments.selectExpr("case_id", "size(terms) AS n_terms", "topic")


def rewrite_guidelines_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revise each judge's guideline where experts disagreed with it, and report agreement before and after.

    The model configured in ``spark.foliotrace.judge`` applies both versions and rewords the revision. If none is
    configured, both are applied by literal matching: a response fails if it contains a phrase that the guideline
    forbids. The ``judged_by`` column records which judge was used.
    """
    model = HostedModel.from_settings(spark, "judge")
    judge_model, rewrite_model = (
        (model.judge, model.chat) if model else (avoids_quoted_wording, None)
    )
    traces, assessments, reviews = read_tables(
        spark, data_dir, "agent_traces", "assessments", "expert_reviews"
    )
    label_schemas, judge_guidelines = read_tables(
        spark, data_dir, "label_schemas", "judge_guidelines"
    )
    labels = assessments.unionByName(reviews, allowMissingColumns=True)
    examples = guidelines.get_reviewed_examples(traces, labels, label_schemas)
    report = guidelines.revise_guidelines(
        examples,
        judge_guidelines,
        judge_model,
        create_scratch_dir(spark, "guidelines"),
        rewrite_model,
    )
    return report.withColumn("judged_by", lit(model_name(judge_model)))
