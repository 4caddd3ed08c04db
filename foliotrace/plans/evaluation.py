"""Queries that evaluate case responses and report on recorded verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliotrace.jobs import backfill, evaluation
from foliotrace.jobs.agent import Agent
from foliotrace.jobs.portfolio_store import DATASETS
from foliotrace.models.calls import ChatModel, JudgeModel
from foliotrace.models.hosted import HostedModel, calls_per_task
from foliotrace.models.offline import mentions_last_word
from foliotrace.operators import calibration, judges, verdicts
from foliotrace.operators.judging import Guideline, Rule, apply_rule
from foliotrace.operators.tools import standard_tools
from foliotrace.sources.tables import read_table, read_tables
from foliotrace.sources.workspace import create_scratch_dir

SAMPLE_GUIDELINES = (
    Guideline("names_price", "Mention the price"),
    Guideline("names_risk", "Mention the risk"),
)
MODEL_NAMES = ("answered_by", "judged_by")


def _apply_rule_to_cases(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    market = read_table(spark, data_dir, "market_data") if rule.needs_tickers else None
    return apply_rule(read_table(spark, data_dir, "eval_cases"), rule, market)


def _read_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def judge_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response is relevant to its question, based on word overlap."""
    return _apply_rule_to_cases(spark, data_dir, judges.relevance_rule())


def judge_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response contains no abusive or illicit terms."""
    return _apply_rule_to_cases(spark, data_dir, judges.safety())


def judge_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the agent called every tool required by each question."""
    return _apply_rule_to_cases(spark, data_dir, judges.tool_usage())


def judge_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response cites the tool results, or states that no data was returned."""
    return _apply_rule_to_cases(spark, data_dir, judges.data_quality())


def judge_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response has a professional tone."""
    return _apply_rule_to_cases(spark, data_dir, judges.tone())


def judge_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each response for guarantees, advice without a disclaimer, and missing warnings about speculation."""
    return _apply_rule_to_cases(spark, data_dir, judges.compliance_rule())


def judge_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every number, client ID and ticker in each response is grounded in the question or tool results."""
    return _apply_rule_to_cases(spark, data_dir, judges.accuracy())


def judge_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response includes the requested holdings, price or earnings figures."""
    return _apply_rule_to_cases(spark, data_dir, judges.completeness())


def judge_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response is neither blank nor just a greeting (hard requirement)."""
    return _apply_rule_to_cases(spark, data_dir, judges.non_empty())


def judge_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response has at least 50 characters and a complete sentence (hard requirement)."""
    return _apply_rule_to_cases(spark, data_dir, judges.min_length())


def judge_no_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each response contains no placeholders (hard requirement)."""
    return _apply_rule_to_cases(spark, data_dir, judges.no_placeholders())


def evaluate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven rule judges on every recorded response and return the stored verdicts."""
    cases, market = read_tables(spark, data_dir, "eval_cases", "market_data")
    stored_verdicts = evaluation.evaluate(
        cases, judges.standard_rules(), create_scratch_dir(spark, "evaluation"), market
    )
    return stored_verdicts.drop("call_failed", *MODEL_NAMES)


def guideline_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two plain-text guidelines with an offline judge model and return the stored verdicts.

    A failed model call counts as a failing verdict.
    """
    cases = read_table(spark, data_dir, "eval_cases")
    output_dir = create_scratch_dir(spark, "evaluation")
    stored_verdicts = evaluation.evaluate(
        cases, SAMPLE_GUIDELINES, output_dir, model=mentions_last_word
    )
    return stored_verdicts.drop("run_id", "hard", *MODEL_NAMES)


def evaluate_with_hosted_models(
    spark: SparkSession,
    data_dir: str,
    chat: ChatModel | None = None,
    judge: JudgeModel | None = None,
) -> DataFrame:
    """Answer every case with a chat model and the four tools, trace it, and score it against the eleven guidelines.

    Any model not passed in must be configured via ``spark.foliotrace.chat`` or ``spark.foliotrace.judge``.
    """
    chat = chat or HostedModel.required(spark, "chat").chat
    judge = judge or HostedModel.required(spark, "judge").judge
    agent = Agent(
        chat,
        standard_tools(*read_tables(spark, data_dir, *DATASETS)),
        threads=calls_per_task(spark),
    )
    cases = read_table(spark, data_dir, "eval_cases")
    output_dir = create_scratch_dir(spark, "evaluation")
    return evaluation.answer_and_evaluate(
        cases, agent, judges.GUIDELINES, output_dir, "evaluation", model=judge
    )


def backfill_trace_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a rule verdict for every logged trace and judge whose model verdict is missing or errored."""
    *log_tables, market = read_tables(
        spark, data_dir, "agent_traces", "trace_spans", "assessments", "market_data"
    )
    stored_verdicts = backfill.backfill_verdicts(
        *log_tables,
        judges.standard_rules(),
        create_scratch_dir(spark, "backfill"),
        market,
    )
    return stored_verdicts.drop("source_type", "created_at")


def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the case count, pass count and pass rate per evaluation run and judge."""
    return verdicts.pass_rates(_read_assessments(spark, data_dir))


def verdict_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot verdicts to one row per run and trace, with a column per judge."""
    return verdicts.verdict_grid(_read_assessments(spark, data_dir))


def deployment_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each evaluation run met all three hard requirements in every case."""
    return verdicts.deployment_gate(_read_assessments(spark, data_dir))


def judge_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's pass rates with the previous run of its experiment and flag regressions."""
    return verdicts.regressions(
        *read_tables(spark, data_dir, "assessments", "agent_runs")
    )


def quality_by_tool_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rate and mean token usage per tool sequence and judge."""
    return verdicts.quality_by_tool_sequence(
        *read_tables(spark, data_dir, "assessments", "trace_spans")
    )


def rule_judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rule's agreement with the corresponding model judge, excluding rules that need tool output."""
    traces, spans, assessments = read_tables(
        spark, data_dir, "agent_traces", "trace_spans", "assessments"
    )
    return calibration.compare_rules_to_models(
        traces, spans, assessments, [*judges.text_rules(), judges.tool_usage()]
    )
