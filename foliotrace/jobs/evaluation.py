"""Evaluate cases with multiple judges in one job and store the verdicts by run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    inline_outer,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from foliotrace.functions.columns import collect_in_order
from foliotrace.jobs.agent import Agent, Transcript, question_id
from foliotrace.jobs.tracking import TraceStore
from foliotrace.models.calls import JudgeModel, model_name
from foliotrace.operators.judging import Guideline, Judge, Rule, with_verdicts
from foliotrace.operators.skew import lookup_join
from foliotrace.operators.verdicts import BY_MODEL, BY_RULE
from foliotrace.sources.commits import CommitTable
from foliotrace.sources.workspace import materialize, measured_broadcasts

VERDICT_SCHEMA = (
    "case_id BIGINT, judge STRING, run_id STRING, hard BOOLEAN, passed BOOLEAN, call_failed BOOLEAN, "
    "rationale STRING, answered_by STRING, judged_by STRING"
)
PASS_RATE_SCHEMA = "run_id STRING, judge STRING, hard BOOLEAN, cases BIGINT, passes BIGINT, pass_rate DOUBLE"
EVALUATION_METADATA_SCHEMA = "evaluation_no INT, created_at TIMESTAMP"


def _trace_id() -> Column:
    return md5(concat_ws("/", "run_id", "case_id")).alias("trace_id")


def _model_names(
    judges: Sequence[Judge], model: JudgeModel | None, agent: Agent | None = None
) -> dict[str, Column]:
    is_guideline = col("judge").isin(
        [judge.name for judge in judges if isinstance(judge, Guideline)]
    )
    return {
        "answered_by": lit(agent and model_name(agent.model)).cast("string"),
        "judged_by": when(is_guideline, lit(model and model_name(model))).cast(
            "string"
        ),
    }


class EvaluationStore:
    """Storage for verdicts and pass rates. Reads never invoke a judge.

    Evaluations are numbered, and reads return only the latest one per run. An evaluation becomes visible once
    its pass rates are committed, so one that was interrupted or failed validation is never returned.
    ``answered_by`` and ``judged_by`` hold model names; they are null for recorded responses and rules respectively.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._verdicts = CommitTable(
            spark, f"{path}/verdicts", f"{VERDICT_SCHEMA}, {EVALUATION_METADATA_SCHEMA}"
        )
        self._rates = CommitTable(
            spark,
            f"{path}/pass_rates",
            f"{PASS_RATE_SCHEMA}, {EVALUATION_METADATA_SCHEMA}",
        )

    def verdicts(self) -> DataFrame:
        """Return one verdict per run, case and judge."""
        return self._current(self._verdicts.read())

    def pass_rates(self) -> DataFrame:
        """Return the pass rate for each run and judge."""
        return self._current(self._rates.read())

    def as_assessments(self) -> DataFrame:
        """Return verdicts in the assessments log schema, for the gate and other reports in ``operators.verdicts``."""
        rating = when(col("passed"), "pass").when(~col("call_failed"), "fail")
        return self.verdicts().select(
            xxhash64("run_id", "case_id", "judge").alias("assessment_id"),
            _trace_id(),
            "run_id",
            when(col("judged_by").isNull(), BY_RULE)
            .otherwise(BY_MODEL)
            .alias("source_type"),
            coalesce("judged_by", "judge").alias("source_id"),
            col("judge").alias("criterion"),
            rating.alias("rating"),
            "rationale",
            "created_at",
        )

    def save(self, verdicts: DataFrame, judges_per_case: int) -> DataFrame:
        """Store the verdicts, superseding earlier evaluations of the same runs, and return the stored rows."""
        metadata_cols = {
            "evaluation_no": lit(len(self._verdicts.commits()) + 1),
            "created_at": current_timestamp(),
        }
        stored = self._verdicts.append(verdicts.withColumns(metadata_cols))
        counts = stored.groupBy("run_id", "case_id").agg(
            count("passed").alias("verdicts")
        )
        invalid_case = counts.filter(
            (col("verdicts") != judges_per_case) | col("run_id").isNull()
        ).first()
        if invalid_case:
            raise ValueError(
                f"Each case needs a run and exactly {judges_per_case} verdicts, but found {invalid_case}"
            )
        rates = stored.groupBy("run_id", "judge", "hard", *metadata_cols).agg(
            count("*").alias("cases"), count_if("passed").alias("passes")
        )
        self._rates.append(rates.withColumn("pass_rate", col("passes") / col("cases")))
        return stored.drop(*metadata_cols)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_evaluations = (
            self._rates.read()
            .groupBy("run_id")
            .agg(F.max("evaluation_no").alias("evaluation_no"))
        )
        return lookup_join(
            df, latest_evaluations, ["run_id", "evaluation_no"], "left_semi"
        ).select(*df.columns)


def evaluate(
    cases: DataFrame,
    judges: Sequence[Judge],
    store_dir: str,
    market: DataFrame | None = None,
    model: JudgeModel | None = None,
    threads: int = 1,
) -> DataFrame:
    """Apply every judge to every answered case, store the verdicts under the case's ``run_id`` and return them.

    Rules that match tickers require ``market``, and guidelines require ``model``.
    """
    judged = with_verdicts(cases, judges, market, model, threads)
    verdicts = judged.select("case_id", "run_id", inline_outer("verdicts")).withColumns(
        _model_names(judges, model)
    )
    return EvaluationStore(cases.sparkSession, store_dir).save(verdicts, len(judges))


def answer_and_evaluate(
    cases: DataFrame,
    agent: Agent,
    judges: Sequence[Judge],
    store_dir: str,
    experiment: str,
    market: DataFrame | None = None,
    model: JudgeModel | None = None,
) -> DataFrame:
    """Run the agent on each case, record the trace and evaluate the new answer.

    Duplicate questions are answered and judged once. Each case still gets its own trace, whose id is
    returned with its verdicts.
    """
    requests = cases.select(
        _trace_id(),
        lit(experiment).alias("experiment"),
        "run_id",
        "inputs.query",
        to_json(struct("case_id")).alias("request_metadata"),
    )
    # Messages and verdicts are repetitive and compress well, so file size underestimates their in-memory size.
    with measured_broadcasts(cases.sparkSession):
        transcript = TraceStore(cases.sparkSession, store_dir).trace(requests, agent)
        verdicts = _judge_answers(
            cases, transcript, judges, market, model, agent.threads
        )
        verdicts = verdicts.withColumns(_model_names(judges, model, agent))
        return (
            EvaluationStore(cases.sparkSession, store_dir)
            .save(verdicts, len(judges))
            .select("*", _trace_id())
        )


def _judge_answers(
    cases: DataFrame,
    transcript: Transcript,
    judges: Sequence[Judge],
    market: DataFrame | None,
    model: JudgeModel | None,
    threads: int,
) -> DataFrame:
    """Judge the transcript's answer to each distinct question and return one row per case and judge."""
    answers = transcript.answers().selectExpr("conv_id", "answer AS response")
    # Only rules read tool output. Without rules, skip the join to avoid copying output to each requesting question.
    if any(isinstance(judge, Rule) for judge in judges):
        output = when(col("status") == "ok", col("content"))
        result = struct(col("tool_name").alias("name"), output.alias("output"))
        results = transcript.tool_exchanges().groupBy("conv_id")
        results = results.agg(
            collect_in_order(result, ["turn", "call_no"]).alias("tool_results")
        )
        answers = answers.join(results, "conv_id", "left")
    keyed_cases = cases.select(
        "case_id", "run_id", "inputs", question_id("inputs.query").alias("conv_id")
    )
    questions = keyed_cases.select("conv_id", "inputs").dropDuplicates(["conv_id"])
    answered = materialize(
        questions.join(answers, "conv_id").withColumnRenamed("conv_id", "case_id"),
        "answered",
    )
    judged = with_verdicts(answered, judges, market, model, threads).selectExpr(
        "case_id AS conv_id", "verdicts"
    )
    return lookup_join(keyed_cases, materialize(judged, "judged"), ["conv_id"]).select(
        "*", inline_outer("verdicts")
    )
