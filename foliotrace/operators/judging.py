"""Apply judges to evaluation cases.

A case has ``case_id``, ``inputs.query``, ``response`` and ``tool_results``. A judge is either a rule
(a set of column expressions) or a plain-text guideline evaluated by a caller-supplied model. Both
produce a non-null verdict and a non-empty rationale.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    lower,
    struct,
    transform,
    when,
)

from foliotrace.functions.columns import any_of, coalesce_array
from foliotrace.functions.quoting import sql_string
from foliotrace.functions.text import extract_numbers, coalesce_text, words
from foliotrace.models.calls import JudgeModel, map_with_error_capture
from foliotrace.operators.skew import (
    collect_if_small,
    lookup_join,
    repartition_across_cores,
    num_partitions_for_calls,
)

NO_PROBLEM = "No problem found."
MAX_INLINE_TICKERS = 50_000
MODEL_CALLS_PER_TASK = 10_000


@dataclass(frozen=True, eq=False)
class Rule:
    """A judge that computes the metrics in ``findings`` and fails a case if any condition in ``problems`` is true.

    ``problems`` takes the metrics as a struct and returns a mapping of failure reason to condition. Both may use
    the columns added by ``with_features`` and, if ``needs_tickers`` is set, by ``with_tickers``.
    """

    name: str
    findings: Mapping[str, Column]
    problems: Callable[[Column], Mapping[str, Column]]
    hard: bool = False
    needs_tickers: bool = False

    def measure(self) -> Column:
        """Return the metrics in ``findings`` as a struct column."""
        return struct(*(value.alias(name) for name, value in self.findings.items()))

    def decide(self, metrics: Column) -> list[Column]:
        """Derive the ``passed`` and ``rationale`` columns from the metrics struct."""
        conditions = self.problems(metrics)
        failed = any_of(conditions.values())
        reasons = concat_ws(
            " ", *(when(condition, reason) for reason, condition in conditions.items())
        )
        return [
            (~failed).alias("passed"),
            when(failed, reasons).otherwise(NO_PROBLEM).alias("rationale"),
        ]


@dataclass(frozen=True)
class Guideline:
    """A judge defined in plain text and evaluated by a model."""

    name: str
    text: str
    hard: bool = False


Judge = Rule | Guideline


def with_features(cases: DataFrame) -> DataFrame:
    """Add the feature columns shared by rules, so each is computed once. Spark prunes the unused ones."""
    question = coalesce_text("inputs.query")
    answer = coalesce_text("response")
    features = {
        "question": question,
        "question_words": words(question),
        "answer": answer,
        "answer_lowered": lower(answer),
        "answer_words": words(answer),
        "answer_numbers": extract_numbers(answer),
        "results": coalesce_array("tool_results"),
        "result_words": transform(
            coalesce_array("tool_results.output"), lambda output: words(output)
        ),
        "result_numbers": transform(
            coalesce_array("tool_results.output"),
            lambda output: extract_numbers(output),
        ),
    }
    lowercase_features = {
        "question_terms": transform("question_words", lambda word: lower(word)),
        "answer_terms": transform("answer_words", lambda word: lower(word)),
    }
    return cases.withColumns(features).withColumns(lowercase_features)


def with_tickers(
    features_df: DataFrame, market: DataFrame, max_inline: int = MAX_INLINE_TICKERS
) -> DataFrame:
    """Add ``tickers``: the words in the response and tool output that match a ticker in ``market``.

    Up to ``max_inline`` tickers are inlined into the plan as literals to avoid shuffling the cases.
    Larger tables fall back to a join.
    """
    words_df = features_df.withColumn(
        "all_words", concat("answer_words", flatten("result_words"))
    )
    collected_tickers = collect_if_small(market.select("ticker").dropna(), max_inline)
    if collected_tickers is not None:
        literals = ", ".join(
            map(sql_string, sorted({"", *collected_tickers["ticker"].to_pylist()}))
        )
        return words_df.withColumn(
            "tickers", expr(f"filter(all_words, word -> word IN ({literals}))")
        )
    candidates = words_df.select(
        "case_id", explode(array_distinct("all_words")).alias("ticker")
    )
    matched_tickers = lookup_join(
        candidates, market.select("ticker"), ["ticker"], "left_semi"
    )
    tickers_by_case = matched_tickers.groupBy("case_id").agg(
        collect_set("ticker").alias("tickers")
    )
    return features_df.join(tickers_by_case, "case_id", "left").withColumn(
        "tickers", coalesce_array("tickers")
    )


def _prepare_cases(
    cases: DataFrame, judges: Sequence[Judge], market: DataFrame | None
) -> DataFrame:
    """Repartition the cases for the given judges and add the feature columns that the rules need."""
    rules = [judge for judge in judges if isinstance(judge, Rule)]
    ticker_rule_names = [rule.name for rule in rules if rule.needs_tickers]
    if ticker_rule_names and market is None:
        raise ValueError(
            f"These judges need the market table: {', '.join(ticker_rule_names)}"
        )
    if len(rules) == len(judges):
        cases = repartition_across_cores(cases)
    else:
        # Model calls are slow and billed, so limit how many a task retry has to repeat.
        cases_per_task = MODEL_CALLS_PER_TASK / (len(judges) - len(rules))
        cases = cases.repartition(
            num_partitions_for_calls(cases, cases.count(), cases_per_task)
        )
    features_df = with_features(cases) if rules else cases
    return with_tickers(features_df, market) if ticker_rule_names else features_df


def apply_rule(
    cases: DataFrame, rule: Rule, market: DataFrame | None = None
) -> DataFrame:
    """Apply one rule and return ``case_id``, one column per metric, ``passed`` and ``rationale``."""
    metrics_df = _prepare_cases(cases, [rule], market).withColumn(
        "found", rule.measure()
    )
    return metrics_df.select("case_id", "found.*", *rule.decide(col("found")))


def model_verdict(
    guideline: Column,
    question: Column,
    response: Column,
    model: JudgeModel,
    threads: int = 1,
) -> Column:
    """Return the model's verdict as ``struct<passed, call_failed, rationale>``.

    A failed call produces a failing verdict with the error as its rationale.
    """

    def judge_case(case: tuple[str, str | None, str | None]) -> dict:
        passed, rationale = model(*case)
        return {
            "passed": bool(passed),
            "call_failed": False,
            "rationale": str(rationale or "No reason given."),
        }

    def judge_batch(
        guidelines: pa.Array, questions: pa.Array, responses: pa.Array
    ) -> pa.Array:
        cases = zip(
            guidelines.to_pylist(), questions.to_pylist(), responses.to_pylist()
        )
        outcomes = map_with_error_capture(judge_case, cases, threads)
        return pa.array(
            [
                o.result or {"passed": False, "call_failed": True, "rationale": o.error}
                for o in outcomes
            ]
        )

    verdict_udf = arrow_udf(
        judge_batch, "passed BOOLEAN, call_failed BOOLEAN, rationale STRING"
    ).asNondeterministic()
    return verdict_udf(guideline, question, response)


def with_verdicts(
    cases: DataFrame,
    judges: Sequence[Judge],
    market: DataFrame | None = None,
    model: JudgeModel | None = None,
    threads: int = 1,
) -> DataFrame:
    """Add ``verdicts``, an array with each judge's ``(judge, hard, passed, rationale, call_failed)``, in one pass.

    Explode it with ``inline_outer``. Plain ``inline`` adds a filter that would evaluate every judge twice.
    """
    if not judges or len({judge.name for judge in judges}) < len(judges):
        raise ValueError("Give at least one judge, and each under a name of its own.")
    if model is None and any(isinstance(judge, Guideline) for judge in judges):
        raise ValueError("Guidelines need a model to apply them.")

    def evaluate_judge(judge: Judge) -> Column:
        if isinstance(judge, Rule):
            return judge.measure()
        return model_verdict(
            lit(judge.text), col("inputs.query"), col("response"), model, threads
        )

    def build_verdict(judge: Judge, result: Column) -> Column:
        if isinstance(judge, Rule):
            fields = [*judge.decide(result), lit(False).alias("call_failed")]
        else:
            fields = [
                result[name].alias(name)
                for name in ("passed", "rationale", "call_failed")
            ]
        return struct(
            lit(judge.name).alias("judge"), lit(judge.hard).alias("hard"), *fields
        )

    judges_by_col = {f"_found_{i}": judge for i, judge in enumerate(judges)}
    evaluated_df = _prepare_cases(cases, judges, market).withColumns(
        {col_name: evaluate_judge(judge) for col_name, judge in judges_by_col.items()}
    )
    verdicts = array(
        *(
            build_verdict(judge, col(col_name))
            for col_name, judge in judges_by_col.items()
        )
    )
    return evaluated_df.select(*cases.columns, verdicts.alias("verdicts"))
