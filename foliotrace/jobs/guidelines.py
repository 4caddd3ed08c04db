"""Revise judge guidelines using traces where experts disagreed with the judge.

The job finds phrases correlated with overruled verdicts, adds them to the judge's guideline, and then
rescores newer, held-out traces to measure whether the revision improves agreement with the experts.
The same judge model applies both versions, so any difference is due to the guideline text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_union,
    arrow_udf,
    bit_xor,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from foliotrace.functions.columns import (
    collect_in_order,
    let,
    coalesce_array,
    coalesce_zero,
)
from foliotrace.functions.payloads import extract_trace_question
from foliotrace.functions.text import lower_words
from foliotrace.models.calls import ChatModel, JudgeModel, map_with_error_capture
from foliotrace.models.offline import ALLOWED_PHRASES_PREFIX, QUOTED_PATTERN
from foliotrace.operators.agreement import labels_to_verdicts
from foliotrace.operators.judging import MODEL_CALLS_PER_TASK, model_verdict
from foliotrace.operators.labels import current_labels
from foliotrace.operators.learning import HOLDOUT_DAYS, MILLIS_PER_DAY
from foliotrace.operators.skew import lookup_join, num_partitions_for_calls, top_k
from foliotrace.sources.commits import replace_table
from foliotrace.sources.workspace import materialize

WORDS_PER_PHRASE = 3
# Thousands of phrases are tested, so require a likelihood ratio of about 1,000 to limit false positives.
MIN_LOG_LIKELIHOOD_RATIO = 7.0
REWRITE_INSTRUCTION = (
    "Rewrite the user's judging guideline as one short paragraph. Generalise from the quoted wordings "
    "rather than listing them. Reply with the guideline only."
)


def _extract_phrases(text_col: str) -> Column:
    """Extract distinct word n-grams, excluding those with digits because numbers and ids do not generalise."""

    def build_ngrams(words: Column) -> Column:
        windows = transform(
            words, lambda _word, i: F.slice(words, i + 1, WORDS_PER_PHRASE)
        )
        ngrams = F.filter(windows, lambda window: size(window) == WORDS_PER_PHRASE)
        return transform(ngrams, lambda ngram: array_join(ngram, " "))

    return array_distinct(
        F.filter(
            let(lower_words(text_col), build_ngrams),
            lambda phrase: ~phrase.rlike("[0-9]"),
        )
    )


def get_reviewed_examples(
    traces: DataFrame, assessments: DataFrame, label_schemas: DataFrame
) -> DataFrame:
    """Return the experts' majority vote (ties fail), question and response for each reviewed trace and judge."""
    human_verdicts = labels_to_verdicts(current_labels(assessments, label_schemas))
    majority_votes = human_verdicts.groupBy("trace_id", "judge").agg(
        (count_if("human_passed") * 2 > F.count("*")).alias("human_passed")
    )
    question = extract_trace_question()["text"].alias("question")
    return majority_votes.join(traces, "trace_id").select(
        *majority_votes.columns, "timestamp_ms", question, "response"
    )


def find_discriminative_phrases(examples: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` phrases on which each judge is too lenient (``fail_on``) and too strict (``pass_on``).

    A phrase qualifies if experts overruled that verdict at least twice as often as they upheld it, and the
    judge's baseline error rate is unlikely to explain that. Phrases that occur in exactly the same traces usually
    come from one sentence, so they are deduplicated, preferring a phrase that the ``guideline`` quotes.
    """
    is_overruled = col("judge_passed") != col("human_passed")
    group_keys = ["judge", "judge_passed"]
    base_rates = examples.groupBy("judge").agg(
        ((count_if(is_overruled) + 1) / (F.count("*") + 2)).alias("usual")
    )
    quoted_phrases = regexp_extract_all(lower("guideline"), lit(QUOTED_PATTERN), 1)
    matched_phrases = coalesce_array(
        F.filter(quoted_phrases, lambda phrase: lower("response").contains(phrase))
    )
    counts = (
        examples.withColumn("said", matched_phrases)
        .withColumn(
            "phrase", explode(array_union("said", _extract_phrases("response")))
        )
        .groupBy(
            *group_keys, "phrase", array_contains("said", col("phrase")).alias("quoted")
        )
        .agg(
            count_if(is_overruled).alias("overruled"),
            count_if(~is_overruled).alias("upheld"),
            bit_xor(xxhash64("trace_id")).alias("traces"),
        )
        .filter("overruled >= 2 * upheld")
        .groupBy(*group_keys, "traces", "overruled", "upheld")
        .agg(min_by("phrase", struct(~col("quoted"), "phrase")).alias("phrase"))
    )

    def llr_term(count: Column, expected_rate: Column) -> Column:
        return coalesce_zero(
            count * log(count / (col("overruled") + col("upheld")) / expected_rate)
        )

    log_likelihood_ratio = llr_term(col("overruled"), col("usual")) + llr_term(
        col("upheld"), 1 - col("usual")
    )
    scored_phrases = lookup_join(counts, base_rates, ["judge"]).withColumn(
        "evidence", log_likelihood_ratio
    )
    significant_phrases = scored_phrases.filter(
        col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
    )
    top_phrases = top_k(
        significant_phrases, group_keys, [desc("evidence"), "phrase"], k, "place"
    )
    return top_phrases.groupBy("judge").agg(
        collect_in_order("phrase", ["place"], where=col("judge_passed")).alias(
            "fail_on"
        ),
        collect_in_order("phrase", ["place"], where=~col("judge_passed")).alias(
            "pass_on"
        ),
    )


def _amend_guideline() -> Column:
    def build_clause(prefix: str, column: str) -> Column:
        return when(
            size(column) > 0,
            concat(lit(f'{prefix} "'), array_join(column, '" or "'), lit('".')),
        )

    fail_clause = build_clause("Fail a response that says", "fail_on")
    pass_clause = build_clause(ALLOWED_PHRASES_PREFIX, "pass_on")
    return concat_ws(" ", "guideline", fail_clause, pass_clause)


def _rewrite_guideline(text: Column, writer: ChatModel) -> Column:
    """Rewrite the text with ``writer``, falling back to the original if the call fails or returns nothing."""

    def call_model(draft: str) -> str | None:
        prompt = [
            {"role": "system", "content": REWRITE_INSTRUCTION},
            {"role": "user", "content": draft},
        ]
        return writer(prompt, [])["content"]

    def rewrite_batch(batch: pa.Array) -> pa.Array:
        drafts = batch.to_pylist()
        outcomes = map_with_error_capture(call_model, drafts)
        return pa.array(
            [outcome.result or draft for outcome, draft in zip(outcomes, drafts)],
            pa.string(),
        )

    return arrow_udf(rewrite_batch, "string").asNondeterministic()(text)


def _score_examples(
    examples: DataFrame, guideline_col: str, judge_model: JudgeModel, output_col: str
) -> DataFrame:
    """Judge each example against ``guideline_col`` and add the verdict as ``output_col`` (null if the call failed)."""
    num_partitions = num_partitions_for_calls(
        examples, examples.count(), MODEL_CALLS_PER_TASK
    )
    verdict = model_verdict(
        col(guideline_col), col("question"), col("response"), judge_model
    )
    scored = examples.repartition(num_partitions).withColumn(output_col, verdict)
    return scored.withColumn(
        output_col, when(~col(output_col)["call_failed"], col(output_col)["passed"])
    )


def revise_guidelines(
    examples: DataFrame,
    guidelines: DataFrame,
    judge_model: JudgeModel,
    store_dir: str,
    writer: ChatModel | None = None,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Store revised guidelines and return expert agreement before and after for each judge that has examples.

    ``guidelines`` has ``judge`` and ``guideline`` columns. ``writer`` rewrites the amended text as prose; without it
    the phrases are appended verbatim. An example whose judge model call fails with either version is counted in
    ``failed_calls`` and excluded from both agreement rates.
    """
    examples = materialize(examples, "examples")
    age_ms = examples.agg(F.max("timestamp_ms")).scalar() - col("timestamp_ms")
    examples = examples.withColumn(
        "held_out", age_ms < holdout_days * MILLIS_PER_DAY
    ).join(guidelines, "judge")
    examples = materialize(
        _score_examples(examples, "guideline", judge_model, "judge_passed"), "scored"
    )

    phrases = find_discriminative_phrases(
        examples.filter("NOT held_out AND judge_passed IS NOT NULL")
    )
    revised = guidelines.join(phrases, "judge", "left")
    revised = revised.withColumns(
        {name: coalesce_array(name) for name in ("fail_on", "pass_on")}
    )
    new_text = (
        _rewrite_guideline(_amend_guideline(), writer) if writer else _amend_guideline()
    )
    revised = replace_table(
        revised.withColumn("revised_guideline", new_text), f"{store_dir}/guidelines"
    )

    held_out = examples.filter("held_out").join(
        revised.select("judge", "revised_guideline"), "judge"
    )
    rescored = _score_examples(
        held_out, "revised_guideline", judge_model, "revised_passed"
    )
    rescored = rescored.select(
        "trace_id", "judge", "human_passed", "judge_passed", "revised_passed"
    )
    both_scored_filter = (
        "FILTER (WHERE judge_passed IS NOT NULL AND revised_passed IS NOT NULL)"
    )
    agreement = (
        replace_table(rescored, f"{store_dir}/verdicts")
        .groupBy("judge")
        .agg(
            expr(
                f"avg(CAST(judge_passed = human_passed AS INT)) {both_scored_filter} AS agreement_before"
            ),
            expr(
                f"avg(CAST(revised_passed = human_passed AS INT)) {both_scored_filter} AS agreement_after"
            ),
            expr("count_if(revised_passed IS NULL) AS failed_after"),
        )
    )
    example_counts = examples.groupBy("judge").agg(
        expr("count_if(NOT held_out) AS train_examples"),
        expr(
            "count_if(NOT held_out AND judge_passed != human_passed) AS disagreements"
        ),
        expr("count_if(held_out) AS test_examples"),
        expr("count_if(judge_passed IS NULL) AS failed_before"),
    )
    report = revised.join(example_counts, "judge").join(agreement, "judge", "left")
    return report.selectExpr(
        "* EXCEPT (fail_on, pass_on, failed_before, failed_after)",
        "failed_before + coalesce(failed_after, 0) AS failed_calls",
        "(agreement_after > agreement_before) IS TRUE AS improved",
    )
