"""Human feedback on traces: expert labels validated against label schemas, and user thumbs-up/down votes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from foliotrace.functions.columns import (
    collect_in_order,
    entries,
    coalesce_array,
    coalesce_zero,
)
from foliotrace.functions.money import percent
from foliotrace.functions.payloads import extract_trace_question
from foliotrace.operators.skew import latest_per_key
from foliotrace.operators.verdicts import ASSESSMENT_ORDER

THUMBS = "thumbs"
LABEL_KEY = ("trace_id", "criterion", "reviewer")

# The six standard review questions and their choices, both in display order.
STANDARD_QUESTIONS = {
    "quality_rating": ("Excellent", "Good", "Fair", "Poor"),
    "accuracy_check": ("Accurate", "Partially Accurate", "Inaccurate", "Cannot Verify"),
    "completeness_check": (
        "Complete",
        "Mostly Complete",
        "Incomplete",
        "Missing Key Info",
    ),
    "tool_usage": ("Correct Tools", "Suboptimal Tools", "Wrong Tools", "Missing Tools"),
    "compliance_check": ("Compliant", "Non-Compliant", "Needs Disclaimer", "Unsure"),
    "tone_check": ("Highly Professional", "Professional", "Casual", "Inappropriate"),
}
# Maps each issue to the review question and the choices that indicate it.
ISSUES = {
    "hallucination": ("accuracy_check", ("Inaccurate", "Partially Accurate")),
    "missing_data": ("completeness_check", ("Incomplete", "Missing Key Info")),
    "non_compliance": ("compliance_check", ("Non-Compliant", "Needs Disclaimer")),
}


def _join_label_schemas(
    assessments: DataFrame, label_schemas: DataFrame, how: str
) -> DataFrame:
    """Join human assessments to their label schema. ``choice_no`` is positive if the rating is a valid choice."""
    human_assessments = assessments.filter(
        col("source_type") == "human"
    ).withColumnRenamed("source_id", "reviewer")
    questions = label_schemas.select(
        col("schema_name").alias("criterion"), "choices", "enable_comment"
    )
    joined_df = human_assessments.join(questions, "criterion", how)
    return joined_df.withColumn("choice_no", expr("array_position(choices, rating)"))


def validate_labels(assessments: DataFrame, label_schemas: DataFrame) -> DataFrame:
    """Return expert labels with ``problem`` (null if valid) and ``comment_text`` (if the schema enables comments)."""
    labels = _join_label_schemas(
        assessments.filter(col("criterion") != THUMBS), label_schemas, "left"
    )
    validation_error = when(col("choices").isNull(), "unknown_schema").when(
        coalesce_zero("choice_no") == 0, "bad_rating"
    )
    comment = when(col("enable_comment"), col("rationale"))
    return labels.select(
        *LABEL_KEY,
        *ASSESSMENT_ORDER,
        "run_id",
        "rating",
        comment.alias("comment_text"),
        validation_error.alias("problem"),
    )


def valid_labels(assessments: DataFrame, label_schemas: DataFrame) -> DataFrame:
    """Return all labels whose rating is a valid choice, including duplicates and revisions."""
    labels = _join_label_schemas(assessments, label_schemas, "inner").filter(
        col("choice_no") > 0
    )
    return labels.select(*LABEL_KEY, *ASSESSMENT_ORDER, "run_id", "rating", "choice_no")


def newest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label per trace, question and reviewer."""
    return latest_per_key(labels, LABEL_KEY, ASSESSMENT_ORDER)


def current_labels(assessments: DataFrame, label_schemas: DataFrame) -> DataFrame:
    """Return the latest valid label per trace, question and reviewer, ignoring any later invalid ones."""
    return newest_labels(valid_labels(assessments, label_schemas))


def distribution(labels: DataFrame, label_schemas: DataFrame) -> DataFrame:
    """Return the label count and percentage for each choice of each question, including unused choices."""
    label_counts = labels.groupBy(
        col("criterion").alias("schema_name"), col("rating").alias("choice")
    ).count()
    all_choices = label_schemas.select(
        "schema_name", "choices", explode(entries("choices")).alias("choice")
    )
    n_labels = coalesce_zero("count")
    return all_choices.join(label_counts, ["schema_name", "choice"], "left").select(
        "schema_name",
        "choice",
        expr("array_position(choices, choice)").cast("int").alias("choice_no"),
        n_labels.alias("n_labels"),
        percent(n_labels, F.sum("count").over(Window.partitionBy("schema_name"))).alias(
            "share_pct"
        ),
    )


def flag_issues(
    labels: DataFrame, issues: Mapping[str, tuple[str, Sequence[str]]] = ISSUES
) -> DataFrame:
    """Flag the issues reported by at least one reviewer for each labelled trace."""
    flags = (
        bool_or((col("criterion") == question) & col("rating").isin(*choices)).alias(
            issue
        )
        for issue, (question, choices) in issues.items()
    )
    return labels.groupBy("trace_id").agg(
        count_distinct("reviewer").cast("int").alias("reviewers"), *flags
    )


def labelled_cases(
    traces: DataFrame,
    labels: DataFrame,
    questions: Sequence[str] = tuple(STANDARD_QUESTIONS),
) -> DataFrame:
    """Return labelled traces with ``query_text``, ``response`` and the majority label for each review question.

    Ties resolve to the later choice, which is the more critical one. Traces without a plain-text
    query are excluded because they cannot be replayed.
    """
    grouped_votes = labels.filter(col("criterion").isin(*questions)).groupBy(
        "trace_id", "criterion", "rating", "choice_no"
    )
    sort_key = struct("count", "choice_no")
    majority_labels = (
        grouped_votes.count()
        .groupBy("trace_id")
        .agg(
            *(
                max_by("rating", when(col("criterion") == name, sort_key)).alias(name)
                for name in questions
            )
        )
    )
    # Explode instead of filtering to prevent pushdown below the join, so only labelled traces are parsed.
    text_question = explode(
        F.filter(
            array(extract_trace_question()), lambda question: question["is_string"]
        )
    )
    cases = traces.join(majority_labels, "trace_id").withColumn(
        "question", text_question
    )
    return cases.select(
        "trace_id", col("question.text").alias("query_text"), "response", *questions
    )


def is_vote() -> Column:
    """Return whether the assessment is a user's thumbs-up or thumbs-down vote."""
    return (
        (col("source_type") == "human")
        & (col("criterion") == THUMBS)
        & col("rating").isin("up", "down")
    )


def trace_feedback(traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return vote counts and comments for every trace, using only each user's latest vote."""
    votes = latest_per_key(
        assessments.filter(is_vote()), ["trace_id", "source_id"], ASSESSMENT_ORDER
    )
    feedback = votes.groupBy("trace_id").agg(
        count_if(col("rating") == "up").alias("up"),
        count_if(col("rating") == "down").alias("down"),
        collect_in_order(
            "rationale", ASSESSMENT_ORDER, where=col("rationale").rlike(r"\S")
        ).alias("comments"),
    )
    return traces.join(feedback, "trace_id", "left").select(
        "trace_id",
        coalesce_zero("up").cast("int").alias("thumbs_up"),
        coalesce_zero("down").cast("int").alias("thumbs_down"),
        coalesce_array("comments").alias("comments"),
    )
