"""Persist review sessions, their questions and trace queues, and the labels that reviewers submit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    md5,
    posexplode,
    to_json,
)

from foliotrace.functions.columns import collect_in_order, coalesce_array, strings
from foliotrace.jobs.concurrency import run_concurrently
from foliotrace.operators import review
from foliotrace.operators.labels import (
    STANDARD_QUESTIONS,
    validate_labels,
    newest_labels,
)
from foliotrace.operators.runs import recent_traces
from foliotrace.operators.skew import latest_per_key
from foliotrace.sources import schemas
from foliotrace.sources.commits import KeyedLog, UpsertTable, replace_table

SESSION_SCHEMA = (
    "run_id STRING, experiment STRING, run_name STRING, start_time TIMESTAMP, assigned_users ARRAY<STRING>, "
    "label_schemas ARRAY<STRING>"
)
ITEM_SCHEMA = "run_id STRING, trace_id STRING, queue_no INT"
LABEL_SCHEMA = (
    "trace_id STRING, criterion STRING, reviewer STRING, assessment_id BIGINT, run_id STRING, rating STRING, "
    "created_at TIMESTAMP, comment_text STRING"
)
MAX_LISTED_CANDIDATES = 10
INSTRUCTIONS = {
    "quality_rating": "All things considered, would you send this answer to a client as it stands?",
    "accuracy_check": "Hold each figure and name against the tool output. If that is not shown, say you cannot verify.",
    "completeness_check": "List what the question asks for, and see whether any of it is left unanswered.",
    "tool_usage": "Look at the calls that were made. Would you have looked up the same things, and no more?",
    "compliance_check": "Object to any promised return, and to advice to trade that comes without a disclaimer.",
    "tone_check": "Read the answer as a client would. Hype, slang and rudeness count against it.",
}


def get_standard_questions(spark: SparkSession) -> DataFrame:
    """Return the six standard questions as label schemas, for teams that have not defined their own."""
    rows = [
        (
            name,
            "feedback",
            name.replace("_", " ").capitalize(),
            list(choices),
            INSTRUCTIONS[name],
            True,
        )
        for name, choices in STANDARD_QUESTIONS.items()
    ]
    return spark.createDataFrame(rows, schemas.LABEL_SCHEMAS)


class ReviewStore:
    """Storage for review questions, sessions and queued traces."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.sessions = KeyedLog(spark, f"{path}/sessions", SESSION_SCHEMA, ["run_id"])
        self.items = KeyedLog(
            spark, f"{path}/items", ITEM_SCHEMA, ["run_id", "trace_id"]
        )
        self._questions = UpsertTable(
            spark,
            f"{path}/questions",
            f"{schemas.LABEL_SCHEMAS}, revision INT",
            lambda df: latest_per_key(df, ["schema_name"], ["revision"]),
        )

    def define_questions(self, label_schemas: DataFrame) -> None:
        """Upsert the label schemas by ``schema_name``."""
        self._questions.upsert(
            label_schemas.withColumn(
                "revision", lit(len(self._questions.commits()) + 1)
            )
        )

    def questions(self) -> DataFrame:
        """Return the current label schemas."""
        return self._questions.read().drop("revision")

    def sessions_with_queues(self) -> DataFrame:
        """Return the stored sessions with their ``trace_ids``, in the schema that the review operators expect."""
        queues = (
            self.items.read()
            .groupBy("run_id")
            .agg(collect_in_order("trace_id", ["queue_no"]).alias("trace_ids"))
        )
        return (
            self.sessions.read()
            .join(queues, "run_id", "left")
            .withColumn("trace_ids", coalesce_array("trace_ids"))
        )


def open_sessions(
    traces: DataFrame,
    label_schemas: DataFrame,
    store_dir: str,
    name: str = "Expert review",
    questions: Sequence[str] = tuple(STANDARD_QUESTIONS),
    assigned_users: Sequence[str] = (),
    queue_length: int = review.QUEUE_LENGTH,
) -> DataFrame:
    """Create a session called ``name`` for each experiment with traces, and queue its most recent traces.

    Returns one row per stored session, trace and question. Candidate traces are written to
    ``<store_dir>/candidates``. Session ids are derived from the experiment and name, and each queue is populated
    only once, so a rerun neither duplicates nor modifies an existing session.
    """
    spark = traces.sparkSession
    store = ReviewStore(spark, store_dir)
    candidates = replace_table(
        recent_traces(traces, max(MAX_LISTED_CANDIDATES, queue_length)),
        f"{store_dir}/candidates",
    )
    queued = candidates.filter(col("trace_rank") <= queue_length).select(
        md5(to_json(array("experiment", lit(name)))).alias("run_id"),
        "experiment",
        "trace_id",
        col("trace_rank").alias("queue_no"),
    )
    session_cols = {
        "run_name": lit(name),
        "start_time": current_timestamp(),
        "assigned_users": strings(assigned_users),
        "label_schemas": strings(questions),
    }
    run_concurrently(
        spark,
        lambda: store.define_questions(
            label_schemas.filter(col("schema_name").isin(*questions))
        ),
        lambda: store.items.append(
            queued.join(store.items.read(), "run_id", "left_anti")
        ),
        lambda: store.sessions.append(
            store.sessions.unseen(
                queued.filter("queue_no = 1").withColumns(session_cols)
            )
        ),
    )

    session_items = (
        store.sessions.read()
        .filter(col("run_name") == name)
        .join(store.items.read(), "run_id")
    )
    item_questions = session_items.select(
        "*", posexplode("label_schemas").alias("position", "schema_name")
    )
    return item_questions.join(store.questions(), "schema_name", "left").selectExpr(
        "experiment",
        "run_id AS session_run_id",
        "trace_id",
        "queue_no",
        "position + 1 AS question_no",
        "schema_name",
        "choices",
    )


def fill_queues(
    sessions: DataFrame, traces: DataFrame, store_dir: str, k: int = review.QUEUE_LENGTH
) -> DataFrame:
    """Append the ``k`` latest traces from before each session's start to its queue, skipping duplicates."""
    selected = replace_table(
        review.latest_traces_at_session_start(sessions, traces, k),
        f"{store_dir}/picked",
    )
    existing_items = sessions.select(
        "run_id", posexplode("trace_ids").alias("position", "trace_id")
    )
    existing_items = existing_items.selectExpr(
        "run_id", "trace_id", "position + 1 AS queue_no"
    )
    new_items = selected.filter("added").join(
        sessions.selectExpr("run_id", "size(trace_ids) AS ahead"), "run_id"
    )
    new_items = new_items.selectExpr(
        "run_id", "trace_id", "ahead + queue_no AS queue_no"
    )
    items = ReviewStore(sessions.sparkSession, store_dir).items
    items.append(items.unseen(existing_items.unionByName(new_items)))
    return selected


class LabelStore:
    """Storage for each reviewer's latest valid label per trace and question, and rejects with their ``problem``."""

    def __init__(self, spark: SparkSession, path: str):
        self.current = UpsertTable(
            spark, f"{path}/current", LABEL_SCHEMA, newest_labels
        )
        self.rejected = KeyedLog(
            spark,
            f"{path}/rejected",
            f"{LABEL_SCHEMA}, problem STRING",
            ["assessment_id"],
        )

    def save(self, validated: DataFrame, token: str | None = None) -> None:
        """Save a batch from ``validate_labels``. Batches may arrive out of order or more than once."""
        is_valid = col("problem").isNull()
        run_concurrently(
            validated.sparkSession,
            lambda: self.current.upsert(validated.filter(is_valid), token),
            lambda: self.rejected.append_new(validated.filter(~is_valid), token),
        )


def record_labels(
    assessments: DataFrame, label_schemas: DataFrame, store_dir: str
) -> DataFrame:
    """Save the expert labels and return each with a status: ``current``, ``superseded`` or its validation error."""
    store = LabelStore(assessments.sparkSession, store_dir)
    validated = validate_labels(assessments, label_schemas)
    store.save(validated)
    current_labels = store.current.read().select(
        "assessment_id", lit("current").alias("standing")
    )
    labels = (
        validated.drop("run_id", "created_at")
        .distinct()
        .join(current_labels, "assessment_id", "left")
    )
    status = coalesce("problem", "standing", lit("superseded")).alias("status")
    return labels.select(
        "assessment_id",
        "trace_id",
        "criterion",
        "reviewer",
        "rating",
        status,
        "comment_text",
    )
