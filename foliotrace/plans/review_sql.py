"""DuckDB reference SQL for the review and feedback queries. Generated session IDs are excluded."""

from foliotrace.plans.shared_sql import CURRENT_LABELS, LATEST_FIRST
from foliotrace.plans.tracing_sql import (
    RECENT_TRACES,
    TOOL_SEQUENCES,
    TRACE_QUERY_LABEL,
    TRACE_QUESTIONS,
)

_QUESTIONS = [
    "quality_rating",
    "accuracy_check",
    "completeness_check",
    "tool_usage",
    "compliance_check",
    "tone_check",
]


def _distinct_list_entries(field: str, name: str) -> str:
    """Build a subquery that unnests the distinct values of a session's list field into column ``name``."""
    return f"(SELECT run_id, unnest(list_distinct(review.{field})) AS {name} FROM agent_runs)"


_ITEMS = _distinct_list_entries("trace_ids", "trace_id")

OPENED_SESSIONS = f"""
SELECT experiment, trace_id, trace_rank AS queue_no, list_position({_QUESTIONS}, schema_name) AS question_no,
       schema_name, choices
FROM (SELECT *, unnest({_QUESTIONS}) AS schema_name FROM ({RECENT_TRACES}) WHERE trace_rank <= 5)
LEFT JOIN label_schemas USING (schema_name)"""

REVIEW_QUEUE = """
SELECT s.run_id,
       CAST(row_number() OVER (PARTITION BY s.run_id ORDER BY timestamp_ms DESC, trace_id) AS INT) AS queue_no,
       trace_id, NOT coalesce(list_contains(review.trace_ids, trace_id), false) AS added
FROM agent_runs s JOIN agent_traces t ON t.experiment = s.experiment AND timestamp_ms * 1000 <= epoch_us(start_time)
WHERE review IS NOT NULL QUALIFY queue_no <= 5"""

REVIEW_TASKS = f"""
SELECT run_id, trace_id, schema_name, reviewer, choices IS NOT NULL AS known_schema, title
FROM {_ITEMS} JOIN {_distinct_list_entries("label_schemas", "schema_name")} USING (run_id)
LEFT JOIN {_distinct_list_entries("assigned_users", "reviewer")} USING (run_id) LEFT JOIN label_schemas USING (schema_name)"""

REVIEW_PROGRESS = """
WITH sessions AS (
    SELECT run_id, review, CAST(coalesce(list_unique(review.trace_ids), 0) AS BIGINT) AS traces,
           CAST(coalesce(list_unique(review.label_schemas), 0) AS BIGINT) AS asked
    FROM agent_runs WHERE review IS NOT NULL),
answers AS (
    SELECT a.*, count(DISTINCT criterion) OVER (PARTITION BY run_id, trace_id) = asked AS finishes
    FROM assessments a JOIN sessions USING (run_id) JOIN label_schemas ON schema_name = criterion
    WHERE source_type = 'human' AND list_contains(choices, rating) AND list_contains(review.trace_ids, trace_id)
          AND list_contains(review.label_schemas, criterion))
SELECT run_id, traces, traces * asked AS questions,
       count(DISTINCT (trace_id, criterion)) FILTER (WHERE trace_id IS NOT NULL) AS answered,
       count(DISTINCT trace_id) FILTER (WHERE finishes) AS finished_traces, count(DISTINCT source_id) AS reviewers,
       max(created_at) AS last_answer_at
FROM sessions LEFT JOIN answers USING (run_id) GROUP BY run_id, traces, asked"""

REVIEW_SHEET = f"""
SELECT run_id, trace_id, run_name AS session_name, label, response, coalesce(tool_sequence, '') AS tools_used
FROM {_ITEMS} JOIN agent_runs USING (run_id) JOIN (SELECT trace_id, response FROM agent_traces) USING (trace_id)
JOIN ({TRACE_QUERY_LABEL}) USING (trace_id) LEFT JOIN ({TOOL_SEQUENCES}) USING (trace_id)"""

SESSION_TRACES = f"""
SELECT i.run_id, trace_id, timestamp_ms, CAST(count(*) FILTER (WHERE source_type = 'human') AS INT) AS n_human,
       CAST(count(*) FILTER (WHERE source_type = 'model') AS INT) AS n_model,
       coalesce(list(struct_pack(assessment_id, source_type, source_id, criterion, rating, rationale)
                     ORDER BY created_at, assessment_id) FILTER (WHERE assessment_id IS NOT NULL),
                     []) AS assessment_list
FROM {_ITEMS} i JOIN agent_traces USING (trace_id) LEFT JOIN (SELECT DISTINCT * FROM assessments) USING (trace_id)
GROUP BY i.run_id, trace_id, timestamp_ms"""

RECORD_LABELS = f"""
SELECT DISTINCT assessment_id, trace_id, criterion, source_id AS reviewer, rating,
       CASE WHEN schema_name IS NULL THEN 'unknown_schema'
            WHEN NOT coalesce(list_contains(choices, rating), false) THEN 'bad_rating'
            WHEN assessment_id IN (SELECT assessment_id FROM {CURRENT_LABELS}) THEN 'current'
            ELSE 'superseded' END AS status,
       if(enable_comment, rationale, NULL) AS comment_text
FROM assessments LEFT JOIN label_schemas ON schema_name = criterion
WHERE source_type = 'human' AND criterion <> 'thumbs'"""

TRACE_FEEDBACK = rf"""
WITH votes AS (
    SELECT * FROM assessments WHERE source_type = 'human' AND criterion = 'thumbs' AND rating IN ('up', 'down')
    QUALIFY row_number() OVER (PARTITION BY trace_id, source_id {LATEST_FIRST}) = 1)
SELECT trace_id, CAST(count(*) FILTER (WHERE rating = 'up') AS INT) AS thumbs_up,
       CAST(count(*) FILTER (WHERE rating = 'down') AS INT) AS thumbs_down,
       coalesce(list(rationale ORDER BY created_at, assessment_id) FILTER (WHERE regexp_matches(rationale, '[^\s\v]')),
                []) AS comments
FROM agent_traces LEFT JOIN votes USING (trace_id) GROUP BY trace_id"""

LABEL_DISTRIBUTION = f"""
SELECT *, 100 * n_labels / nullif(sum(n_labels) OVER (PARTITION BY schema_name), 0) AS share_pct
FROM (SELECT schema_name, choice, list_position(choices, choice) AS choice_no,
             (SELECT count(*) FROM {CURRENT_LABELS} l
              WHERE l.criterion = o.schema_name AND l.rating = choice) AS n_labels
      FROM (SELECT *, unnest(list_distinct(choices)) AS choice FROM label_schemas) o)"""

FLAG_ISSUES = f"""
SELECT trace_id, CAST(count(DISTINCT source_id) AS INT) AS reviewers,
       bool_or(criterion = 'accuracy_check' AND rating IN ('Inaccurate', 'Partially Accurate')) AS hallucination,
       bool_or(criterion = 'completeness_check' AND rating IN ('Incomplete', 'Missing Key Info')) AS missing_data,
       bool_or(criterion = 'compliance_check' AND rating IN ('Non-Compliant', 'Needs Disclaimer')) AS non_compliance
FROM {CURRENT_LABELS} GROUP BY trace_id"""

_MAJORITIES = ", ".join(
    f"last(rating ORDER BY votes, choice_no) FILTER (WHERE criterion = '{name}') AS {name}"
    for name in _QUESTIONS
)

CASES_FROM_LABELS = f"""
SELECT trace_id, question AS query_text, response, {_MAJORITIES}
FROM (SELECT trace_id, criterion, rating, choice_no, count(*) AS votes FROM {CURRENT_LABELS} GROUP BY ALL)
JOIN agent_traces USING (trace_id) JOIN ({TRACE_QUESTIONS}) USING (trace_id)
WHERE is_string AND list_contains({_QUESTIONS}, criterion) GROUP BY trace_id, question, response"""

JUDGE_AGREEMENT = f"""
WITH pairing(judge, criterion, passing) AS (VALUES
    ('accuracy', 'accuracy_check', ['Accurate']),
    ('completeness', 'completeness_check', ['Complete', 'Mostly Complete']),
    ('tool_usage', 'tool_usage', ['Correct Tools']),
    ('regulatory_compliance', 'compliance_check', ['Compliant']),
    ('professional_tone', 'tone_check', ['Highly Professional', 'Professional'])),
verdicts AS (
    SELECT trace_id, criterion AS judge, rating AS verdict FROM assessments WHERE source_type = 'model'
    QUALIFY row_number() OVER (PARTITION BY trace_id, criterion {LATEST_FIRST}) = 1),
pairs AS (
    SELECT judge, CAST(verdict = 'pass' AS INT) AS j, CAST(list_contains(passing, rating) AS INT) AS h
    FROM {CURRENT_LABELS} JOIN pairing USING (criterion) JOIN verdicts USING (trace_id, judge)
    WHERE verdict IN ('pass', 'fail') AND rating NOT IN ('Cannot Verify', 'Unsure'))
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM (SELECT judge, count(*) FILTER (WHERE j + h = 2) AS both_pass, count(*) FILTER (WHERE j > h) AS judge_only,
             count(*) FILTER (WHERE j < h) AS human_only, count(*) FILTER (WHERE j + h = 0) AS both_fail,
             avg(CAST(j = h AS INT)) AS agreement, avg(j) * avg(h) + avg(1 - j) * avg(1 - h) AS chance
      FROM pairs GROUP BY judge)"""

REVIEWER_AGREEMENT = f"""
WITH labels AS {CURRENT_LABELS}
SELECT a.source_id AS reviewer, a.criterion AS schema_name, count(DISTINCT a.trace_id) AS n_labels,
       count(b.rating) AS comparisons, count(*) FILTER (WHERE a.rating = b.rating) AS agreements,
       agreements / nullif(comparisons, 0) AS agreement_rate
FROM labels a LEFT JOIN labels b ON a.trace_id = b.trace_id AND a.criterion = b.criterion AND a.source_id <> b.source_id
GROUP BY a.source_id, a.criterion"""

_REWEIGHTINGS = "".join(f""",
shares{i} AS MATERIALIZED (
    SELECT l.*, count(*) OVER item AS n,
           sum(weight) OVER (PARTITION BY trace_id, criterion, rating) / sum(weight) OVER item AS part
    FROM standing l JOIN weights{i} USING (source_id) WINDOW item AS (PARTITION BY trace_id, criterion)),
weights{i + 1} AS (
    SELECT source_id, (1 + sum(if(n > 1, part, 0))) / (2 + count(*) FILTER (WHERE n > 1)) AS weight
    FROM shares{i} GROUP BY source_id)""" for i in range(11))

LABEL_CONSENSUS = f"""
WITH standing AS MATERIALIZED {CURRENT_LABELS},
weights0 AS (SELECT DISTINCT source_id, 1e0 AS weight FROM standing){_REWEIGHTINGS}
SELECT trace_id, criterion, rating AS consensus, part AS support, CAST(n AS INT) AS reviewers FROM shares10
QUALIFY row_number() OVER (PARTITION BY trace_id, criterion ORDER BY round(part, 9) DESC, choice_no DESC) = 1"""

TUNE_LENGTH_THRESHOLD = f"""
WITH trials AS (
    SELECT unnest(range(501)) AS threshold, coalesce(length(response), 0) AS chars,
           rating IN ('Complete', 'Mostly Complete') AS complete
    FROM {CURRENT_LABELS} JOIN agent_traces USING (trace_id) WHERE criterion = 'completeness_check')
SELECT *, row_number() OVER (ORDER BY both_pass + both_fail DESC, threshold) = 1 AS best
FROM (SELECT CAST(threshold AS INT) AS threshold,
             count(*) FILTER (WHERE chars >= threshold AND complete) AS both_pass,
             count(*) FILTER (WHERE chars >= threshold AND NOT complete) AS judge_only,
             count(*) FILTER (WHERE chars < threshold AND complete) AS human_only,
             count(*) FILTER (WHERE chars < threshold AND NOT complete) AS both_fail
      FROM range(501) AS candidates(threshold) LEFT JOIN trials USING (threshold) GROUP BY threshold)"""
