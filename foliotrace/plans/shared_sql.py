"""DuckDB SQL fragments shared by the reference queries that define expected results."""


def words(text_expr: str) -> str:
    """Build a SQL expression that tokenizes text into words, preserving case."""
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[\p{{L}}\p{{N}}]+')"


def lowercase_words(text_expr: str) -> str:
    """Build a SQL expression that tokenizes text into lowercase words."""
    return f"[lower(word) FOR word IN {words(text_expr)}]"


def json_string_at(payload: str, key: str) -> str:
    """Build a SQL expression that extracts ``key`` from a JSON object if its value is a string, otherwise null."""
    return (
        f"CASE WHEN json_type(try_cast({payload} AS JSON), '$.{key}') = 'VARCHAR' "
        f"THEN try_cast({payload} AS JSON) ->> '$.{key}' END"
    )


def distinct_tool_calls(tool_name: str, arg_name: str) -> str:
    """Build a subquery that selects a tool's distinct logged calls with the given argument."""
    return (
        f"(SELECT DISTINCT trace_id, span_id, {json_string_at('inputs', arg_name)} AS {arg_name} "
        f"FROM trace_spans WHERE span_name = '{tool_name}')"
    )


def run_param(key: str) -> str:
    """Build a SQL expression for the first value logged under ``key`` in a run's parameters."""
    return f"[param.value FOR param IN params IF param.key = '{key}'][1]"


SPANS = """(
    SELECT DISTINCT *, epoch_us(start_time) AS start_us,
           epoch_us(start_time) + 1000 * greatest(coalesce(duration_ms, 0), 0) AS end_us
    FROM trace_spans)"""

TOOL_SEQUENCE = "coalesce(string_agg(span_name, ' > ' ORDER BY start_time, span_id) FILTER (WHERE span_type = 'TOOL'), '')"

INDEXED_REPORTS = """(
    SELECT * FROM (SELECT DISTINCT * FROM earnings_reports WHERE doc_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY doc_id) = 1)"""

LATEST_FIRST = "ORDER BY created_at DESC, assessment_id DESC"

CURRENT_LABELS = f"""(
    SELECT a.*, list_position(s.choices, a.rating) AS choice_no
    FROM assessments a JOIN label_schemas s ON a.criterion = s.schema_name
    WHERE source_type = 'human' AND list_contains(s.choices, a.rating)
    QUALIFY row_number() OVER (PARTITION BY trace_id, criterion, source_id {LATEST_FIRST}) = 1)"""
