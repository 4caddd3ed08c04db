"""Parsing helpers for logged JSON payloads, which may have any schema, be truncated or not be JSON at all."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from foliotrace.functions.columns import let, strings

# JSON values that do not count as a question.
EMPTY_VALUES = ("null", '""', "[]", "{}", "false", "0", "0.0", "-0.0")
SINGLE_STRING_FIELD_PATTERN = r'\A\{"\w++": ?"([^"\\\p{Cntrl}]++)"\}\z'
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
NO_QUESTION = "N/A"
LABEL_LENGTH = 80
SHORT_ID_LENGTH = 8


def _try_parse_json(text: Column) -> Column:
    """Parse the text as a variant; null unless it is exactly one JSON value. Duplicate keys keep the last value.

    Spark's parser ignores trailing content after the first value, so it would accept ``42 is the answer``.
    Wrapping the text in a two-element array forces the parser to consume all of it. Duplicate keys are
    valid JSON, but Spark only accepts them under a session config, which this function enables.
    """
    SparkSession.active().conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]"))).cast("array<variant>")
    return let(wrapped, lambda values: when(array_size(values) == 2, values[0]))


def _is_string(variant: Column) -> Column:
    return schema_of_variant(variant) == "STRING"


def _extract_single_string_field(payload: Column, key: Column | str) -> Column:
    """Extract the value from ``{"key":"text without escapes"}``. This fast path avoids parsing most payloads."""
    text = nullif(regexp_extract(payload, SINGLE_STRING_FIELD_PATTERN, 1), lit(""))
    return when(payload.startswith(concat(lit('{"'), lit(key), lit('"'))), text)


def get_json_string(payload: Column, key: Column | str) -> Column:
    """Return the string at ``key`` in a JSON object, or null for malformed JSON or a non-string value."""
    value = try_variant_get(
        _try_parse_json(payload), concat(lit("$['"), lit(key), lit("']")), "variant"
    )
    string_value = let(
        value, lambda found: when(_is_string(found), found.cast("string"))
    )
    return coalesce(_extract_single_string_field(payload, key), string_value)


def compact_json(payload: Column, path: Column | str) -> Column:
    """Serialize the non-string value at ``path`` as compact JSON, with key order kept and non-ASCII text unescaped.

    ``get_json_object`` preserves key order but writes emoji as escaped surrogate pairs. Escaping
    everything else again and decoding the result as a JSON string unescapes only those pairs.
    """
    serialized = call_function("get_json_object", payload, lit(path))
    backslashes_escaped = regexp_replace(serialized, r"(\\\\|\\(?!uD[89A-F]))", "$1$1")
    quotes_escaped = replace(backslashes_escaped, lit('"'), lit('\\"'))
    return try_parse_json(concat(lit('"'), quotes_escaped, lit('"'))).cast("string")


def _question(text: Column, is_string: Column, found_in: Column) -> Column:
    return struct(
        text.alias("text"), is_string.alias("is_string"), found_in.alias("found_in")
    )


def _candidate_paths_for_keys(*keys: str) -> Callable[[Column], Column]:
    paths = strings(f"$.{key}" for key in keys)
    return lambda document: when(_is_string(document), strings(["$"])).otherwise(paths)


def _first_entry_paths(document: Column) -> Column:
    has_query_key = try_variant_get(document, "$[0].query", "variant").isNotNull()
    return array(when(has_query_key, "$[0].query").otherwise("$[0].question"))


def _first_non_empty(column: str, get_paths: Callable[[Column], Column]) -> Column:
    """Return the first non-empty value at the candidate paths, with its location. Non-JSON text counts as a string."""
    payload = col(column)

    def find_first_match(document: Column) -> Column:
        def build_candidate(path: Column) -> Column:
            value = try_variant_get(document, path, "variant").alias("value")
            return struct(
                value,
                path.alias("path"),
                payload.alias("payload"),
                lit(column).alias("found_in"),
            )

        candidates = transform(get_paths(document), build_candidate)
        return get(
            F.filter(
                candidates, lambda found: ~to_json(found["value"]).isin(*EMPTY_VALUES)
            ),
            0,
        )

    return let(
        coalesce(_try_parse_json(payload), payload.cast("variant")), find_first_match
    )


def _format_question(found: Column) -> Column:
    is_string = _is_string(found["value"])
    text = when(is_string, found["value"].cast("string")).otherwise(
        compact_json(found["payload"], found["path"])
    )
    return _question(text, is_string, found["found_in"])


def extract_trace_question() -> Column:
    """Extract the user's question from a trace row as ``struct<text, is_string, found_in>``, or null if absent.

    Clients log the question in different fields, so the first non-empty value is used, in this order:

    1. ``inputs``: an object's ``query``, ``question`` or ``messages``, or the text itself;
    2. ``request``: an object's ``query`` or ``question``, or the text itself;
    3. ``request_metadata``: the first array element's ``query`` or, if that key is missing, its ``question``.

    ``N/A`` stops the search and yields null. A payload is parsed only if the earlier ones had no match.
    """
    simple_query = _extract_single_string_field(col("inputs"), "query")
    parsed_match = coalesce(
        _first_non_empty(
            "inputs", _candidate_paths_for_keys("query", "question", "messages")
        ),
        _first_non_empty("request", _candidate_paths_for_keys("query", "question")),
        _first_non_empty("request_metadata", _first_entry_paths),
    )
    fast_path_match = when(
        simple_query.isNotNull(), _question(simple_query, lit(True), lit("inputs"))
    )
    first_match = coalesce(fast_path_match, let(parsed_match, _format_question))
    return let(
        first_match, lambda question: when(question["text"] != NO_QUESTION, question)
    )


def question_label(question: Column, trace_id: Column) -> Column:
    """Build a display label from the truncated question, falling back to the trace id prefix."""
    return coalesce(
        substring(question["text"], 1, LABEL_LENGTH),
        concat(lit("Trace "), substring(trace_id, 1, SHORT_ID_LENGTH)),
    )
