"""Detect credentials in text: a broad regex extracts candidates, and a random forest filters out false positives.

The forest is trained with Spark ML on labelled findings, then flattened into a constant array that a column
expression traverses. A scan is therefore a projection of built-in functions, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foliotrace.functions.columns import let, strings
from foliotrace.llm.documents import row_key, with_doc_id
from foliotrace.operators.skew import repartition_across_cores
from foliotrace.sources.workspace import materialize

# Context keywords that indicate a credential, a harmless checksum or identifier, and an example value.
CREDENTIAL_WORDS = (
    "key|token|secret|password|passwd|pwd|passphrase|credential|auth|bearer"
)
CHECKSUM_WORDS = (
    "sha|md5|hash|digest|checksum|commit|revision|etag|uuid|id|base64|public"
)
EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder|mock"
# Prefixes of common credential formats.
ISSUER_PREFIXES = (
    "AKIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-|-----BEGIN"
)
# Path patterns for example files and for live configuration files.
EXAMPLE_PATHS = r"test|example|sample|fixture|docs?/|readme|\.md$|\.lock$"
CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.properties$|\.pem$"
)
# Common words in source code and placeholders. Random keys rarely contain them.
DICTIONARY = (
    "access account address admin api app application array auth buffer build cache change class client code column "
    "config content context count data database default demo document download dummy element enter env environ error "
    "event example false field file form format function get handler header here home image index input insert item "
    "key label length library list load local manager message method model module name none null number object "
    "option output package page password path placeholder private process project property public query read "
    "redacted release replace report request required response result sample secret server service session set "
    "settings source static string system table test text token true type undefined update user value variable "
    "version view window write your"
).split()

MASK = "[SECRET]"
CONTEXT_CHARACTERS = 40
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_ASSIGNMENT = r"""[=:][ \t]{0,2}["']?"""
_KEY_FRAME = "-----{} [A-Z ]{{0,20}}PRIVATE KEY-----"
_PRIVATE_KEY = (
    _KEY_FRAME.format("BEGIN")
    + "(?:[^-]++|-(?!----)){1,50}+"
    + _KEY_FRAME.format("END")
)
_ASSIGNED_VALUE = (
    rf"""(?<={_ASSIGNMENT})(?<=(?i:{CREDENTIAL_WORDS})\w{{0,12}}["']?[ \t]{{0,2}}{_ASSIGNMENT})"""
    r"""(?!(?i:bearer) )[^\s"'`,;&]{6,}+"""
)
_URL_PASSWORD = r"(?<=:)(?<=://[\w.-]{1,30}:)[^\s/@]{4,200}+(?=@)"
_LONG_TOKEN = (
    rf"(?={_KEY_CHARACTER}{{16}})(?={ISSUER_PREFIXES}|[A-Za-z+/_-]*+[0-9]){_KEY_CHARACTER}++"
    r"(?:\.[\w-]{10,}+){0,2}(?:={1,2}+(?!\w))?"
)
CANDIDATE_PATTERN = f"(?<!{_KEY_CHARACTER})(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
# A much cheaper pattern that matches every text containing a candidate.
PREFILTER_PATTERN = f"[0-9=:]|{ISSUER_PREFIXES}"


class Split(NamedTuple):
    """A decision node that branches to ``low`` if the feature is at most the threshold, and to ``high`` otherwise."""

    feature: int
    threshold: float
    low: int
    high: int


class Forest(NamedTuple):
    """A flattened random forest and the dictionary used to compute its features.

    Nodes 0 and 1 are self-looping leaves shared by all trees, so after ``depth`` steps the node index is the vote.
    """

    nodes: tuple[Split, ...]
    roots: tuple[int, ...]
    depth: int
    dictionary: tuple[str, ...]

    def votes(self, feature_vectors: Column) -> Column:
        """For each feature vector in an array, return the fraction of trees that classify it as a secret."""

        def vote_fraction(nodes: Column, vector: Column) -> Column:
            def descend(node_index: Column, _step: Column) -> Column:
                node = nodes[node_index]
                return when(
                    vector[node["feature"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])

            def add_vote(total: Column, root: Column) -> Column:
                return total + aggregate(
                    sequence(lit(1), lit(self.depth)), root, descend
                )

            return aggregate(lit(list(self.roots)), lit(0), add_vote) / len(self.roots)

        nodes_json = json.dumps([node._asdict() for node in self.nodes])
        node_array = from_json(
            lit(nodes_json),
            "ARRAY<STRUCT<feature: INT, threshold: DOUBLE, low: INT, high: INT>>",
        )
        return let(
            node_array,
            lambda nodes: transform(
                feature_vectors, lambda vector: vote_fraction(nodes, vector)
            ),
        )


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = tuple(DICTIONARY),
    n_trees: int = 21,
    max_depth: int = 8,
    max_findings: int = 200_000,
    seed: int = 0,
) -> Forest:
    """Train a forest on findings with ``path``, ``before``, ``value``, ``after`` and the label ``is_secret``.

    ``scan`` reports the same fields, so corrected findings can be used for retraining. Rows with a null value or
    label are dropped, and other nulls become empty strings. At most ``max_findings`` rows are used, sampled by hash.
    """
    finding = struct(
        *(
            coalesce(name, lit("")).alias(name)
            for name in ("path", "before", "value", "after")
        )
    )
    labelled = findings.dropna(subset=["value", "is_secret"]).select(
        finding.alias("finding"), "is_secret"
    )
    sampled = labelled.orderBy(xxhash64("finding"), "is_secret").limit(max_findings)
    featurized = sampled.select(
        features(col("finding"), dictionary).alias("x"), col("is_secret").cast("double")
    )
    examples = materialize(featurized, "findings")
    if examples.select("is_secret").distinct().count() < 2:
        raise ValueError("Training needs both true and false findings.")
    classifier = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    model = classifier.fit(
        examples.withColumn("features", array_to_vector("x")).coalesce(1)
    )
    nodes = [Split(0, 0.0, vote, vote) for vote in (0, 1)]
    roots = tuple(
        _add_subtree(iter(tree.toDebugString.splitlines()[1:]), nodes)
        for tree in model.trees
    )
    return Forest(tuple(nodes), roots, max_depth, tuple(dictionary))


def _add_subtree(lines: Iterator[str], nodes: list[Split]) -> int:
    """Parse a leaf or an If/Else subtree from a tree's debug string into ``nodes`` and return its root index."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return round(float(line.removeprefix("Predict: ")))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _add_subtree(lines, nodes)
    next(lines)
    high = _add_subtree(lines, nodes)
    nodes.append(Split(int(feature), float(threshold), low, high))
    return len(nodes) - 1


def features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build a feature vector from length, character transitions, dictionary coverage, path and context keywords."""
    value, path, before, after = finding["value"], *(
        lower(finding[name]) for name in ("path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )

    def match_fraction(text: Column, pattern: str) -> Column:
        return (F.length(text) - F.length(regexp_replace(text, pattern, ""))) / length

    feature_columns = [
        length,
        regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / length,
        match_fraction(value, r"(.)(?=\1)"),
        match_fraction(value, "[0-9]"),
        match_fraction(lower(value), dictionary_pattern),
        value.rlike(f"^(?:{ISSUER_PREFIXES})"),
        path.rlike(EXAMPLE_PATHS),
        path.rlike(CONFIG_PATHS),
        before.rlike(rf"(?:{CREDENTIAL_WORDS})\w*(?: is)?\W*$|://[\w.-]+:$"),
        before.rlike(rf"(?<![a-z])(?:{CHECKSUM_WORDS})(?![a-z])\w*\W*$"),
        concat_ws(" ", before, after).rlike(
            rf"(?<![a-z.@])(?:{EXAMPLE_WORDS})(?![a-z]|\.[a-z])"
        ),
    ]
    return array(*(column.cast("double") for column in feature_columns))


def scan(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    min_votes: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Scan each document's full text for candidate secrets. ``path`` names the column holding the source path.

    Returns ``findings``, ``n_secrets`` and ``redacted``, the text with each secret replaced by ``mask``.
    A finding has ``start`` (0-based character offset), ``value``, its ``before`` and ``after`` context, ``path``,
    ``votes`` (the fraction of trees that flagged it) and ``is_secret`` (``votes`` is at least ``min_votes``).

    Null text has no findings and stays null. A null path is treated as empty. Duplicate rows get identical results.
    """
    scanned = _scan(docs, row_key(docs).alias("row_key"), forest, path, min_votes, mask)
    n_secrets = size(F.filter("findings", lambda finding: finding["is_secret"])).cast(
        "long"
    )
    return with_doc_id(scanned, "findings", n_secrets.alias("n_secrets"), "redacted")


def redact(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    min_votes: float = 0.5,
    mask: str = MASK,
) -> DataFrame:
    """Return the documents with ``text`` redacted as in ``scan`` and all other columns unchanged."""
    scanned = _scan(docs, struct("*").alias("doc"), forest, path, min_votes, mask)
    return scanned.select(
        col("doc").withField("text", col("redacted")).alias("doc")
    ).select("doc.*")


def _scan(
    docs: DataFrame,
    passthrough: Column,
    forest: Forest,
    path: str | None,
    min_votes: float,
    mask: str,
) -> DataFrame:
    """Split each text into candidates and surrounding gaps; return ``passthrough``, ``findings`` and ``redacted``."""
    source_path = coalesce(docs[path].cast("string"), lit("")) if path else lit("")
    text = col("text")
    gaps = col("gaps")
    values = col("values")

    def build_candidate(parts: Column) -> Column:
        return struct(
            (parts["end"] - F.length(parts["values"])).alias("start"),
            parts["values"].alias("value"),
            parts["before"].alias("before"),
            parts["after"].alias("after"),
            col("path"),
        )

    def classify(finding: Column, votes: Column) -> Column:
        return finding.withField("votes", votes).withField(
            "is_secret", votes >= min_votes
        )

    left_gaps, right_gaps = (F.slice(gaps, start, size(values)) for start in (1, 2))
    before = _left_contexts(left_gaps, values)
    after = _right_contexts(right_gaps, values)
    ends = _prefix_sums(
        zip_with(left_gaps, values, lambda gap, value: F.length(gap) + F.length(value))
    )
    masked = transform(
        "findings",
        lambda finding: when(finding["is_secret"], mask).otherwise(finding["value"]),
    )
    steps = [
        {"hinted": when(text.rlike(PREFILTER_PATTERN), text)},
        {
            "gaps": split("hinted", CANDIDATE_PATTERN),
            "values": coalesce(
                regexp_extract_all("hinted", lit(CANDIDATE_PATTERN), 0), strings([])
            ),
        },
        {
            "parts": arrays_zip(
                values, before.alias("before"), after.alias("after"), ends.alias("end")
            )
        },
        {"candidates": coalesce(transform("parts", build_candidate), array())},
        {
            "described": transform(
                "candidates", lambda finding: features(finding, forest.dictionary)
            )
        },
        {"votes": forest.votes(col("described"))},
        {"findings": zip_with("candidates", "votes", classify)},
        {
            "pieces": zip_with(
                gaps, masked, lambda gap, value: concat_ws("", gap, value)
            )
        },
        {"redacted": coalesce(array_join("pieces", ""), text)},
    ]
    df = repartition_across_cores(
        docs.select(passthrough, docs["text"].alias("text"), source_path.alias("path"))
    )
    for step in steps:
        df = df.withColumns(step)
    return df.select(df.columns[0], "findings", "redacted")


def _left_contexts(gaps: Column, values: Column) -> Column:
    """Return the context before each value, including other values, given the gap preceding each.

    The context is concatenated from the nearest segments, which are never empty. Taking a substring of the full
    text would rescan it from the start for every value.
    """
    width = lit(CONTEXT_CHARACTERS)

    def build_context(segments: Column, gap: Column, i: Column) -> Column:
        preceding = F.slice(segments, greatest(i - width, lit(0)) + 1, least(i, width))
        return right(concat_ws("", preceding, gap), width)

    suffixes = zip_with(
        gaps, values, lambda gap, value: right(concat(gap, value), width)
    )
    return let(
        suffixes,
        lambda segments: transform(
            gaps, lambda gap, i: build_context(segments, gap, i)
        ),
    )


def _right_contexts(gaps: Column, values: Column) -> Column:
    """Return the context after each value, given the gap following each. See ``_left_contexts``."""
    width = lit(CONTEXT_CHARACTERS)

    def build_context(segments: Column, gap: Column, i: Column) -> Column:
        return left(concat_ws("", gap, F.slice(segments, i + 2, width)), width)

    prefixes = zip_with(
        gaps, values, lambda gap, value: left(concat(value, gap), width)
    )
    return let(
        prefixes,
        lambda segments: transform(
            gaps, lambda gap, i: build_context(segments, gap, i)
        ),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, avoiding the quadratic cost of appending to an array."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        updated = transform(
            sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0))
        )
        return when(offset < size(sums), updated).otherwise(sums)

    return let(
        numbers,
        lambda initial: aggregate(
            lit([1 << power for power in range(31)]), initial, add_shifted
        ),
    )
