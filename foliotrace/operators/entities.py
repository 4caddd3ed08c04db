"""Entity extraction and linking for the clients, tickers and companies mentioned in questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from foliotrace.functions.text import WORD_PATTERN, client_ids, words
from foliotrace.operators.skew import semi_join, lookup_exploded


def extract_client_pairs(questions: DataFrame, text_col: str) -> DataFrame:
    """Return the first two clients of each multi-client question as ``(client_a, client_b)``, sorted as strings."""
    pairs = questions.select(
        sort_array(F.slice(client_ids(text_col), 1, 2)).alias("ids")
    ).filter(size("ids") == 2)
    return pairs.select(
        get("ids", 0).alias("client_a"), get("ids", 1).alias("client_b")
    )


def entity_aliases(
    holdings: DataFrame, market: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build the ``(word, any_case, kind, entity)`` alias lookup table for clients, tickers and companies.

    Client ids and tickers are case-sensitive, because short tickers are also ordinary words. A company
    is matched case-insensitively by the first word of its name and resolves to its ticker.
    """

    def select_aliases(
        df: DataFrame, word: Column, ignore_case: bool, kind: str, entity_col: str
    ) -> DataFrame:
        return df.select(word, lit(ignore_case), lit(kind), entity_col).toDF(
            "word", "any_case", "kind", "entity"
        )

    clients = select_aliases(holdings, col("client_id"), False, "client", "client_id")
    tickers = select_aliases(market, col("ticker"), False, "ticker", "ticker")
    companies = select_aliases(
        reports,
        lower(regexp_extract("company", WORD_PATTERN, 0)),
        True,
        "company",
        "ticker",
    )
    return clients.unionByName(tickers).unionByName(companies).dropna().distinct()


def link_entities(
    questions: DataFrame, key_col: str, text_col: str, aliases: DataFrame
) -> DataFrame:
    """Return one row per question and mentioned entity, with the mention count and first word position (1-based)."""
    case_variants = array(
        struct(col("written").alias("word"), lit(False).alias("any_case")),
        struct(lower("written").alias("word"), lit(True).alias("any_case")),
    )
    tokens = questions.select(
        key_col, posexplode(words(text_col)).alias("position", "written")
    )
    # Prefilter on a blocking key: aliases may be too large to broadcast, but have few keys, and most words match none.
    blocking_key = xxhash64(substring("word", 1, 3), length("word")).alias("outline")
    candidates = tokens.select(key_col, "position", inline(case_variants)).select(
        "*", blocking_key
    )
    return (
        lookup_exploded(
            semi_join(candidates, aliases.select(blocking_key)),
            aliases,
            ["word", "any_case"],
        )
        .groupBy(key_col, "kind", "entity")
        .agg(
            count("*").cast("int").alias("mentions"),
            (F.min("position") + 1).alias("first_word"),
        )
    )
