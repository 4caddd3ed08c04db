"""Holdings, valuation, allocation and risk metrics, computed for all clients in a single job.

Positions are holdings left-joined to quotes on an exact ticker match; a holding without a quote is unpriced.
Quotes have no broadcast hint because Spark broadcasts them automatically when they are small enough. Positions
are reduced by partial aggregation or a partial top-k before any shuffle, so large house accounts cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from foliotrace.functions.columns import collect_in_order, coalesce_array, coalesce_zero
from foliotrace.functions.money import (
    to_decimal_sql,
    percent,
    ratio_exceeds_sql,
    rounded_ratio_sql,
)
from foliotrace.operators.skew import semi_join, lookup_join, top_k
from foliotrace.sources.workspace import materialize

# A key filter: a single key, a DataFrame containing the key column, or None for all keys.
Keys = str | DataFrame | None

SUMMARY_COLUMNS = (
    "ticker",
    "asset_name",
    "CAST(quantity AS DOUBLE) AS quantity",
    "avg_cost",
    "sector",
    "asset_class",
)
QUOTE_COLUMNS = (
    "ticker",
    "current_price",
    "day_change_pct",
    "week_change_pct",
    "pe_ratio",
    "dividend_yield",
    "CAST(next_earnings_date AS STRING) AS next_earnings_date",
)
# Aggregates over a client's positions. A missing beta defaults to 1, the market beta.
RISK_AGGREGATES = (
    "count(*) AS n_positions",
    "sum(value) AS total_value",
    "coalesce(sum(value) FILTER (WHERE asset_class = 'Equity'), 0) AS equity_value",
    "coalesce(sum(value) FILTER (WHERE sector = 'Technology'), 0) AS tech_value",
    "sum(coalesce(exact_beta, 1)) AS beta_sum",
)
HIGHLIGHT_LENGTH = 200


@dataclass(frozen=True)
class RiskLimits:
    """Risk thresholds. A level applies when a portfolio's technology share or mean beta exceeds its limit."""

    high_tech_pct: float = 40
    high_beta: float = 1.3
    moderate_tech_pct: float = 25
    moderate_beta: float = 1.1


def risk_metric_exprs(limits: RiskLimits) -> tuple[str, ...]:
    """Return SQL for the five risk metrics, derived from ``RISK_AGGREGATES``. The risk level uses unrounded values."""

    def exceeds_limits_sql(tech_pct: float, beta: float) -> str:
        tech_condition = ratio_exceeds_sql("tech_value * 100", "total_value", tech_pct)
        return (
            f"{tech_condition} OR {ratio_exceeds_sql('beta_sum', 'n_positions', beta)}"
        )

    return (
        "CAST(n_positions AS INT) AS total_positions",
        f"{rounded_ratio_sql('equity_value * 100', 'total_value')} AS equity_exposure_pct",
        f"{rounded_ratio_sql('tech_value * 100', 'total_value')} AS tech_concentration_pct",
        f"{rounded_ratio_sql('beta_sum', 'n_positions')} AS avg_beta",
        f"if({exceeds_limits_sql(limits.high_tech_pct, limits.high_beta)}, 'High', "
        f"if({exceeds_limits_sql(limits.moderate_tech_pct, limits.moderate_beta)}, 'Moderate', 'Low')) AS risk_level",
    )


def _filter_by_keys(df: DataFrame, key_col: str, keys: Keys) -> DataFrame:
    if keys is None:
        return df
    if isinstance(keys, str):
        return df.filter(col(key_col) == keys)
    return semi_join(df, keys.select(key_col))


def _client_positions(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Join holdings with a non-null ``client_id`` to their quotes and add an exact decimal ``value``."""
    quotes = market.selectExpr(
        "*",
        f"{to_decimal_sql('current_price')} AS price",
        f"{to_decimal_sql('beta')} AS exact_beta",
    )
    client_holdings = holdings.filter("client_id IS NOT NULL")
    return client_holdings.join(quotes, "ticker", "left").selectExpr(
        "*", "quantity * price AS value"
    )


def _aggregate_risk(positions: DataFrame) -> DataFrame:
    return positions.groupBy("client_id").agg(*map(expr, RISK_AGGREGATES))


def summary(holdings: DataFrame, clients: Keys = None) -> DataFrame:
    """Return the given clients' holdings, one row per lot. Unknown clients produce no rows."""
    return _filter_by_keys(holdings, "client_id", clients).selectExpr(
        "client_id", *SUMMARY_COLUMNS
    )


def quotes(market: DataFrame, tickers: Keys = None) -> DataFrame:
    """Return prices and fundamentals for the given tickers. Unknown tickers produce no rows."""
    return _filter_by_keys(market, "ticker", tickers).selectExpr(*QUOTE_COLUMNS)


def quotes_for_requests(requests: DataFrame, market: DataFrame) -> DataFrame:
    """Inner-join each request to all quotes for its ``ticker``."""
    joined = lookup_join(requests, quotes(market), ["ticker"])
    return joined.select(*dict.fromkeys([*requests.columns, *joined.columns]))


def risk(
    holdings: DataFrame,
    market: DataFrame,
    clients: Keys = None,
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Compute position count, equity and technology shares, unweighted mean beta and risk level per client.

    Without ``clients``, return one row per client with holdings. Otherwise, return exactly one row per
    requested row, preserving its columns. Unknown or null clients get zero positions and a Low risk level.
    """
    positions = _client_positions(
        _filter_by_keys(holdings, "client_id", clients), market
    )
    risk_metrics = _aggregate_risk(positions).selectExpr(
        "client_id", *risk_metric_exprs(limits)
    )
    if clients is None:
        return risk_metrics
    if isinstance(clients, str):
        clients = holdings.sparkSession.range(1).select(lit(clients).alias("client_id"))
    joined = lookup_join(clients, risk_metrics, ["client_id"], "left").fillna(
        {"total_positions": 0, "risk_level": "Low"}
    )
    return joined.select(*clients.columns, *risk_metrics.columns[1:])


def position_values(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Return every position with its price, beta, market value, cost basis and gain."""
    return holdings.join(market, "ticker", "left").selectExpr(
        "client_id",
        "account_number",
        "ticker",
        "quantity",
        "current_price",
        "beta",
        "quantity * current_price AS market_value",
        "quantity * avg_cost AS cost_basis",
        "quantity * current_price - quantity * avg_cost AS gain",
    )


def top_holdings(holdings: DataFrame, market: DataFrame, k: int = 3) -> DataFrame:
    """Return each client's ``k`` largest positions by market value. Unpriced positions rank last."""
    order_by = [
        desc_nulls_last("value"),
        *map(asc_nulls_last, ("ticker", "quantity", "current_price")),
    ]
    return top_k(
        _client_positions(holdings, market), ["client_id"], order_by, k, "holding_rank"
    ).selectExpr(
        "client_id",
        "holding_rank",
        "ticker",
        "quantity",
        "current_price",
        "CAST(value AS DOUBLE) AS market_value",
    )


def risk_with_top_holdings(
    holdings: DataFrame,
    market: DataFrame,
    k: int = 3,
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Return each client's risk with the tickers, prices and combined weight of the top ``k`` priced positions."""
    positions = _client_positions(holdings, market)
    risk_metrics = _aggregate_risk(positions).selectExpr(
        "client_id", "total_value", *risk_metric_exprs(limits)
    )
    order_by = [desc("value"), "ticker", "current_price"]
    top_positions = (
        top_k(
            positions.filter("value IS NOT NULL"), ["client_id"], order_by, k, "place"
        )
        .groupBy("client_id")
        .agg(
            collect_in_order("ticker", ["place"]).alias("tickers"),
            collect_in_order("current_price", ["place"]).alias("prices"),
            F.sum("value").alias("top_value"),
        )
    )
    return risk_metrics.join(top_positions, "client_id", "left").select(
        "client_id",
        "risk_level",
        "tech_concentration_pct",
        "avg_beta",
        coalesce_array("tickers").alias("top_tickers"),
        coalesce_array("prices").alias("top_prices"),
        percent(col("top_value"), col("total_value")).alias("top_share_pct"),
    )


def allocation(
    holdings: DataFrame,
    market: DataFrame,
    dimensions: Sequence[str] = ("sector", "asset_class"),
) -> DataFrame:
    """Break down each client's value by each holdings column in ``dimensions``. Nulls form their own bucket."""
    buckets = array(
        *(
            struct(lit(name).alias("dimension"), col(name).alias("bucket"))
            for name in dimensions
        )
    )
    totals = (
        _client_positions(holdings, market)
        .select("client_id", "value", inline(buckets))
        .groupBy("client_id", "dimension", "bucket")
        .agg(
            count("*").alias("positions"), coalesce_zero(F.sum("value")).alias("value")
        )
    )
    # This window runs over a client's aggregated buckets, not individual positions.
    client_value = F.sum("value").over(Window.partitionBy("client_id", "dimension"))
    return totals.select(
        "client_id",
        "dimension",
        "bucket",
        "positions",
        col("value").cast("double").alias("market_value"),
        percent(col("value"), client_value).alias("share_pct"),
    )


def compare_allocations(
    holdings: DataFrame, market: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return both clients' sector shares and their difference for each distinct ``(client_a, client_b)`` pair.

    A sector the client does not hold counts as 0. Unknown clients and zero-value portfolios have null shares.
    """
    pair_clients = pairs.select("client_a", "client_b").distinct()
    pair_clients = pair_clients.withColumn(
        "client_id", explode(array("client_a", "client_b"))
    )
    shares = allocation(
        _filter_by_keys(holdings, "client_id", pair_clients), market, ["sector"]
    )
    sides = {"share_a_pct": "client_a", "share_b_pct": "client_b"}
    sectors = (
        lookup_join(pair_clients, shares, ["client_id"])
        .groupBy("client_a", "client_b", col("bucket").alias("sector"))
        .agg(
            *(
                expr(f"max(share_pct) FILTER (WHERE client_id = {side}) AS {name}")
                for name, side in sides.items()
            )
        )
    )
    pair_window = Window.partitionBy("client_a", "client_b")
    filled = sectors.withColumns(
        {
            name: when(count(name).over(pair_window) > 0, coalesce_zero(name))
            for name in sides
        }
    )
    return filled.selectExpr("*", "share_a_pct - share_b_pct AS gap_pct")


def performance(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Compute each client's value, gain, change since the previous close, annual dividends and next earnings date."""
    # Lower-precision decimals leave room to multiply by quantity without losing any of the 12 decimal places.
    product = f"price * {to_decimal_sql('dividend_yield', digits=10)}"
    overflow_error = (
        f"raise_error(concat('A dividend has more than 15 digits: ', {product}))"
    )
    dividend = f"if({product} IS NULL, NULL, coalesce(try_cast({product} AS DECIMAL(27, 12)), {overflow_error}))"
    metric_exprs = (
        "count_if(current_price IS NULL) AS unpriced",
        "CAST(sum(value) AS DOUBLE) AS market_value",
        f"CAST(sum(quantity * (price - {to_decimal_sql('avg_cost')})) AS DOUBLE) AS gain",
        f"CAST(sum(quantity * (price - {to_decimal_sql('prev_close')})) AS DOUBLE) AS day_change",
        f"CAST(sum(quantity * {dividend}) AS DOUBLE) / 100 AS annual_dividends",
        "min(next_earnings_date) AS next_earnings_date",
    )
    return (
        _client_positions(holdings, market)
        .groupBy("client_id")
        .agg(*map(expr, metric_exprs))
    )


def ticker_exposure(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Aggregate exposure per ticker across all clients: holder count, value, share of the book and largest holder."""
    positions = _client_positions(holdings.filter("ticker IS NOT NULL"), market)
    stakes = positions.groupBy("ticker", "client_id").agg(
        coalesce_zero(F.sum("value")).alias("stake"),
        (count("current_price") > 0).alias("quoted"),
    )
    ticker_totals = stakes.groupBy("ticker").agg(
        count("*").alias("holders"),
        bool_or("quoted").alias("quoted"),
        F.sum("stake").alias("value"),
        min_by("client_id", struct(-col("stake"), "client_id")).alias("top_client_id"),
        F.max("stake").cast("double").alias("top_client_value"),
    )
    ticker_totals = materialize(ticker_totals, "exposure")
    return ticker_totals.select(
        "ticker",
        "holders",
        "quoted",
        col("value").cast("double").alias("market_value"),
        percent(col("value"), ticker_totals.agg(F.sum("value")).scalar()).alias(
            "book_share_pct"
        ),
        "top_client_id",
        "top_client_value",
    )


def holdings_earnings(
    holdings: DataFrame,
    market: DataFrame,
    reports: DataFrame,
    sector: str = "Technology",
) -> DataFrame:
    """Return each client's tickers in a sector, with the client's risk and the ticker's latest report, if any."""
    client_tickers = (
        holdings.filter(col("sector") == sector)
        .select("client_id", "ticker")
        .dropna()
        .distinct()
    )
    order_by = [desc_nulls_last("report_date"), "doc_id", asc_nulls_last("indexed_doc")]
    latest_reports = top_k(
        reports.dropna(subset=["doc_id", "ticker"]), ["ticker"], order_by, 1, "place"
    ).select(
        "ticker",
        "doc_id",
        "report_date",
        substring("indexed_doc", 1, HIGHLIGHT_LENGTH).alias("highlights"),
    )
    tickers_with_risk = lookup_join(
        client_tickers, risk(holdings, market), ["client_id"]
    )
    return lookup_join(tickers_with_risk, latest_reports, ["ticker"], "left").select(
        "client_id",
        "ticker",
        "tech_concentration_pct",
        "risk_level",
        "doc_id",
        "report_date",
        "highlights",
    )
