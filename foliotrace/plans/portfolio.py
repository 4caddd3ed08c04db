"""Client portfolio queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliotrace.operators import entities, portfolio, sql_functions
from foliotrace.operators.spans import tool_requests
from foliotrace.sources.tables import read_table, read_tables


def _read_portfolio_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "portfolio_holdings", "market_data")


def _read_tool_requests(
    spark: SparkSession, data_dir: str, function: sql_functions.TableFunction
) -> DataFrame:
    return tool_requests(
        read_table(spark, data_dir, "trace_spans"),
        function.name,
        function.argument.name,
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings of each client with a logged portfolio summary request."""
    requests = _read_tool_requests(spark, data_dir, sql_functions.PORTFOLIO_SUMMARY)
    return portfolio.summary(
        read_table(spark, data_dir, "portfolio_holdings"), requests
    )


def market_data_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current quote for each logged market data request."""
    requests = _read_tool_requests(
        spark, data_dir, sql_functions.MARKET_DATA
    ).distinct()
    return portfolio.quotes_for_requests(
        requests, read_table(spark, data_dir, "market_data")
    )


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure, concentration, mean beta and risk level per client."""
    return portfolio.risk(*_read_portfolio_tables(spark, data_dir))


def portfolio_risk_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one risk rating per logged risk request, including requests for unknown clients."""
    requests = _read_tool_requests(
        spark, data_dir, sql_functions.PORTFOLIO_RISK
    ).distinct()
    return portfolio.risk(*_read_portfolio_tables(spark, data_dir), requests)


def sql_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three lookups as SQL table functions in this session and call them for each client."""
    holdings, market = _read_portfolio_tables(spark, data_dir)
    holdings.createOrReplaceTempView("foliotrace_holdings")
    market.createOrReplaceTempView("foliotrace_market")
    sql_functions.publish_functions(spark, "foliotrace_holdings", "foliotrace_market")
    return sql_functions.client_overview(
        holdings.select("client_id").dropna().distinct()
    )


def risk_with_top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's risk metrics with the prices and combined weight of the three largest positions."""
    return portfolio.risk_with_top_holdings(*_read_portfolio_tables(spark, data_dir))


def holdings_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each client's technology concentration to the latest earnings report for each technology holding."""
    return portfolio.holdings_earnings(
        *_read_portfolio_tables(spark, data_dir),
        read_table(spark, data_dir, "earnings_reports"),
    )


def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market value, cost basis and gain per position."""
    return portfolio.position_values(*_read_portfolio_tables(spark, data_dir))


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's three largest positions."""
    return portfolio.top_holdings(*_read_portfolio_tables(spark, data_dir))


def allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's market value by sector and by asset class."""
    return portfolio.allocation(*_read_portfolio_tables(spark, data_dir))


def compare_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sector weights for each pair of clients mentioned in the same question."""
    client_pairs = entities.extract_client_pairs(
        read_table(spark, data_dir, "eval_cases"), "inputs.query"
    )
    return portfolio.compare_allocations(
        *_read_portfolio_tables(spark, data_dir), client_pairs
    )


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market value, gain, daily change, dividend income and next earnings date per client."""
    return portfolio.performance(*_read_portfolio_tables(spark, data_dir))


def ticker_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure to each security across all client portfolios."""
    return portfolio.ticker_exposure(*_read_portfolio_tables(spark, data_dir))


def link_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each evaluation question to the clients, tickers and companies it mentions."""
    aliases = entities.entity_aliases(
        *_read_portfolio_tables(spark, data_dir),
        read_table(spark, data_dir, "earnings_reports"),
    )
    return entities.link_entities(
        read_table(spark, data_dir, "eval_cases"), "case_id", "inputs.query", aliases
    )
