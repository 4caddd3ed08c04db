"""Tests for portfolio risk, lookups and allocation against hand-calculated values."""

import math

import pytest

from foliotrace.operators import entities, portfolio, sql_functions
from foliotrace.sources.tables import read_tables
from tests.awkward_tables import holding, quote
from tests.support import assert_rows, executed_plan, make_df, to_sorted_tuples

RATINGS = {
    "C1": (2, 100.0, 40.0, 1.0, "High"),
    "C2": (2, 25.0, 25.0, 1.0, "Low"),
    "C3": (2, None, None, 1.0, "Low"),
    "C4": (6, 100.0, 0.0, 1.0, "Low"),
    "C5": (2, 100.0, 50.0, 1.0, "High"),
    "C6": (1, None, None, 1.3, "Moderate"),
    "C7": (2, 100.0, 0.0, 0.5, "Low"),
    "C8": (1, None, None, 1.0, "Low"),
}
EMPTY_PORTFOLIO_RATING = (0, None, None, None, "Low")


@pytest.fixture
def book(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "portfolio_holdings", "market_data")


@pytest.fixture
def published(spark, book):
    for df, view in zip(book, ("book_holdings", "book_market")):
        df.createOrReplaceTempView(view)
    sql_functions.publish_functions(spark, "book_holdings", "book_market")


def test_risk_uses_unrounded_values_and_handles_edge_case_positions(book):
    assert_rows(
        portfolio.risk(*book),
        [(client, *metrics) for client, metrics in RATINGS.items()],
    )


def test_risk_for_typical_portfolio(spark):
    positions = [
        ("A", 45, 195.75, 2.15, "Consumer Cyclical", "Equity"),
        ("B", 60, 395.80, 1.25, "Technology", "Equity"),
        ("C", 150, 103.25, 0.85, "Energy", "Equity"),
        ("D", 55, 512.40, 0.75, "Healthcare", "Equity"),
        ("E", 200, 91.20, 0.18, "Fixed Income", "Bond ETF"),
    ]
    holdings = make_df(
        spark,
        "portfolio_holdings",
        [holding("C1", t, n, sector, kind) for t, n, _, _, sector, kind in positions],
    )
    market = make_df(
        spark,
        "market_data",
        [quote(t, price, beta) for t, _, price, beta, _, _ in positions],
    )
    assert_rows(
        portfolio.risk(holdings, market), [("C1", 5, 80.69, 25.14, 1.04, "Moderate")]
    )


def test_beta_thresholds_are_exclusive_and_halves_round_away_from_zero(spark):
    expected_by_beta = {
        1.1: (1.1, "Low"),
        1.100001: (1.1, "Moderate"),
        1.3: (1.3, "Moderate"),
        1.4: (1.4, "High"),
        1.005: (1.01, "Low"),
        -1.005: (-1.01, "Low"),
        math.nan: (1.0, "Low"),
    }
    holdings = make_df(
        spark,
        "portfolio_holdings",
        [holding(str(beta), str(beta), 1) for beta in expected_by_beta] * 3,
    )
    market = make_df(
        spark, "market_data", [quote(str(beta), 1.0, beta) for beta in expected_by_beta]
    )
    expected = [(str(beta), *outcome) for beta, outcome in expected_by_beta.items()]
    assert_rows(
        portfolio.risk(holdings, market),
        expected,
        "client_id",
        "avg_beta",
        "risk_level",
    )


def test_large_price_is_included_or_raises_on_overflow(spark):
    holdings = make_df(
        spark,
        "portfolio_holdings",
        [holding("C1", "BIG", 1, "Technology"), holding("C1", "OIL", 1)],
    )

    def make_market_df(price):
        return make_df(spark, "market_data", [quote("BIG", price), quote("OIL", 1.0)])

    assert_rows(
        portfolio.risk(holdings, make_market_df(1e12)),
        [("C1", 2, 100.0, 100.0, 1.0, "High")],
    )
    metrics = portfolio.performance(holdings, make_market_df(1e12))
    assert_rows(
        metrics, [(1e12 + 1, (1e12 + 1) * 0.02125)], "market_value", "annual_dividends"
    )
    with pytest.raises(Exception, match="more than 15 digits"):
        portfolio.risk(holdings, make_market_df(1e15)).collect()


def test_risk_limits_are_configurable(book):
    strict_limits = portfolio.RiskLimits(moderate_tech_pct=24.99)
    assert to_sorted_tuples(
        portfolio.risk(*book, "C2", strict_limits), "risk_level"
    ) == [("Moderate",)]


def test_risk_returns_one_row_per_request(spark, book):
    requests = make_df(
        spark, "n INT, client_id STRING", [(1, "C1"), (2, "C1"), (3, "C404"), (4, None)]
    )
    expected = [
        (1, "C1", *RATINGS["C1"]),
        (2, "C1", *RATINGS["C1"]),
        (3, "C404", *EMPTY_PORTFOLIO_RATING),
        (4, None, *EMPTY_PORTFOLIO_RATING),
    ]
    assert_rows(portfolio.risk(*book, requests), expected)
    assert_rows(portfolio.risk(*book, "C404"), [("C404", *EMPTY_PORTFOLIO_RATING)])


def test_single_key_lookup_pushes_down_filter_and_prunes_columns(book):
    plan = executed_plan(portfolio.summary(book[0], "C2"))
    assert "EqualTo(client_id,C2)" in plan
    assert "account_number" not in plan


def test_sql_functions_match_dataframe_operators(spark, book, published):
    for client, metrics in [
        ("C1", RATINGS["C1"]),
        ("C404", EMPTY_PORTFOLIO_RATING),
        (None, EMPTY_PORTFOLIO_RATING),
    ]:
        assert_rows(
            spark.sql("SELECT * FROM calculate_portfolio_risk(?)", [client]), [metrics]
        )
    summary = portfolio.summary(book[0], "C4").drop("client_id")
    assert_rows(
        spark.sql("SELECT * FROM get_portfolio_summary('C4')"),
        to_sorted_tuples(summary),
    )
    assert_rows(
        spark.sql("SELECT * FROM get_market_data('TWICE')"),
        to_sorted_tuples(portfolio.quotes(book[1], "TWICE")),
    )
    assert spark.sql("SELECT * FROM get_market_data(NULL)").isEmpty()


def test_published_functions_are_listed_with_descriptions(spark, published):
    expected = [
        (function.name, function.description)
        for function in sql_functions.TABLE_FUNCTIONS
    ]
    assert_rows(sql_functions.list_functions(spark), expected)


def test_allocation_is_zero_for_missing_sector_and_null_for_unknown_client(spark, book):
    pairs = make_df(
        spark,
        "client_a STRING, client_b STRING",
        [("C1", "C2"), ("C1", "C2"), ("C404", "C5")],
    )
    expected = [
        ("C1", "C2", "Technology", 40.004, 25.0, 15.004),
        ("C1", "C2", "Energy", 59.996, 0.0, 59.996),
        ("C1", "C2", "technology", 0.0, 75.0, -75.0),
        ("C404", "C5", "Technology", None, 50.0, None),
        ("C404", "C5", "Energy", None, 50.0, None),
    ]
    assert_rows(portfolio.compare_allocations(*book, pairs), expected)


def test_entity_linking_is_case_sensitive_for_tickers_but_not_companies(
    spark, book, awkward_dir
):
    aliases = entities.entity_aliases(
        *book, *read_tables(spark, awkward_dir, "earnings_reports")
    )
    questions = make_df(
        spark, "id INT, text STRING", [(1, "v $V ÖL's C1, c2 tecno V"), (2, None)]
    )
    expected = [
        (1, "ticker", "V", 2, 2),
        (1, "company", "OIL", 1, 3),
        (1, "client", "C1", 1, 5),
        (1, "company", "TEC", 1, 7),
        (1, "company", "V", 1, 7),
    ]
    assert_rows(entities.link_entities(questions, "id", "text", aliases), expected)
