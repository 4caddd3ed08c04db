"""The three portfolio lookups, exposed to SQL users as documented table functions.

They are built from the same expressions as the DataFrame operators, so both return the same results.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, substring_index, try_element_at

from foliotrace.functions.money import to_decimal_sql
from foliotrace.functions.quoting import quote_identifier, sql_string
from foliotrace.operators.portfolio import (
    QUOTE_COLUMNS,
    RISK_AGGREGATES,
    SUMMARY_COLUMNS,
    RiskLimits,
    risk_metric_exprs,
)

log = logging.getLogger(__name__)


class Field(NamedTuple):
    """An argument or result column."""

    name: str
    type: str
    comment: str

    def ddl(self) -> str:
        """Return the field's SQL declaration."""
        return f"{self.name} {self.type} COMMENT {sql_string(self.comment)}"


@dataclass(frozen=True)
class TableFunction:
    """A SQL table function with one argument.

    ``body`` is a template that uses ``{key}`` for the argument, and ``{holdings}`` and ``{market}`` for the tables.
    """

    name: str
    description: str
    argument: Field
    columns: tuple[Field, ...]
    body: str

    def ddl(self, holdings: str, market: str, schema: str | None) -> str:
        """Return the DDL that creates the function in ``schema``, or as a temporary function if that is None."""
        target = (
            f"FUNCTION {quote_identifier(schema, self.name)}"
            if schema
            else f"TEMPORARY FUNCTION {self.name}"
        )
        # Qualify the argument, because a column with the same name would shadow it.
        body = self.body.format(
            holdings=holdings, market=market, key=f"{self.name}.{self.argument.name}"
        )
        return (
            f"CREATE OR REPLACE {target}({self.argument.ddl()}) "
            f"RETURNS TABLE({', '.join(column.ddl() for column in self.columns)}) "
            f"COMMENT {sql_string(self.description)} RETURN {body}"
        )


CLIENT_ID = Field("client_id", "STRING", "Id of the client, matched exactly")

PORTFOLIO_SUMMARY = TableFunction(
    name="get_portfolio_summary",
    description="Lists what a client holds, one row per lot. An unknown client gives no rows.",
    argument=CLIENT_ID,
    columns=(
        Field("ticker", "STRING", "Symbol of the security"),
        Field("asset_name", "STRING", "What the security is called"),
        Field("quantity", "DOUBLE", "Shares in the lot; negative for a short position"),
        Field("avg_cost", "DOUBLE", "What one share cost on average"),
        Field("sector", "STRING", "Industry sector of the issuer"),
        Field("asset_class", "STRING", "Kind of security, such as Equity"),
    ),
    body=f"SELECT {', '.join(SUMMARY_COLUMNS)} FROM {{holdings}} WHERE client_id = {{key}}",
)

MARKET_DATA = TableFunction(
    name="get_market_data",
    description="Gives the latest quote and fundamentals of a ticker. An unknown ticker gives no rows.",
    argument=Field("ticker", "STRING", "Symbol of the security, matched exactly"),
    columns=(
        Field("ticker", "STRING", "Symbol of the security"),
        Field("current_price", "DOUBLE", "Price of one share in the latest snapshot"),
        Field("day_change_pct", "DOUBLE", "Move since the last close, in percent"),
        Field("week_change_pct", "DOUBLE", "Move over a week, in percent"),
        Field("pe_ratio", "DOUBLE", "Price over earnings; 0 for bond funds"),
        Field(
            "dividend_yield", "DOUBLE", "Dividends of a year, in percent of the price"
        ),
        Field(
            "next_earnings_date", "STRING", "When results are due next, as yyyy-MM-dd"
        ),
    ),
    body=f"SELECT {', '.join(QUOTE_COLUMNS)} FROM {{market}} WHERE ticker = {{key}}",
)

PORTFOLIO_RISK = TableFunction(
    name="calculate_portfolio_risk",
    description="Rates a client's portfolio by concentration and beta. Always one row, also for an unknown client.",
    argument=CLIENT_ID,
    columns=(
        Field(
            "total_positions",
            "INT",
            "How many positions were rated; 0 for an unknown client",
        ),
        Field(
            "equity_exposure_pct", "DOUBLE", "Equities, in percent of the priced value"
        ),
        Field(
            "tech_concentration_pct",
            "DOUBLE",
            "Technology, in percent of the priced value",
        ),
        Field("avg_beta", "DOUBLE", "Unweighted mean beta; a missing one counts 1"),
        Field("risk_level", "STRING", "High, Moderate or Low"),
    ),
    # Grouping first lets a call for many clients partially aggregate positions before the shuffle. The outer
    # aggregate returns exactly one row, whether or not the client has a matching group.
    body=f"""
        SELECT {", ".join(risk_metric_exprs(RiskLimits()))} FROM (
            SELECT coalesce(totals.n_positions, 0) AS n_positions, totals.* EXCEPT (n_positions) FROM (
                SELECT max(totals) AS totals FROM (
                    SELECT client_id, struct({", ".join(RISK_AGGREGATES)}) AS totals FROM (
                        SELECT client_id, sector, asset_class, quantity * price AS value, exact_beta
                        FROM {{holdings}} LEFT JOIN (
                            SELECT ticker, {to_decimal_sql("current_price")} AS price, {to_decimal_sql("beta")} AS exact_beta
                            FROM {{market}}) USING (ticker))
                    GROUP BY client_id)
                WHERE client_id = {{key}}))""",
)

TABLE_FUNCTIONS = (PORTFOLIO_SUMMARY, MARKET_DATA, PORTFOLIO_RISK)


def publish_functions(
    spark: SparkSession, holdings: str, market: str, schema: str | None = None
) -> None:
    """Create or replace the functions over the named tables or views, and log each published function.

    Without ``schema`` they are session-scoped. With it they are persisted in the catalog; Spark resolves
    table functions by unqualified name only, so callers must run ``USE <schema>`` first.
    """
    for function in TABLE_FUNCTIONS:
        spark.sql(function.ddl(holdings, market, schema))
    for name, description in list_functions(spark, schema).take(len(TABLE_FUNCTIONS)):
        log.info("Published %s: %s", name, description)


def list_functions(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Return ``(name, description)`` for the lookup functions in ``schema``, or in the session if that is None."""
    user_functions = spark.sql(
        f"SHOW USER FUNCTIONS IN {quote_identifier(schema)}"
        if schema
        else "SHOW USER FUNCTIONS"
    )
    descriptions = create_map(
        *(lit(text) for f in TABLE_FUNCTIONS for text in (f.name, f.description))
    )
    # Persistent functions are listed with qualified names, and temporary functions with unqualified names.
    in_scope = user_functions.filter(col("function").contains(".") == bool(schema))
    function_names = in_scope.select(substring_index("function", ".", -1).alias("name"))
    return function_names.withColumn(
        "description", try_element_at(descriptions, "name")
    ).dropna()


def client_overview(clients: DataFrame) -> DataFrame:
    """Return holding counts, quote counts and risk for every ``client_id`` by calling all three published functions.

    Spark decorrelates the calls into joins and aggregations, so the tables are not scanned once per client.
    """
    results = clients.sparkSession.sql(
        """
        SELECT client.client_id,
               rated.*,
               (SELECT struct(count(*) AS holding_rows, coalesce(sum(quotes), 0) AS quote_rows)
                FROM (SELECT (SELECT count(*) FROM get_market_data(lot.ticker)) AS quotes
                      FROM get_portfolio_summary(client.client_id) AS lot)) AS counted
        FROM {clients} AS client, LATERAL calculate_portfolio_risk(client.client_id) AS rated
        """,
        clients=clients,
    )
    return results.select(
        "client_id", "counted.*", *(column.name for column in PORTFOLIO_RISK.columns)
    )
