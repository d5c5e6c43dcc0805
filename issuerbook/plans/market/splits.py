"""Stock split adjustments, inferred from prices that later runs restate.

A delivery is the set of price bars for one code from one fetch. Its prices are split-adjusted as of the fetch
date, so when two deliveries overlap on a trade date, the ratio of their closes is the split factor between them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct

from issuerbook.operators.lookup import skew_safe_join
from issuerbook.plans.companies.listings import tracked_companies
from issuerbook.plans.market.prices import daily_prices, price_history
from issuerbook.plans.table import table
from issuerbook.sources.landing import PRICE_RUNS
from issuerbook.workspace import staged, tidy

_DELIVERY_KEY = ["code", "fetched_at"]
_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def has_valid_close() -> Column:
    """Check that the close is positive and finite. This also rejects NaN, which Spark orders above infinity."""
    return (col("close_price") > 0) & (col("close_price") < float("inf"))


@table(PRICE_RUNS)
def delivery_anchors(runs: DataFrame) -> DataFrame:
    """Link each delivery to a later one, its `anchor`, with the adjustment `factor` from the former to the latter.

    The anchor is the latest delivery with a valid close on the last trade date that overlaps any later delivery.
    Without an overlap, it defaults to the next delivery with a factor of 1. A code's latest delivery has no anchor.
    """
    closes = runs.where(has_valid_close()).select(
        *_DELIVERY_KEY, "trade_date", "close_price"
    )
    latest = closes.groupBy("code", "trade_date").agg(
        F.max(struct("fetched_at", "close_price")).alias("latest")
    )
    ratio = col("latest.close_price") / col("close_price")
    overlaps = (
        skew_safe_join(closes, latest, ["code", "trade_date"])
        .where(col("latest.fetched_at") > col("fetched_at"))
        .groupBy(*_DELIVERY_KEY)
        .agg(
            F.max(
                struct("trade_date", "latest.fetched_at", ratio.alias("factor"))
            ).alias("shared")
        )
    )
    next_fetched_at = lead("fetched_at").over(
        Window.partitionBy("code").orderBy("fetched_at")
    )
    return (
        runs.select(_DELIVERY_KEY)
        .distinct()
        .join(overlaps, _DELIVERY_KEY, "left")
        .select(
            *_DELIVERY_KEY,
            coalesce("shared.fetched_at", next_fetched_at).alias("anchor"),
            coalesce("shared.factor", lit(1.0)).alias("factor"),
        )
    )


@table(delivery_anchors)
@tidy
def delivery_factors(anchors: DataFrame) -> DataFrame:
    """Compute the cumulative adjustment factor from each delivery to the latest delivery of its code.

    Uses pointer jumping: each iteration replaces an anchor with that anchor's own anchor, halving every chain.
    """
    links = staged(anchors)
    while not links.where(col("anchor").isNotNull()).isEmpty():
        hops = links.select(
            "code",
            col("fetched_at").alias("anchor"),
            struct("anchor", "factor").alias("onward"),
        )
        factor = col("factor") * coalesce("onward.factor", lit(1.0))
        joined = skew_safe_join(links, hops, ["code", "anchor"], "left")
        links = staged(
            joined.select(*_DELIVERY_KEY, "onward.anchor", factor.alias("factor"))
        )
    return links.drop("anchor")


@table(PRICE_RUNS, delivery_factors, tracked_companies)
def split_adjusted_prices(
    runs: DataFrame, factors: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Build the price history from the landed runs, multiplying each bar's prices by its delivery's factor."""
    bars = skew_safe_join(
        price_history(daily_prices(runs), tracked), factors, _DELIVERY_KEY
    )
    return bars.select(
        "company_key",
        "trade_date",
        "factor",
        *((col(name) * col("factor")).alias(name) for name in _PRICE_COLUMNS),
    )
