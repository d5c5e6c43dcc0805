"""Potential supplier-buyer relationships between industries.

A link consists of an item, a company that produces it, and another company that uses it. The number of pairs
is quadratic for common items, so links are derived from per-industry company counts and never materialized.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, zeroifnull

from issuerbook.operators.lookup import skew_safe_join
from issuerbook.plans.companies.groups import industry_members
from issuerbook.plans.companies.texts import PRODUCTS, description_details
from issuerbook.plans.table import table
from issuerbook.workspace import staged

_INDUSTRY_PAIR = _SUPPLIER, _BUYER = ["supplier_industry", "buyer_industry"]


@table(description_details, industry_members)
def industry_supply_links(details: DataFrame, members: DataFrame) -> DataFrame:
    """Count links and distinct items, suppliers and buyers per industry pair, and find the item with the most links."""
    company_items = details.where(col("item_name") != "").select(
        "code",
        col("item_name").alias("item"),
        (col("label") == PRODUCTS).alias("makes"),
    )
    items_with_industry = staged(
        skew_safe_join(
            company_items.distinct(),
            members.select("code", "portal_industry"),
            ["code"],
        )
    )
    suppliers = items_with_industry.where("makes").select(
        "item", "code", col("portal_industry").alias(_SUPPLIER)
    )
    buyers = items_with_industry.where(~col("makes")).select(
        "item", "code", col("portal_industry").alias(_BUYER)
    )

    self_links = (
        suppliers.join(buyers, ["item", "code"])
        .groupBy("item", *_INDUSTRY_PAIR)
        .count()
    )
    link_count = col("made_by.companies") * col("used_by.companies") - zeroifnull(
        "count"
    )
    links_per_item = (
        _count_companies_per_item(suppliers, _SUPPLIER)
        .alias("made_by")
        .join(_count_companies_per_item(buyers, _BUYER).alias("used_by"), "item")
        .join(self_links, ["item", *_INDUSTRY_PAIR], "left")
        .select("item", *_INDUSTRY_PAIR, link_count.alias("links"))
        .where(col("links") > 0)
    )
    totals = links_per_item.groupBy(*_INDUSTRY_PAIR).agg(
        F.sum("links").alias("links"),
        count("*").alias("items"),
        F.min(struct(-col("links"), "item"))["item"].alias("top_item"),
    )
    company_counts = [
        _count_linked_companies(
            suppliers, _count_companies_per_item(buyers, _BUYER), "suppliers"
        ),
        _count_linked_companies(
            buyers, _count_companies_per_item(suppliers, _SUPPLIER), "buyers"
        ),
    ]
    joined = reduce(
        lambda acc, df: acc.join(df, _INDUSTRY_PAIR), company_counts, totals
    )
    return joined.select(
        *_INDUSTRY_PAIR, "links", "items", "suppliers", "buyers", "top_item"
    )


def _count_companies_per_item(df: DataFrame, industry_column: str) -> DataFrame:
    return df.groupBy("item", industry_column).agg(
        count("*").alias("companies"), F.min("code").alias("first_code")
    )


def _count_linked_companies(
    df: DataFrame, partner_counts: DataFrame, output_column: str
) -> DataFrame:
    """Count the companies in `df` that have a partner other than themselves, per industry pair."""
    has_partner = (col("companies") > 1) | (col("first_code") != col("code"))
    return (
        skew_safe_join(df, partner_counts, ["item"])
        .where(has_partner)
        .groupBy(*_INDUSTRY_PAIR)
        .agg(count_distinct("code").alias(output_column))
    )
