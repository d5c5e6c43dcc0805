"""Clustering and classification of companies and themes by similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    right,
    split,
    transform,
    when,
    zeroifnull,
)

from issuerbook.functions.text import is_blank, trim
from issuerbook.operators.components import find_connected_components
from issuerbook.operators.kmeans import with_cluster
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.naive_bayes import with_prediction
from issuerbook.operators.overlap import spanning_links
from issuerbook.operators.ranking import with_smaller_count
from issuerbook.operators.reshape import melt
from issuerbook.plans.companies.groups import main_industries, theme_members
from issuerbook.plans.companies.listings import active_companies
from issuerbook.plans.financials.indicators import long_term_indicators
from issuerbook.plans.table import table
from issuerbook.vocabulary import OTHER_INDUSTRY
from issuerbook.workspace import staged

# Two themes are related if the Jaccard similarity of their companies is at least 1 / _OVERLAP_RATIO.
_OVERLAP_RATIO = 5
PEER_MEASURES = ("per_10y", "pbr_10y", "roe_10y", "operating_margin_10y")
PEER_GROUPS = 8


@table(theme_members)
def theme_families(memberships: DataFrame) -> DataFrame:
    """Assign each theme to a family: a connected component of overlapping themes, named after its first theme."""
    pairs = memberships.select(
        col("theme").alias("group"), col("company_key").alias("member")
    )
    members = staged(pairs.dropna().distinct())
    components = find_connected_components(
        spanning_links(members, _OVERLAP_RATIO)
    ).toDF("theme", "family")
    related_counts = components.groupBy("family").agg(count("*").alias("relatives"))
    themes = (
        members.groupBy(col("group").alias("theme"))
        .agg(count("*").alias("members"))
        .join(components, "theme", "left")
        .withColumn("family", coalesce("family", "theme"))
    )
    family_size = (zeroifnull("relatives") + 1).alias("family_size")
    return skew_safe_join(themes, related_counts, ["family"], "left").select(
        "theme", "members", "family", family_size
    )


@table(active_companies, main_industries)
def industry_from_products(companies: DataFrame, industries: DataFrame) -> DataFrame:
    """Predict each company's portal industry from its product list using naive Bayes.

    Labelled companies whose code ends in 0 or 1 are held out as a test set, to estimate the accuracy
    of the predictions for unlabelled companies.
    """
    label = nullif("portal_industry", lit(OTHER_INDUSTRY))
    is_holdout = right("code", lit(1)).isin("0", "1")
    role = (
        when(label.isNull(), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    products = array_remove(
        array_distinct(transform(split(lower("main_products"), ","), trim)), ""
    )
    samples = (
        companies.where(~is_blank("main_products"))
        .join(industries, "code", "left")
        .select(
            "company_key",
            role.alias("role"),
            label.alias("label"),
            products.alias("tokens"),
        )
    )
    return with_prediction(staged(samples), "company_key", col("role") == "train").drop(
        "tokens"
    )


@table(long_term_indicators)
def peer_clusters(indicators: DataFrame) -> DataFrame:
    """Cluster companies by long-term valuation and profitability using k-means.

    The features are ranks within each measure, so neither scale nor outliers dominate the clusters.
    """
    values = melt(
        staged(indicators.select("company_key", *PEER_MEASURES)).dropna(),
        ["company_key"],
        PEER_MEASURES,
    )
    rank_columns = [f"{name}_rank" for name in PEER_MEASURES]
    pivot_exprs = [
        F.max(when(col("measure") == measure, col(source))).alias(name)
        for source, names in (("value", PEER_MEASURES), ("smaller", rank_columns))
        for measure, name in zip(PEER_MEASURES, names, strict=True)
    ]
    features = (
        with_smaller_count(values, ["measure"], "value")
        .groupBy("company_key", "group_size")
        .agg(*pivot_exprs)
    )
    clustered = with_cluster(staged(features), rank_columns, "group_size", PEER_GROUPS)
    return clustered.select("company_key", *PEER_MEASURES, "cluster")
