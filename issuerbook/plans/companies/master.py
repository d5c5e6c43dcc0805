"""The company master, the standard industry classification and the denormalized company overview."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from issuerbook.functions.text import before_first
from issuerbook.operators.concat import concat_in_order
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.plans.companies.groups import main_industries, themes_per_company
from issuerbook.plans.companies.listings import (
    CLASS_LEVELS,
    active_companies,
    filing_companies,
)
from issuerbook.plans.companies.texts import (
    company_descriptions,
    company_explanations,
    company_profiles,
)
from issuerbook.plans.table import company_table, table
from issuerbook.sources.landing import INDUSTRY_CLASSES
from issuerbook.vocabulary import TOPICS

CLASS_COLUMNS = tuple(f"class{depth}" for depth in range(1, 6))
_DESCRIPTIVE_COLUMNS = (
    "company_key code name market industry main_products listed_on fiscal_month region portal_industry themes "
    "explanation corp_name class_code class_level exchange_sector fics headline summary"
).split()
_ADMINISTRATIVE_COLUMNS = (
    "as_of_text corp_code industry_code shares capital par_value currency".split()
)


def _deduplicate_corporations(corporations: DataFrame) -> DataFrame:
    """Deduplicate filings by stock code, keeping the one with the smallest corporation code."""
    aggregates = (
        min_by(name, "corp_code").alias(name)
        for name in ("corp_name", "class_code", "class_level")
    )
    return corporations.groupBy("code").agg(
        F.min("corp_code").alias("corp_code"), *aggregates
    )


@company_table(
    active_companies,
    main_industries,
    themes_per_company,
    company_explanations,
    filing_companies,
    company_profiles,
)
def company_master(
    companies: DataFrame,
    industries: DataFrame,
    themes: DataFrame,
    explanations: DataFrame,
    corporations: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return one row per active company, enriched with attributes from each source.

    Each source is reduced to one row per code first, so the left joins cannot drop or duplicate a
    company, and they all share the same partitioning.
    """
    sources = [
        industries,
        themes.select("code", "themes"),
        explanations.select("code", "explanation"),
        _deduplicate_corporations(corporations),
        profiles.select(
            "code", "exchange_sector", "fics", "headline", "summary", "as_of_text"
        ),
    ]
    joined = reduce(
        lambda acc, source: acc.join(source, "code", "left"), sources, companies
    )
    return joined.withColumn("corp_name", coalesce("corp_name", "name")).select(
        *_DESCRIPTIVE_COLUMNS, *_ADMINISTRATIVE_COLUMNS
    )


@table(active_companies)
def companies_per_industry(companies: DataFrame) -> DataFrame:
    """Concatenate the company names in each exchange industry, in filing list order."""
    concatenated = concat_in_order(
        companies.where(col("industry").isNotNull()),
        ["industry"],
        "name",
        "filing_row_id",
    )
    return concatenated.select(
        "industry",
        col("row_count").alias("company_count"),
        col("joined").alias("industry_companies"),
    )


def _class_names(classes: DataFrame) -> DataFrame:
    """Build a lookup from level and code to the class names down to that level, without parenthetical remarks."""
    levels = [
        struct(
            lit(level).alias("class_level"),
            col(f"code{depth}").alias("class_code"),
            lit(depth).alias("depth"),
        )
        for depth, level in CLASS_LEVELS.items()
    ]
    names = [
        min_by(
            when(col("depth") >= depth, before_first(f"name{depth}", "(")), "code5"
        ).alias(column)
        for depth, column in enumerate(CLASS_COLUMNS, start=1)
    ]
    return (
        classes.select("*", inline(array(*levels)))
        .groupBy("class_level", "class_code")
        .agg(*names)
    )


@company_table(active_companies, filing_companies, INDUSTRY_CLASSES)
def standard_classification(
    companies: DataFrame, corporations: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return each company's standard classification hierarchy, down to the level of its class code."""
    class_codes = _deduplicate_corporations(corporations).where(
        col("class_level").isNotNull()
    )
    # Safe to broadcast: the classification is a fixed list of five-digit codes, regardless of company count.
    classified = companies.join(class_codes, "code").join(
        broadcast(_class_names(classes)), ["class_level", "class_code"], "left"
    )
    return classified.select(
        "company_key", "name", "class_code", "class_level", *CLASS_COLUMNS
    )


def _pivot_topics(descriptions: DataFrame) -> DataFrame:
    """Pivot to one column per topic, keeping only companies that have a row for every topic."""
    label = col("label")
    aggregates = (
        F.max(when(label == topic, col("content"))).alias(name)
        for topic, name in TOPICS.items()
    )
    topics = (
        descriptions.where(label.isin(*TOPICS))
        .groupBy("company_key")
        .agg(count("*").alias("topics"), *aggregates)
    )
    return topics.where(col("topics") == len(TOPICS)).drop("topics")


@company_table(
    company_master, standard_classification, company_descriptions, INDUSTRY_CLASSES
)
def company_details(
    master: DataFrame,
    classification: DataFrame,
    descriptions: DataFrame,
    classes: DataFrame,
) -> DataFrame:
    """Join each classified company's master record to its classification, topic descriptions and class note."""
    notes = classes.select(
        col("code5").alias("class_code"), col("note").alias("class_note")
    )
    return (
        master.join(classification.select("company_key", *CLASS_COLUMNS), "company_key")
        .join(_pivot_topics(descriptions), "company_key", "left")
        .join(broadcast(notes), "class_code", "left")
        .select(*_DESCRIPTIVE_COLUMNS, *CLASS_COLUMNS, *TOPICS.values(), "class_note")
    )


@table(
    company_details,
    companies_per_industry,
    write_options={"parquet.dictionary.page.size": 256 * 2**20},
)
def company_overview(details: DataFrame, peers: DataFrame) -> DataFrame:
    """Return the company details with the names of all companies in the same industry.

    The peer list grows with the industry and is repeated for each member, so it is joined last, after every
    other shuffle. The Parquet dictionary is sized to store it once instead of per row.
    """
    with_peers = skew_safe_join(
        details, peers.select("industry", "industry_companies"), ["industry"], "left"
    )
    return with_peers.select(
        *_DESCRIPTIVE_COLUMNS,
        *CLASS_COLUMNS,
        *TOPICS.values(),
        "industry_companies",
        "class_note",
    )
