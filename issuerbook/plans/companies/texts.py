"""Scraped company text: explanations, profiles and descriptions by topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, length, posexplode, split, when

from issuerbook.functions.text import after_first, remove_substrings, replace, trim
from issuerbook.operators.newest import PROVENANCE_COLUMNS, get_latest_records
from issuerbook.plans.companies.listings import join_company_key, listing_master
from issuerbook.plans.table import COMPANY_CODE, Table, company_table, history, table
from issuerbook.sources.landing import COMPANY_TEXTS
from issuerbook.sources.layout import BY_COMPANY

BULLET = "▷"
# Korean for "The company", which starts nearly every sentence of an explanation.
_SUBJECT_PHRASE = "동사는"
# Topics formatted as bullet lists, and their table name prefixes.
PRODUCTS = "주요제품"
RAW_MATERIALS = "원재료"
_LIST_TOPICS = {PRODUCTS: "product", RAW_MATERIALS: "raw_material"}


@table(COMPANY_TEXTS)
def delivered_explanations(texts: DataFrame) -> DataFrame:
    """Return explanations with the boilerplate subject phrase removed."""
    explanation = trim(remove_substrings("content", _SUBJECT_PHRASE)).alias(
        "explanation"
    )
    return texts.where(col("feed") == "explanation").select(
        "code", explanation, *PROVENANCE_COLUMNS
    )


@history(delivered_explanations, listing_master)
def company_explanations(explanations: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the latest explanation for each listed company, even if it is empty."""
    return join_company_key(get_latest_records(explanations, ["code"]), listing)


@table(COMPANY_TEXTS)
def delivered_profiles(texts: DataFrame) -> DataFrame:
    """Trim profiles and coalesce both markets' sectors into one column, falling back to the vendor's sector."""
    sector_without_prefix = after_first(trim(coalesce("kse", "kosdaq")), " ")
    return texts.where(col("feed") == "profile").select(
        "code",
        trim("as_of_text").alias("as_of_text"),
        trim("label").alias("headline"),
        trim("content").alias("summary"),
        coalesce(sector_without_prefix, trim("fics")).alias("exchange_sector"),
        trim("fics").alias("fics"),
        *PROVENANCE_COLUMNS,
    )


@history(delivered_profiles, listing_master)
def company_profiles(profiles: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the latest profile for each listed company, without filling nulls from older records."""
    return join_company_key(get_latest_records(profiles, ["code"]), listing)


@table(COMPANY_TEXTS)
def delivered_descriptions(texts: DataFrame) -> DataFrame:
    """Format descriptions with each bullet on its own line.

    If any markers are followed by a space, only those count as bullets; the rest are treated as text.
    """
    content = col("content")
    spaced_bullet = f"{BULLET} "
    formatted_content = (
        when(
            content.contains(spaced_bullet),
            trim(replace(content, spaced_bullet, f"\n{spaced_bullet}")),
        )
        .when(
            content.contains(BULLET),
            trim(replace(content, BULLET, f"\n{spaced_bullet}")),
        )
        .otherwise(content)
    )
    descriptions = texts.where(
        (col("feed") == "description") & col("label").isNotNull()
    )
    return descriptions.select(
        "label",
        "code",
        formatted_content.alias("content"),
        "as_of_text",
        *PROVENANCE_COLUMNS,
    )


@history(delivered_descriptions, listing_master)
def company_descriptions(descriptions: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the latest description for each listed company and topic."""
    return join_company_key(
        get_latest_records(descriptions, ["code", "label"]), listing
    )


@company_table(company_descriptions, listing_master)
def description_pieces(descriptions: DataFrame, listing: DataFrame) -> DataFrame:
    """Explode product and raw-material descriptions to one row per bullet, dropping fragments under two characters."""
    bullet_lists = descriptions.where(col("label").isin(*_LIST_TOPICS)).join(
        listing.select("code", "name"), "code"
    )
    pieces = bullet_lists.select(
        "*", posexplode(split("content", BULLET)).alias("piece_no", "piece")
    )
    return pieces.where(length("piece") >= 2).select(
        "company_key",
        "label",
        "piece_no",
        "code",
        "name",
        "as_of_text",
        trim("piece").alias("piece"),
    )


@company_table(description_pieces)
def description_details(pieces: DataFrame) -> DataFrame:
    """Split each bullet into a name and detail at the first colon, falling back to the first opening parenthesis."""
    piece = col("piece")
    parts = when(piece.contains(":"), split(piece, ":", 2)).otherwise(
        split(piece, r"\(", 2)
    )
    valid_pieces = pieces.where(length(parts[0]) >= 2)
    return valid_pieces.withColumns(
        {"item_name": trim(parts[0]), "detail": trim(get(parts, 1))}
    ).drop("piece")


def _build_topic_tables(source: Table, suffix: str) -> list[Table]:
    def build_topic_table(topic: str) -> Table:
        name = f"{_LIST_TOPICS[topic]}_{suffix}"
        return Table(
            name,
            lambda df: df.where(col("label") == topic),
            (source,),
            COMPANY_CODE,
            BY_COMPANY,
        )

    return [build_topic_table(topic) for topic in _LIST_TOPICS]


# Products and raw materials are stored in separate tables.
PIECE_TABLES = _build_topic_tables(description_pieces, "pieces")
DETAIL_TABLES = _build_topic_tables(description_details, "details")
