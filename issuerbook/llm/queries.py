"""Report queries that run each operator with its production settings on the tables in a directory.

The directory contains `documents.parquet` (doc_id, text, source) and, for the reports that need them,
`labels.parquet` (doc_id, toxic) and `benchmark.parquet` (item_id, text). Each report has one row per
document, with digests in place of long texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from issuerbook.llm import (
    decontamination,
    fill_in_middle,
    jaccard_join,
    licenses,
    mixing,
    secret_scan,
    sharding,
    substrings,
    suffix_dedup,
    toxicity,
)
from issuerbook.llm.words import normalize_whitespace
from issuerbook.session import scratch_path

N_SHARDS = 40
WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in 13-word windows seen in earlier documents, and hash the remaining text."""
    deduped_df = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, treating sources as owners and documents as repositories.

    For kinds marked `certain`, the span covers the full match, so an assignment starts at its keyword.
    """
    secrets_df = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), owner="source", repository="doc_id"
    )
    certain_kinds = [kind.name for kind in secret_scan.SECRET_KINDS if kind.certain]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_sortable_span(secret: Column) -> Column:
        start = when(
            secret["kind"].isin(certain_kinds), secret["match_start"]
        ).otherwise(secret["start"])
        rank = array_position(
            lit([kind.name for kind in secret_scan.SECRET_KINDS]), secret["kind"]
        )
        text = concat_ws(":", secret["kind"], start, secret["end"])
        return struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["text"], ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, allowing edits to up to 20% of an item's words."""
    leaks_df = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_min("leaks.edits").alias("fewest_edits"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document using a SentencePiece model's vocabulary, by default the model in `TOKENIZER_DIR`."""
    # Import lazily because no other report needs the tokenizer libraries.
    from issuerbook.llm import token_counts

    if not (model_path or "TOKENIZER_DIR" in os.environ):
        raise ValueError(
            f"name a SentencePiece model, or set TOKENIZER_DIR to a folder that holds {TOKENIZER_FILE}"
        )
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = token_counts.Vocabulary.from_sentencepiece(model_path)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.9 on 3-word shingles."""
    grouped_df = jaccard_join.jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id")


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the shuffled shards to `output_dir` (a scratch directory by default) and return their manifest."""
    sharded_df = sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.write_shards(
        sharded_df, output_dir or scratch_path(spark, "shards")
    ).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The `base` columns cover phrase matches, even those a fuller match suppresses."""
    licenses_df = licenses.detect_licenses(read_table(spark, data_dir, "documents"))
    phrase_matches = F.filter(
        "detections", lambda detection: detection["form"] == "phrase"
    )
    return licenses_df.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(phrase_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(phrase_matches["label"], "licenses")), ","
        ).alias("labels"),
        greatest(
            "score", when(size(phrase_matches) > 0, licenses.CONFIDENCE["hint"])
        ).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mix(
        docs_df, mixing.cyclic_weights(docs_df, WEIGHT_CYCLE), BUDGET_SHARE, MAX_EPOCHS
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return toxicity.score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("offending").cast("long").alias("n_offending"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans covered by 50-byte substrings seen in earlier documents, and hash the remainder."""
    deduped_df = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text at two line boundaries, and hash its fill-in-the-middle form and the text restored from it."""
    docs_df = read_table(spark, data_dir, "documents")
    return fill_in_middle.fill_in_middle(
        docs_df, seed=7, percent=100, spm_percent=50
    ).select(
        "doc_id",
        col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore_text(), 256).alias("restored_sha256"),
    )
