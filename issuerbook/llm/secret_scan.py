"""Detect credentials, using ownership counts to distinguish real leaks from copied examples.

A key published in a tutorial appears under many owners, while a real one appears only under the owner
who leaked it. Every candidate is therefore hashed, and the distinct owners and repositories per hash are
counted over the whole corpus. The scan outputs only hashes and positions, never plaintext secrets.
The implementation uses only built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from issuerbook.llm.corpus import left_join_facts, select_with_identity, row_identity
from issuerbook.llm.staging import stage
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.workspace import workspace

_ROW_KEY = ["doc_id", "version"]
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|123456|abcdef"


@dataclass(frozen=True)
class SecretKind:
    """A detection rule: the `value` regex directly after the `lead_in` regex. Neither may have a capturing group.

    Kinds marked `certain` are always reported. Others are reported only with a `live` verdict, since their
    patterns alone are prone to false positives. Texts that contain none of the `markers` are skipped.
    """

    name: str
    value: str
    lead_in: str = ""
    min_length: int = 1
    markers: tuple[str, ...] = ()
    certain: bool = False


SECRET_KINDS = (
    SecretKind(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead_in=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
        markers=(":", "="),
        certain=True,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", markers=("AKIA",), certain=True),
    SecretKind("hex", r"[0-9a-f]{24,}", certain=True),
    SecretKind(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|pypi-)[A-Za-z0-9_-]{20,}",
        lead_in=r"(?<![A-Za-z0-9])",
        markers=("_", "glpat-", "xox", "AIza", "pypi-"),
    ),
    SecretKind(
        "jwt",
        r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        lead_in=r"(?<![\w-])",
        markers=(".eyJ",),
    ),
    SecretKind(
        "bearer",
        r"[A-Za-z0-9+/_.=~-]{16,}",
        lead_in=r"(?:Bearer|Basic)\x20+",
        markers=("Bearer ", "Basic "),
    ),
    SecretKind(
        "url_password",
        r"[^\s/@]{6,}+(?=@)",
        lead_in=r"://[^\s/:@]++:",
        markers=("://",),
    ),
    SecretKind(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]{64,}",
        lead_in=r"PRIVATE KEY-----\s*+",
        markers=("PRIVATE KEY-----",),
    ),
)


def find_secrets(
    docs_df: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Add `secrets`: the findings in each text, with no length limit, sorted by start and then by `kinds` order.

    A finding has `kind`, `start` and `end` (0-based code point offsets, end exclusive, excluding the lead-in),
    `match_start` (where the lead-in begins), `sha256`, the distinct counts of `owners` and `repositories`
    for the value, and a `verdict`:

    - `example`: at least `min_example_owners` owners, or multiple owners and `min_example_repositories` repositories;
    - `placeholder`: otherwise, if it matches the placeholder pattern or has fewer than two character classes;
    - `live`: otherwise, if it has a single owner, in any number of repositories;
    - `shared`: all others.

    Each kind's matches are leftmost and non-overlapping. A text without findings gets an empty array. Null
    counts as a distinct owner, repository or `doc_id`. Duplicate rows get the same findings and count once.
    """
    ownership_cols = [
        _as_column(owner).cast("string").alias("owner"),
        _as_column(repository).cast("string").alias("repository"),
    ]
    with workspace() as work:
        matches_df = stage(
            _find_matches(select_with_identity(docs_df, "text", *ownership_cols), kinds)
        )
        findings_df = skew_safe_join(
            _with_offsets(matches_df), _compute_ownership_counts(matches_df), ["sha256"]
        )
        n_owners = col("owners")
        is_example = (n_owners >= min_example_owners) | (
            (n_owners > 1) & (col("repositories") >= min_example_repositories)
        )
        verdict = (
            when(is_example, "example")
            .when(~col("is_varied"), "placeholder")
            .when(n_owners == 1, "live")
        )
        is_certain = col("rank").isin(
            [rank for rank, kind in enumerate(kinds) if kind.certain]
        )
        kind_name = lit([kind.name for kind in kinds])[col("rank")].alias("kind")
        offset_cols = ["start", "end", "match_start"]
        finding = struct(
            kind_name, *offset_cols, "sha256", "owners", "repositories", "verdict"
        ).alias("finding")
        secrets_df = stage(
            findings_df.withColumn("verdict", verdict.otherwise("shared"))
            .where(is_certain | (col("verdict") == "live"))
            .groupBy(*_ROW_KEY)
            .agg(
                sort_array(collect_list(struct("start", "rank", finding)))[
                    "finding"
                ].alias("secrets")
            )
        )
        work.keep(secrets_df)
    return left_join_facts(docs_df, secrets_df, row_identity()).withColumn(
        "secrets", coalesce("secrets", array())
    )


def _as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _find_matches(texts_df: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    """Return one row per match. `advance` is its end minus the previous match's; values under `min_length` get no hash."""
    matches_by_kind = [
        _match_kind(kind, rank, col("text")) for rank, kind in enumerate(kinds)
    ]
    matches_df = texts_df.select(
        *_ROW_KEY,
        "owner",
        "repository",
        inline(flatten(array_compact(array(*matches_by_kind)))),
    )
    value = col("value")
    meets_min_length = (
        length(value) >= lit([kind.min_length for kind in kinds])[col("rank")]
    )
    n_char_classes = sum(
        value.rlike(char_class).cast("int")
        for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return matches_df.withColumns(
        {
            "length": length(value),
            "sha256": when(meets_min_length, sha2(value, 256)),
            "is_varied": (n_char_classes >= 2) & ~value.rlike(_PLACEHOLDER_PATTERN),
        }
    ).drop("value")


def _match_kind(kind: SecretKind, rank: int, text: Column) -> Column:
    """Extract one kind's matches. Spark cannot return all match offsets, so they are derived from gap and match lengths."""
    pattern = f"({kind.lead_in})({kind.value})"
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, lit(pattern), 1).alias("lead_in"),
        regexp_extract_all(text, lit(pattern), 2).alias("value"),
    )

    def to_match_struct(part: Column, ordinal: Column) -> Column:
        size = length(part["lead_in"]) + length(part["value"])
        advance = length(part["gap"]) + size
        fields = {
            "rank": lit(rank),
            "ordinal": ordinal,
            "advance": advance,
            "size": size,
            "value": part["value"],
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    has_marker = reduce(or_, map(text.contains, kind.markers or ("",)))
    return when(
        has_marker & text.rlike(pattern),
        transform(
            F.filter(parts, lambda part: part["value"].isNotNull()), to_match_struct
        ),
    )


def _with_offsets(matches_df: DataFrame) -> DataFrame:
    """Return each text's distinct hashed matches with `start`, `end` and `match_start` offsets."""
    cumulative_window = (
        Window.partitionBy(*_ROW_KEY, "rank")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_df = (
        matches_df.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
    )
    start_cols = {
        "start": col("end") - col("length"),
        "match_start": col("end") - col("size"),
    }
    return with_end_df.where(col("sha256").isNotNull()).withColumns(start_cols)


def _compute_ownership_counts(matches_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per hash. Each step aggregates map-side to avoid skew from hot keys."""
    ownership_df = (
        matches_df.where(col("sha256").isNotNull())
        .select("sha256", "owner", "repository")
        .distinct()
    )
    per_owner_df = ownership_df.groupBy("sha256", "owner").agg(
        count("*").alias("repositories")
    )
    return per_owner_df.groupBy("sha256").agg(
        count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
