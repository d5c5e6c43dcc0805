"""Synthetic corpus generators, reference implementations and shared test helpers."""

import random
from collections.abc import Iterable
from fractions import Fraction
from importlib.resources import files
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, source string"
# Output and intermediate column names used by the operators, plus one name that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "version anchor position start end rank count size length bucket draw record copy origin weight node root "
    "block keys label score shard slot repeats secrets licenses leaks n_words n_tokens others odd.name "
    "runs period octave words spans kept key bytes part form output index n_lines"
).split()


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], SCHEMA)


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("mine") for name in COLLIDING_COLUMN_NAMES})


def assert_other_columns_preserved(rows: list, result_columns: Iterable[str]) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(COLLIDING_COLUMN_NAMES) - set(result_columns)
    )


def generate_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = [f"new{rng.randrange(10**9)}"] * n_inserted
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_near_duplicate_texts(rng: random.Random, n_originals: int) -> list[str]:
    """Generate texts of varying length, each with variants ranging from exact duplicates to heavily edited."""
    originals = [
        generate_random_text(rng, int(8 * 1.2 ** rng.randrange(22)))
        for _ in range(n_originals)
    ]
    return [
        edited(rng, text, n_edits)
        for text in originals
        for n_edits in (0, 0, 1, 1, 2, 3, 5, 7)
    ]


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_similar_pairs(
    texts: dict[int, str], shingle_size: int, threshold: Fraction
) -> set[tuple[int, int]]:
    doc_shingles, (numerator, denominator) = [
        (doc_id, get_shingles(texts[doc_id], shingle_size)) for doc_id in sorted(texts)
    ], threshold.as_integer_ratio()
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(doc_shingles, 2)
        if (overlap := len(left & right))
        and overlap * denominator >= (len(left) + len(right) - overlap) * numerator
    }


def find_components_brute_force(
    texts: dict[int, str], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, n_links)` for each document, sorted by `doc_id`."""
    neighbors = {doc_id: set() for doc_id in texts}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in find_similar_pairs(texts, shingle_size, threshold):
        neighbors[left_id].add(right_id)
        neighbors[right_id].add(left_id)
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(get_shingles(texts[doc_id], shingle_size)),
            min(components[doc_id]),
            len(neighbors[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def run_reference_sql(query_name: str, data_dir) -> list[tuple]:
    """Run a packaged SQL query in DuckDB on the documents in `data_dir` and return the rows sorted by `doc_id`."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return (
        connection.sql(
            (files("issuerbook.llm") / "sql" / f"{query_name}.sql").read_text()
        )
        .order("doc_id")
        .fetchall()
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=lambda row: row[0]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
