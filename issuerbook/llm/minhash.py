"""MinHash fingerprints (Broder, 1997) and near-duplicate detection using LSH banding.

Each position in a signature is the minimum value of one hash function over the text's shingles.
The hash functions are `(a * x + b) mod 2^64 >> 32`, a strongly universal family (Dietzfelbinger, 1996).
The fraction of matching positions in two signatures approximates the Jaccard similarity of their sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    zip_with,
)

from issuerbook.llm.arrays import Lists, sizes_to_bounds, mix64, random_odd
from issuerbook.llm.corpus import left_join_facts
from issuerbook.llm.linking import as_fraction, find_similarity_components
from issuerbook.llm.words import shingle_sets, make_text_udf

# Number of hexadecimal digits that encode each 32-bit position in a fingerprint.
_DIGITS = 8
_EMPTY_MINHASH = 0xFFFFFFFF


def fingerprint(
    text: Column | str, permutations: int = 128, shingle_words: int = 5, seed: int = 0
) -> Column:
    """Return the MinHash signature of the full text as a hexadecimal string.

    Shingles are n-grams of `shingle_words` words, ASCII-lowercased; a shorter text yields a single shingle.
    Identical texts have identical fingerprints. Null, empty and blank texts share a sentinel that no other text has.
    """

    def compute_hex_signatures(texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(
            shingle_sets(texts, shingle_words), permutations, seed
        ).astype(">u4")
        return pa.array(
            [signature.tobytes().hex() for signature in signatures], pa.string()
        )

    return make_text_udf(compute_hex_signatures, "string")(text)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching positions in two fingerprints."""
    positions = (
        regexp_extract_all(side, lit(f".{{{_DIGITS}}}"), 0) for side in (left, right)
    )
    n_matches = array_size(
        array_remove(zip_with(*positions, lambda x, y: x == y), False)
    )
    return n_matches * _DIGITS / octet_length(left)


def minhash_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.995,
    permutations: int = 128,
    shingle_words: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Group near duplicates: documents that share an LSH band and whose exact Jaccard similarity meets `threshold`.

    A pair exactly at the threshold is found with probability at least `recall`, which rises with similarity. There
    are no false positives. Adds `n_shingles` and `component_id`, the minimum `doc_id` in the connected component.
    Null or blank texts have no links. Rows that share a `doc_id` are treated as one document, represented by the
    text with the most shingles. Rows with a null `doc_id` are not compared and get nulls in the added columns.
    """
    fraction = as_fraction(threshold)
    key_fn = partial(
        _band_keys, permutations, band_width(permutations, threshold, recall), seed
    )
    return left_join_facts(
        docs,
        find_similarity_components(
            docs, shingle_words, fraction, key_fn, count_links=False
        ),
        {"doc_id": col("doc_id")},
    )


def band_width(permutations: int, threshold: float, recall: float) -> int:
    """Return the largest number of positions per band that achieves `recall` for a pair at the threshold."""
    for width in range(permutations, 0, -1):
        if 1 - (1 - threshold**width) ** (permutations // width) >= recall:
            return width
    raise ValueError(
        f"{permutations} permutations are too few for a recall of {recall} at {threshold}"
    )


def compute_signatures(sets: Lists, permutations: int, seed: int) -> np.ndarray:
    """Return the signature matrix, with one row of 32-bit MinHash values per set."""
    shingles = sets.values & 0xFFFFFFFF
    is_nonempty = sets.sizes > 0
    starts = sets.bounds[:-1][is_nonempty]
    hashes = np.empty_like(shingles)
    min_hashes = np.empty((permutations, len(starts)), np.uint64)
    for position, (multiplier, offset) in enumerate(random_odd(seed, permutations, 2)):
        np.multiply(shingles, multiplier, out=hashes)
        hashes += offset
        np.minimum.reduceat(hashes, starts, out=min_hashes[position])
    signatures = np.full((len(is_nonempty), permutations), _EMPTY_MINHASH, np.uint64)
    signatures[is_nonempty] = min_hashes.T >> 32
    return signatures


def _band_keys(permutations: int, width: int, seed: int, sets: Lists) -> Lists:
    n_bands = permutations // width
    is_nonempty = sets.sizes > 0
    bands = compute_signatures(sets, n_bands * width, seed)[is_nonempty].reshape(
        -1, n_bands, width
    )
    keys = mix64(bands + random_odd(seed + 1, n_bands, width)).sum(axis=2)
    return Lists(keys.ravel(), sizes_to_bounds(is_nonempty * n_bands))
