"""Group similar documents using blocking keys. Shared by the Jaccard join and MinHash.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no further work.
2. Nodes are joined on their blocking keys. Keys with the same minimum `set_id` form one block, so a node
   belongs to only a few blocks regardless of how many keys it shares.
3. Large blocks are split into parts, and each pair of parts forms a tile. Every tile fits in one task, and
   every pair of nodes in the block is compared in exactly one tile.
4. Tiles are processed in two passes: bitmaps filter the candidates, then the exact Jaccard similarity is
   verified from the texts of the remaining nodes.
5. Each tile emits one row per node rather than per pair. Connected components over these rows give the groups.

Counting links requires all pairs in a block, but grouping does not. When only groups are needed, a large block is
first compared against a small sample of probe nodes. Members linked to the same component of probes form a cluster
and are not compared with each other. By the triangle inequality, any node linked to a cluster is within twice the
maximum Jaccard distance of one of its probes, so only those nodes are compared with the cluster. Large clusters of
near duplicates therefore take linear time, even when several share a block.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from issuerbook.llm.arrays import GOLDEN_GAMMA, Lists, sizes_to_bounds, mix64
from issuerbook.llm.corpus import IdFilter, select_with_identity
from issuerbook.llm.signature_tree import (
    Pairs,
    build_bitmaps,
    candidate_pairs,
    is_similar,
    intersection_sizes,
)
from issuerbook.llm.staging import stage
from issuerbook.llm.words import shingle_sets, iter_text_slices, make_text_udf
from issuerbook.operators.components import find_connected_components
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.reshape import union_by_name
from issuerbook.workspace import workspace

# Approximate limits on the number of nodes and bytes of text in each part of a block.
PART_NODES = 512
PART_BYTES = 4 << 20
# Clusters smaller than this fraction of a part are not worth moving to a separate block.
_MIN_CLUSTER_FRACTION = 0.25

_ROW_KEY = ["doc_id", "version"]
_SET_KEY = ["set_id", "set_check"]
_MEMBER_COLUMNS = ["block", *_ROW_KEY, "n_bytes", "copies", "is_open"]
_PROFILE_SCHEMA = "struct<n_shingles: bigint, set_id: bigint, set_check: bigint, keys: array<bigint>, bitmap: array<bigint>>"
_LINKS_SCHEMA = "doc_id bigint, root bigint, n_links bigint"
_PROBE_MATCHES_SCHEMA = (
    "block bigint, doc_id bigint, n_bytes int, root bigint, is_linked boolean"
)


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so float rounding cannot reject a similarity exactly equal to it."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    blocking_keys: Callable[[Lists], Lists],
    count_links: bool,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, plus `n_links` if `count_links` is set.

    `blocking_keys` returns the keys for each shingle set. Every similar pair that shares a key is found.
    """
    texts = select_with_identity(docs, "text").where(col("doc_id").isNotNull())
    profile = make_text_udf(
        partial(_build_profiles, shingle_words, blocking_keys), _PROFILE_SCHEMA
    )("text").alias("profile")
    with workspace() as work:
        profiled = texts.select(
            *_ROW_KEY, octet_length("text").alias("n_bytes"), profile
        )
        profiles = stage(profiled.select(*_ROW_KEY, "n_bytes", "profile.*"))
        largest_version = F.max(
            struct("n_shingles", *_SET_KEY, "version", "n_bytes")
        ).alias("fullest")
        documents = stage(
            profiles.groupBy("doc_id")
            .agg(largest_version)
            .select("doc_id", "fullest.*")
        )
        nodes = stage(
            documents.where(col("n_shingles") > 0)
            .groupBy(*_SET_KEY)
            .agg(
                F.min(struct(*_ROW_KEY, "n_bytes")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select(*_SET_KEY, "first.*", "copies")
        )
        members = (
            _build_blocks(profiles)
            .join(nodes, "set_id")
            .withColumn("is_open", lit(True))
        )
        members, probe_links = stage(members.select(_MEMBER_COLUMNS)), []
        if (
            not count_links
            and not (
                large_blocks := stage(_add_probes_to_large_blocks(members))
            ).isEmpty()
        ):
            probe_matches = _group_into_tiles(large_blocks, texts).applyInArrow(
                lambda tile: _match_probes(shingle_words, threshold, tile),
                _PROBE_MATCHES_SCHEMA,
            )
            members, assignments = _split_large_clusters(members, stage(probe_matches))
            probe_links.append(assignments)
        candidates = _group_into_tiles(
            members, profiles.select(*_ROW_KEY, "n_shingles", "bitmap")
        ).applyInArrow(lambda tile: _filter_candidates(threshold, tile), members.schema)
        links = _group_into_tiles(stage(candidates.distinct()), texts).applyInArrow(
            lambda tile: _verify_candidates(shingle_words, threshold, tile),
            _LINKS_SCHEMA,
        )
        groups = _assign_components(
            documents, nodes, union_by_name([stage(links), *probe_links])
        )
        return work.keep(stage(groups if count_links else groups.drop("n_links")))


def _build_blocks(profiles: DataFrame) -> DataFrame:
    """Return distinct (`set_id`, `block`) pairs for the blocking keys shared by more than one set."""
    keys = profiles.select("set_id", explode("keys").alias("key"))
    set_id_ranges = keys.groupBy("key").agg(
        F.min("set_id").alias("block"), F.max("set_id").alias("last")
    )
    shared_keys = stage(set_id_ranges.where(col("block") < col("last")).drop("last"))
    return (
        skew_safe_join(keys, shared_keys, ["key"]).select("set_id", "block").distinct()
    )


def _count_parts(condition: Column) -> Column:
    """Return an aggregate expression for the number of parts needed by the block members matching `condition`."""
    count = count_if(condition)
    total_bytes = F.sum(when(condition, col("n_bytes")))
    return least(count, ceil(greatest(count / PART_NODES, total_bytes / PART_BYTES)))


def _add_probes_to_large_blocks(members: DataFrame) -> DataFrame:
    """Return the members of multi-part blocks, duplicating about half a part per block as probes (`is_open`)."""
    large_blocks = (
        members.groupBy("block")
        .agg(_count_parts(lit(True)).alias("parts"))
        .where(col("parts") > 1)
    )
    is_probe = pmod(xxhash64("doc_id", "block"), 2 * col("parts")) == 0
    open_flags = explode(array_distinct(array(lit(False), is_probe)))
    return (
        skew_safe_join(members, large_blocks, ["block"])
        .withColumn("is_open", open_flags)
        .select(_MEMBER_COLUMNS)
    )


def _split_large_clusters(
    members: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Move each large cluster to its own block. Return the updated members and each moved node's cluster `root`.

    Only outside candidates are `is_open` there. Two clusters are compared in the block of the smaller root.
    """
    join_keys = ["block", "doc_id"]
    root = col("root")
    assigned_root = col("home")
    size_in_parts = greatest(F.count("*") / PART_NODES, F.sum("n_bytes") / PART_BYTES)
    sizes = (
        matches.where("is_linked")
        .groupBy("block", "root")
        .agg(size_in_parts.alias("parts"))
    )
    matches = stage(
        skew_safe_join(
            matches,
            sizes.where(col("parts") >= _MIN_CLUSTER_FRACTION),
            ["block", "root"],
            "left_semi",
        )
    )
    assignments = (
        matches.where("is_linked").groupBy(*join_keys).agg(F.min(root).alias("home"))
    )

    joined = members.join(assignments, join_keys, "left")
    moved = joined.join(matches.select(*join_keys, "root"), join_keys).where(
        assigned_root.isNull() | (root <= assigned_root)
    )
    moved = moved.withColumns(
        {"block": xxhash64("block", root), "is_open": ~root.eqNullSafe(assigned_root)}
    )
    members = union_by_name([joined.where(assigned_root.isNull()), moved]).select(
        _MEMBER_COLUMNS
    )
    return stage(members), assignments.select("doc_id", assigned_root.alias("root"))


def _group_into_tiles(members: DataFrame, payload: DataFrame) -> GroupedData:
    """Group member payloads by tile. `is_open` parts pair with closed parts, or with each other if none are closed."""
    is_open = col("is_open")
    n_open = col("n_open")
    n_closed = col("n_others")
    blocks = members.groupBy("block").agg(
        _count_parts(is_open).alias("n_open"), _count_parts(~is_open).alias("n_others")
    )
    doc_hash = xxhash64("doc_id")
    pairs_with_closed = is_open & (n_closed > 0)
    assignment = struct(
        "block",
        "is_open",
        when(is_open, pmod(doc_hash, n_open))
        .otherwise(n_open + pmod(doc_hash, n_closed))
        .alias("part"),
        when(pairs_with_closed, n_open).otherwise(0).alias("first_partner"),
        (n_open + when(pairs_with_closed, n_closed).otherwise(0) - 1).alias(
            "last_partner"
        ),
    )
    part_assignments = (
        skew_safe_join(members, blocks.where(n_open > 0), ["block"])
        .groupBy(*_ROW_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("n_bytes", "copies")),
            collect_list(assignment).alias("places"),
        )
    )
    return (
        IdFilter(members)
        .passing(payload)
        .dropDuplicates(_ROW_KEY)
        .join(part_assignments, _ROW_KEY)
        .select("*", col("places.block").alias("blocks"), inline("places"))
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .drop("places", "first_partner", "last_partner", "partner")
        .groupBy("block", "low", "high")
    )


def _assign_components(
    documents: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    edges = links.select(
        col("doc_id").alias("left"), col("root").alias("right")
    ).distinct()
    roots = find_connected_components(edges).withColumnRenamed("node", "doc_id")
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    set_components = (
        nodes.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            *_SET_KEY,
            coalesce("root", "doc_id").alias("root"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    return skew_safe_join(documents, set_components, _SET_KEY, "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _build_profiles(
    shingle_words: int, blocking_keys: Callable[[Lists], Lists], texts: pa.Array
) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    digest = [
        Lists(mix64(sets.values + salt), sets.bounds).sums().view(np.int64)
        for salt in (1, GOLDEN_GAMMA)
    ]
    columns = [
        sets.sizes,
        *digest,
        blocking_keys(sets).to_arrow(),
        build_bitmaps(sets).to_arrow(),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", *_SET_KEY, "keys", "bitmap"]
    )


def _split_tile_sides(tile: pa.Table) -> Pairs:
    parts = tile["part"].to_numpy()
    return tuple(
        np.flatnonzero(parts == tile[side][0].as_py()) for side in ("low", "high")
    )


def _filter_candidates(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return the tile's members that appear in at least one candidate pair."""
    pairs = candidate_pairs(
        Lists.from_arrow(tile["bitmap"]),
        tile["n_shingles"].to_numpy(),
        _split_tile_sides(tile),
        threshold,
    )
    return tile.select(_MEMBER_COLUMNS).take(
        np.flatnonzero(np.bincount(np.concatenate(pairs)))
    )


def _sets(tile: pa.Table, shingle_words: int) -> Lists:
    batches = [
        shingle_sets(texts, shingle_words)
        for chunk in tile["text"].chunks
        for texts in iter_text_slices(chunk)
    ]
    sizes = np.concatenate([batch.sizes for batch in batches])
    return Lists(
        np.concatenate([batch.values for batch in batches]), sizes_to_bounds(sizes)
    )


def _find_similar_pairs(sets: Lists, sides: Pairs, threshold: Fraction) -> Pairs:
    sizes = sets.sizes
    left, right = pairs = candidate_pairs(build_bitmaps(sets), sizes, sides, threshold)
    similar = is_similar(
        intersection_sizes(sets, pairs), sizes[left] + sizes[right], threshold
    )
    return left[similar], right[similar]


def _match_probes(shingle_words: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return a row per member and nearby probe component, with its `root` and whether the member `is_linked` to it.

    Only the first part of a block's probes is used, so that all of its tiles compute the same components.
    """
    sets, (probes, members) = _sets(tile, shingle_words), _split_tile_sides(tile)
    probes = probes[tile["part"].to_numpy()[probes] == 0]
    roots = _find_component_roots(
        tile["doc_id"].to_numpy(),
        _find_similar_pairs(sets, (probes, probes), threshold),
    )
    sizes = sets.sizes
    relaxed_threshold = max(2 * threshold - 1, Fraction(0))
    probe_idx, member_idx = pairs = candidate_pairs(
        build_bitmaps(sets), sizes, (probes, members), relaxed_threshold
    )
    overlap = intersection_sizes(sets, pairs)
    size_sum = sizes[probe_idx] + sizes[member_idx]
    columns = {
        "row": member_idx,
        "root": roots[probe_idx],
        "is_linked": is_similar(overlap, size_sum, threshold),
    }
    nearby_pairs = pa.table(columns).filter(
        is_similar(overlap, size_sum, relaxed_threshold)
    )
    matches = nearby_pairs.group_by(["row", "root"], use_threads=False).aggregate(
        [("is_linked", "any")]
    )
    matched_rows = tile.select(["block", "doc_id", "n_bytes"]).take(matches["row"])
    return matched_rows.append_column("root", matches["root"]).append_column(
        "is_linked", matches["is_linked_any"]
    )


def _verify_candidates(
    shingle_words: int, threshold: Fraction, tile: pa.Table
) -> pa.Table:
    """Verify pairs by exact Jaccard similarity. Return linked nodes with their tile-local root and link count."""
    left, right = pairs = _find_similar_pairs(
        _sets(tile, shingle_words), _split_tile_sides(tile), threshold
    )

    # A pair can appear in several blocks. Count its link only in the one with the lowest block ID.
    blocks = Lists.from_arrow(tile["blocks"])
    is_first_block = (
        intersection_sizes(
            blocks.where(blocks.values.view(np.int64) < tile["block"][0].as_py()), pairs
        )
        == 0
    )
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left[is_first_block], copies[right[is_first_block]])
    np.add.at(n_links, right[is_first_block], copies[left[is_first_block]])
    roots = _find_component_roots(ids, pairs)
    should_emit = (n_links > 0) | (roots < ids)
    return pa.table(
        {
            "doc_id": ids[should_emit],
            "root": roots[should_emit],
            "n_links": n_links[should_emit],
        }
    )


def _find_component_roots(ids: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Return the minimum ID in each node's connected component, using vectorized union-find."""
    sorted_ids = np.sort(ids)
    ranks = np.searchsorted(sorted_ids, ids)
    roots = np.arange(len(ids))
    edges = ranks[np.stack(pairs)]
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return sorted_ids[roots[ranks]]
