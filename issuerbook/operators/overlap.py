"""Find groups connected through shared members, without an all-pairs comparison.

Two groups are linked if the Jaccard similarity of their members is at least 1 / `ratio`. Counting shared
members pairwise is cheap for a member of few groups, but quadratic for a *hub*, a member of many.
Hubs are therefore handled separately, with exact results:

Take two linked groups that share only hubs, and the least frequent of those hubs. Their overlap lies in
their *suffixes*: their hubs that are at least as frequent. Among that hub's groups with the same suffix, the
smallest is linked to every group that any of them is linked to in this way. Comparing each group with the
smallest group of every suffix therefore finds a path wherever there is a link. The most frequent hub has
a single suffix, however many groups it is in.

When groups have many hubs, nearly every suffix is distinct. Each group is then first compared with a few
sampled groups (probes) per hub. Groups that this connects to the hub's largest component are marked *settled*
and are no longer compared with each other. Probing continues while it halves the remaining pairs, so a dense
component takes roughly linear work. Only groups that share their less frequent hubs but remain disconnected
are compared pairwise.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from issuerbook.operators.components import find_connected_components
from issuerbook.operators.lookup import skew_safe_join
from issuerbook.operators.reshape import union_by_name
from issuerbook.workspace import staged, tidy

HUB_DEGREE = 32
_PROBES_PER_HUB = 4


@tidy
def spanning_links(
    members: DataFrame, ratio: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return enough `(left, right)` links to span every connected component, given distinct `(group, member)` rows.

    `hub_degree` affects performance only, never connectivity. `members` is scanned more than once.
    """
    sizes = members.groupBy("group").agg(count("*").alias("size"))
    degrees = (
        members.groupBy("member")
        .agg(count("*").alias("degree"))
        .where(col("degree") > 1)
    )
    shared_members = staged(
        skew_safe_join(skew_safe_join(members, degrees, ["member"]), sizes, ["group"])
    )
    hubs = shared_members.where(col("degree") > hub_degree)

    pairs = _non_hub_pairs(shared_members.where(col("degree") <= hub_degree), ratio)
    if hubs.isEmpty():
        return _filter_links(pairs, ratio)

    suffixes = staged(_build_suffixes(hubs, ratio))
    probe_links = []
    max_avg_partners = math.inf
    while (
        hub_degree
        < (avg_partners := _avg_partners_per_suffix(suffixes))
        <= max_avg_partners
    ):
        probe_links.append(
            staged(
                _verify_candidates(
                    _probe_candidates(suffixes, ratio, seed=len(probe_links)),
                    hubs,
                    ratio,
                )
            )
        )
        suffixes = staged(
            _mark_settled(
                suffixes, find_connected_components(union_by_name(probe_links))
            )
        )
        max_avg_partners = avg_partners / 2
    return union_by_name(
        [
            *probe_links,
            _verify_candidates(
                pairs.unionByName(_hub_candidates(suffixes, ratio)), hubs, ratio
            ),
        ]
    )


def _group_with_size() -> Column:
    """Return a `(size, group)` struct. In a pair, `left` is the smaller by this ordering."""
    return struct("size", "group")


def _meets_overlap_threshold(overlap: Column, ratio: int) -> Column:
    return ratio * overlap >= col("left.size") + col("right.size") - overlap


def _sum_overlaps(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("left", "right").agg(F.sum("overlap").alias("overlap"))


def _filter_links(pairs: DataFrame, ratio: int) -> DataFrame:
    linked = _sum_overlaps(pairs).where(_meets_overlap_threshold(col("overlap"), ratio))
    return linked.select(
        col("left.group").alias("left"), col("right.group").alias("right")
    )


def _verify_candidates(candidates: DataFrame, hubs: DataFrame, ratio: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold once their shared hubs are added to `overlap`."""
    pairs = staged(_sum_overlaps(candidates))
    return _filter_links(pairs.unionByName(_shared_hubs(pairs, hubs)), ratio)


def _non_hub_pairs(memberships: DataFrame, ratio: int) -> DataFrame:
    """Return one row per member shared by two groups of compatible size. `memberships` must exclude hubs."""
    left, right = (
        memberships.select("member", _group_with_size().alias(side))
        for side in ("left", "right")
    )
    is_compatible = (col("left") < col("right")) & _meets_overlap_threshold(
        col("left.size"), ratio
    )
    return (
        left.join(right, "member")
        .where(is_compatible)
        .select("left", "right", lit(1).alias("overlap"))
    )


def _build_suffixes(hubs: DataFrame, ratio: int) -> DataFrame:
    """Build each group's suffix from each hub, if long enough for a link. Each group starts as its own component (`family`)."""
    suffix_window = Window.partitionBy("group").orderBy(desc("degree"))
    return hubs.select(
        "member",
        _group_with_size().alias("owner"),
        count("*").over(suffix_window).alias("length"),
        bit_xor(xxhash64("member")).over(suffix_window).alias("digest"),
        col("group").alias("family"),
        lit(False).alias("is_settled"),
    ).where(ratio * col("length") >= col("owner.size"))


def _mark_settled(suffixes: DataFrame, components: DataFrame) -> DataFrame:
    """Update each suffix's component (`family`) and mark those in each hub's largest component as settled."""
    with_component = suffixes.join(
        components, col("owner.group") == col("node"), "left"
    )
    with_component = with_component.withColumn("family", coalesce("root", "family"))
    component_sizes = with_component.groupBy("member", "family").count()
    largest = component_sizes.groupBy("member").agg(
        F.max(struct("count", "family"))["family"].alias("largest")
    )
    marked = skew_safe_join(with_component, largest, ["member"]).withColumn(
        "is_settled", col("family") == col("largest")
    )
    return marked.select(suffixes.columns)


def _partner_struct() -> Column:
    return struct("owner", "length", "family", "is_settled").alias("partner")


def _distinct_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return each hub's distinct suffixes, with the smallest group as `partner` and `open` and `settled` group counts."""
    return suffixes.groupBy("member", "digest", "length").agg(
        F.min(_partner_struct()).alias("partner"),
        count_if(~col("is_settled")).alias("open"),
        count_if("is_settled").alias("settled"),
    )


def _avg_partners_per_suffix(suffixes: DataFrame) -> float:
    """Return the average number of partners a suffix would join to in `_hub_candidates`, without generating the pairs."""
    n_open, n_settled = (F.sum(name).cast("double") for name in ("open", "settled"))
    n_pairs = n_open * count("*") + n_settled * count_if(~col("partner.is_settled"))
    hub_stats = (
        _distinct_suffixes(suffixes)
        .groupBy("member")
        .agg(n_pairs.alias("meetings"), (n_open + n_settled).alias("tails"))
    )
    return hub_stats.agg(F.sum("meetings") / F.sum("tails")).first()[0] or 0


def _probe_candidates(suffixes: DataFrame, ratio: int, seed: int) -> DataFrame:
    """Pair each unsettled group of a hub with a seeded sample of that hub's groups, preferring settled ones."""
    sample_hash = xxhash64(lit(seed), "member", "owner")
    probe = F.min(
        struct(
            (~col("is_settled")).alias("is_open"),
            sample_hash.alias("draw"),
            _partner_struct(),
        )
    )["partner"]
    probes = suffixes.groupBy(
        "member", pmod(sample_hash, lit(_PROBES_PER_HUB)).alias("slot")
    ).agg(probe.alias("partner"))
    return _filter_feasible_pairs(
        skew_safe_join(suffixes.where(~col("is_settled")), probes, ["member"]), ratio
    )


def _hub_candidates(suffixes: DataFrame, ratio: int) -> DataFrame:
    """Pair each group of a hub with the smallest group of each of that hub's suffixes, unless both are settled."""
    partners = _distinct_suffixes(suffixes).select(
        "member", "partner", col("partner.is_settled").alias("meets")
    )
    keyed_suffixes = suffixes.withColumn(
        "meets", explode(array_distinct(array(lit(False), ~col("is_settled"))))
    )
    return _filter_feasible_pairs(
        skew_safe_join(keyed_suffixes, partners, ["member", "meets"]), ratio
    )


def _filter_feasible_pairs(candidates: DataFrame, ratio: int) -> DataFrame:
    """Keep the pairs whose `partner` is in another component and whose suffixes are both long enough for a link."""
    owners = col("owner"), col("partner.owner")
    pairs = candidates.withColumns({"left": least(*owners), "right": greatest(*owners)})
    is_feasible = (col("family") != col("partner.family")) & _meets_overlap_threshold(
        least("length", "partner.length"), ratio
    )
    return pairs.where(is_feasible).select("left", "right", lit(0).alias("overlap"))


def _shared_hubs(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return one row per hub shared by the two groups of a pair."""
    left, right = (
        hubs.select("member", _group_with_size().alias(side))
        for side in ("left", "right")
    )
    shared = skew_safe_join(
        skew_safe_join(pairs, left, ["left"]), right, ["right", "member"], "left_semi"
    )
    return shared.select("left", "right", lit(1).alias("overlap"))
