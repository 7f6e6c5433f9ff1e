"""Exact top-k Jaccard set similarity that avoids an all-pairs join on high-degree members.

Members that belong to exactly the same sets, such as the contributors shared by a fork family, are first merged into
one weighted member. A member of at most ``hub_degree`` sets generates its few pairs directly. A *hub*, a member of more
sets than that, would generate a quadratic number of pairs, nearly all of which can be pruned:

Sort each set's hubs by descending degree and take the last hub that two sets share. All their common hubs
lie in the prefix (the ``trail`` column) ending at that hub. Sets with the same prefix therefore have equal overlap
with any set whose last shared hub ends that prefix, and the smallest of them are the most similar. So only the
``top_k + 1`` smallest sets per prefix need to be kept as candidates. The highest-degree hub has one prefix,
the next at most two, and so on. The weights of two prefixes also bound the overlap, so a candidate is pruned
if it cannot reach the lower bound on a set's top-k similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    xxhash64,
)

from forgelake.operators.joins import lookup_join, matching_rows
from forgelake.operators.ranking import top_per_group
from forgelake.sources.scratch import materialize

HUB_DEGREE = 32

# Approximate number of sets per salt bucket (`lane`). Salting spreads a hub's candidate join across tasks.
_SETS_PER_LANE = 4096

_PAIR_COLUMNS = ["set_id", "other_id", "size", "other_size"]


def most_similar_sets(
    memberships: DataFrame, top_k: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Find the ``top_k`` most similar sets for each set, given distinct (``set_id``, ``member``) rows.

    Returns ``set_id``, ``position``, ``other_id``, both sizes, the number of ``shared`` members and
    ``jaccard``. Disjoint sets are never paired, and ties are broken by ascending ``other_id``.
    """
    return _top_k_by_jaccard(candidate_pairs(memberships, top_k, hub_degree), top_k)


def candidate_pairs(
    memberships: DataFrame, top_k: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Generate candidate pairs that include each set's ``top_k`` matches, with their ``shared`` member counts."""
    links = _weighted_links(memberships)
    non_hubs = links.filter(col("degree") <= hub_degree)
    hubs = links.filter(col("degree") > hub_degree)
    overlaps = _join_partners(non_hubs, non_hubs, ["member"]).selectExpr(
        *_PAIR_COLUMNS, "weight AS shared"
    )
    if not hubs.isEmpty():
        # A hub match only makes a pair a candidate. All its shared hubs are then counted in one pass.
        hub_pairs = _hub_candidates(hubs, top_k).selectExpr(*_PAIR_COLUMNS, "0L")
        candidates = materialize(
            _sum_shared_per_pair(overlaps.union(hub_pairs)), "candidates"
        )
        overlaps = candidates.union(_shared_hubs(candidates, hubs))
    return _sum_shared_per_pair(overlaps)


def _weighted_links(memberships: DataFrame) -> DataFrame:
    """Return memberships that connect sets, merging members with identical sets into one hashed, weighted member."""
    sizes = memberships.groupBy("set_id").agg(count("*").alias("size"))
    digest = bit_xor(xxhash64("set_id")).alias("digest")
    digests = memberships.groupBy("member").agg(count("*").alias("degree"), digest)
    shared_links = lookup_join(
        memberships, digests.filter("degree > 1"), ["member"], "inner"
    )
    merged = shared_links.groupBy(
        "set_id", col("digest").alias("member"), "degree"
    ).agg(count("*").alias("weight"))
    return materialize(lookup_join(merged, sizes, ["set_id"]), "memberships")


def _join_partners(
    links: DataFrame, other_links: DataFrame, keys: list[str], *extra_exprs: str
) -> DataFrame:
    """Join ``links`` to ``other_links`` on ``keys``, excluding pairs of a set with itself."""
    renamed = other_links.selectExpr(
        *keys, "set_id AS other_id", "size AS other_size", *extra_exprs
    )
    return links.join(renamed, keys).filter("set_id != other_id")


def _sum_shared_per_pair(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _with_jaccard(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("jaccard", expr("shared / (size + other_size - shared)"))


def _top_k_by_jaccard(pairs: DataFrame, top_k: int) -> DataFrame:
    return top_per_group(
        _with_jaccard(pairs), ["set_id"], [desc("jaccard"), "other_id"], top_k
    )


def _hub_candidates(hubs: DataFrame, top_k: int) -> DataFrame:
    """Pair each set with the smallest sets per prefix at each of its hubs, pruning pairs that cannot reach its top k.

    ``trail`` is a hash of the hubs in a prefix, and ``reach`` is their total weight. Sets with the same prefix share at
    least that weight, which gives each set a lower bound (``assured``) on the similarity of its ``top_k`` matches.
    """
    window = Window.partitionBy("set_id").orderBy(desc("degree"), "member")
    prefix_cols = {
        "trail": bit_xor(xxhash64("member")).over(window),
        "reach": F.sum("weight").over(window),
    }
    hubs = materialize(hubs.withColumns(prefix_cols), "trails")
    candidates = materialize(
        top_per_group(hubs, ["trail"], ["size", "set_id"], top_k + 1), "offers"
    )

    cutoff_sizes = candidates.filter(col("position") > top_k).selectExpr(
        "trail", "size AS other_size"
    )
    prefix_bounds = _with_jaccard(
        lookup_join(hubs, cutoff_sizes, ["trail"]).withColumn("shared", col("reach"))
    )
    lower_bound = coalesce(
        F.max("jaccard").over(Window.partitionBy("set_id")), lit(0.0)
    )
    num_salts_sql = f"degree div {_SETS_PER_LANE} + 1"
    salt = expr(f"pmod(xxhash64(set_id), {num_salts_sql}) AS lane")
    salted_links = prefix_bounds.select(
        *hubs.columns, lower_bound.alias("assured"), salt
    )
    replicated_candidates = candidates.withColumn(
        "lane", expr(f"explode(sequence(0L, {num_salts_sql} - 1))")
    )
    pairs = _join_partners(
        salted_links, replicated_candidates, ["member", "lane"], "reach AS other_reach"
    )
    return _with_jaccard(
        pairs.withColumn("shared", least("reach", "other_reach"))
    ).filter("jaccard >= assured")


def _shared_hubs(candidates: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return one row per candidate pair and shared hub by looking up the smaller set's hubs in the larger set."""
    ordered_pairs = candidates.selectExpr(
        "*",
        "if(size <= other_size, set_id, other_id) AS smaller",
        "if(size <= other_size, other_id, set_id) AS larger",
    )
    probes = ordered_pairs.join(
        hubs.selectExpr("set_id AS smaller", "member", "weight"), "smaller"
    )
    matches = matching_rows(
        probes, hubs.selectExpr("set_id AS larger", "member"), ["larger", "member"]
    )
    return matches.selectExpr(*_PAIR_COLUMNS, "weight AS shared")
