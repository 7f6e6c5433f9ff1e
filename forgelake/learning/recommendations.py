"""Recommend repositories using a block model of all user-repository interactions.

Repositories are grouped by network community, by owner, and into one global group. A user chooses a group in
proportion to their interactions with it, then a repository within the group in proportion to its contributor count.
A repository's score is the maximum probability across its groups.

Every repository is eligible. The ranking within a group is the same for all users, so a user's top unseen repositories
can be looked up in the rankings of their groups. The result is the exact top-k under the model, and the cost scales
with the number of interactions rather than users times repositories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    when,
)

from forgelake.functions.dates import to_utc_date
from forgelake.functions.text import parse_repo_owner
from forgelake.learning.outcome import PredictionResult
from forgelake.network.communities import find_communities
from forgelake.network.graph import Graph
from forgelake.operators.joins import lookup_join, matching_rows
from forgelake.operators.ranking import top_per_group, with_row_numbers
from forgelake.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5

# Prior probability that a user chooses from each group type.
GROUP_WEIGHTS = {"community": 0.45, "owner": 0.1, "everything": 0.45}

_INTERACTION_KEYS = ["login", "repo_id"]
_GROUP_KEYS = ["kind", "group_id"]


def recommend(
    activities: DataFrame, cutoff: date, top_k: int = NUM_RECOMMENDATIONS
) -> PredictionResult:
    """Recommend ``top_k`` unseen repositories per user active before ``cutoff``, and evaluate on later interactions."""
    dated_activities = activities.filter("activity_at IS NOT NULL")
    interactions = materialize(
        dated_activities.groupBy(*_INTERACTION_KEYS).agg(
            (to_utc_date(F.min("activity_at")) < cutoff).alias("is_known")
        ),
        "links",
    )
    train_df = interactions.filter("is_known").select(*_INTERACTION_KEYS)
    scores = (
        _generate_candidates(train_df, _rank_within_groups(train_df), top_k)
        .groupBy(*_INTERACTION_KEYS)
        .agg(F.max("score").alias("score"))
    )
    top_candidates = top_per_group(
        scores.join(train_df, _INTERACTION_KEYS, "left_anti"),
        ["login"],
        [desc("score"), "repo_id"],
        top_k,
    )
    recommendations = materialize(
        top_candidates.select("login", "position", "repo_id", "score"),
        "recommendations",
    )

    test_df = matching_rows(
        matching_rows(interactions.filter("NOT is_known"), train_df, ["login"]),
        train_df,
        ["repo_id"],
    )
    hits = (
        test_df.join(recommendations, _INTERACTION_KEYS, "left")
        .groupBy("login")
        .agg(expr("int(count(position) > 0) AS hit"))
    )
    return PredictionResult(
        recommendations,
        hits.agg(count("*").alias("judged"), avg("hit").alias("hit_rate"))
        .first()
        .asDict(),
    )


def _rank_within_groups(interactions: DataFrame) -> DataFrame:
    """Compute each repository's rank (``position``) and weighted popularity share (``pull``) in each of its groups."""
    repositories = find_communities(Graph.from_links(interactions)).filter(
        "node_kind = 'repository'"
    )
    user_counts = interactions.groupBy(col("repo_id").alias("node_id")).agg(
        count("*").alias("people")
    )
    group_ids = {
        "community": col("community_id"),
        "owner": parse_repo_owner("node_id"),
        "everything": lit(""),
    }
    group_map = create_map(
        *(
            column
            for kind, group_id in group_ids.items()
            for column in (lit(kind), group_id)
        )
    )
    memberships = repositories.join(user_counts, "node_id").select(
        "node_id", "people", explode(group_map).alias(*_GROUP_KEYS)
    )
    ranked_df = with_row_numbers(
        materialize(memberships, "groups"), [desc("people"), "node_id"], _GROUP_KEYS
    )
    group_totals = ranked_df.groupBy(*_GROUP_KEYS).agg(F.sum("people").alias("volume"))
    group_weight = coalesce(
        *(when(col("kind") == kind, weight) for kind, weight in GROUP_WEIGHTS.items())
    )
    scored_df = lookup_join(ranked_df, group_totals, _GROUP_KEYS).withColumn(
        "pull", group_weight * expr("people / volume")
    )
    return materialize(
        scored_df.selectExpr("node_id AS repo_id", *_GROUP_KEYS, "position", "pull"),
        "group-orders",
    )


def _generate_candidates(
    interactions: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidates with a ``score``, covering the top unseen repositories in each of a user's groups.

    These rank within ``top_k`` positions of the top or of a repository the user has already seen,
    and no lower than the user's interaction count in the group plus ``top_k``.
    """
    degrees = interactions.groupBy("login").agg(count("*").alias("degree"))
    seen_ranks = (
        lookup_join(interactions, degrees, ["login"])
        .join(rankings, "repo_id")
        .drop("repo_id", "pull")
    )
    user_group_counts = seen_ranks.groupBy("login", "degree", *_GROUP_KEYS).agg(
        count("*").alias("links")
    )
    top_seen_ranks = lookup_join(
        seen_ranks, user_group_counts, ["login", "degree", *_GROUP_KEYS]
    ).filter(f"position < links + {top_k}")
    start_ranks = top_seen_ranks.unionByName(
        user_group_counts.withColumn("position", lit(0))
    )
    candidate_ranks = start_ranks.withColumn(
        "position", expr(f"explode(sequence(position + 1, position + {top_k}))")
    )
    candidates = lookup_join(
        candidate_ranks, rankings, [*_GROUP_KEYS, "position"], "inner"
    )
    return candidates.selectExpr(*_INTERACTION_KEYS, "pull * links / degree AS score")
