"""Set recommendations by collaborative filtering on ownership data.

Each owner is assigned to a few peer groups, keyed by ``cue``, one for each of their most informative sets.
A set is most informative when its owner count is near the square root of the total: a best seller carries no
preference signal, and a rare set has too few peers. A rule scores a set's popularity within a group, and a
candidate gets its highest score across the owner's groups. Overall popularity is modeled as a global group.

Each interaction is counted once per group of its owner, so the model scales linearly with the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    sequence,
)

from setlake.operators.joins import skew_join, anti_join
from setlake.operators.materialize import materialize
from setlake.operators.merge import union_by_name
from setlake.operators.ranking import rank_all, top_k

INTERACTION_KEY_COLUMNS = ["profile_id", "set_num"]

GROUPS_PER_OWNER = 4

# Minimum support for a rule: the number of group members who own the set.
MIN_SHARED_OWNERS = 2

# A rule's rate is smoothed toward the candidate's overall popularity, as if this many average owners joined the group.
PRIOR_OWNERS = 20


class Recommender:
    """Peer-group recommender trained on the distinct ``profile_id`` and ``set_num`` pairs in ``facts``."""

    def __init__(self, facts: DataFrame):
        self._owned = materialize(
            facts.select(*INTERACTION_KEY_COLUMNS).dropna().distinct()
        )
        self._sizes = self._owned.groupBy("profile_id").agg(count("*").alias("n_owned"))
        self._n_owners = max(self._sizes.count(), 1)
        self._sets = materialize(
            self._owned.groupBy("set_num").agg(count("*").alias("n_holders"))
        )
        self._members = materialize(self._join_groups())
        self.rules = materialize(
            rank_all(self._learn(), ["cue"], [desc("score"), "set_num"])
        )

    def recommend(self, k: int) -> DataFrame:
        """Return the top ``k`` unowned sets for each owner, with ``rank`` and ``score``."""
        return self._best(
            self._members.join(self._sizes, "profile_id").unionByName(self._everyone()),
            k,
        )

    def most_popular(self, k: int) -> DataFrame:
        """Return the popularity baseline: the ``k`` most widely owned sets that each owner does not have."""
        return self._best(self._everyone(), k)

    def hits(
        self, recommendations: DataFrame, test_pairs: DataFrame, k: int
    ) -> DataFrame:
        """Count the owners who later listed a candidate set, and those with a model hit or a baseline hit."""
        new_pairs = anti_join(
            test_pairs.select(*INTERACTION_KEY_COLUMNS).distinct(),
            self._owned,
            INTERACTION_KEY_COLUMNS,
        )
        ground_truth = skew_join(
            new_pairs, self._owned.select("set_num").distinct(), ["set_num"]
        )
        predictions = union_by_name(
            df.select(*INTERACTION_KEY_COLUMNS, lit(True).alias(flag_col))
            for flag_col, df in (
                ("by_model", recommendations),
                ("by_baseline", self.most_popular(k)),
            )
        )
        hits_per_owner = (
            ground_truth.join(predictions, INTERACTION_KEY_COLUMNS, "left")
            .groupBy("profile_id")
            .agg(
                bool_or("by_model").alias("by_model"),
                bool_or("by_baseline").alias("by_baseline"),
            )
        )
        return hits_per_owner.agg(
            count("*").alias("n_tested"),
            count_if("by_model").alias("model_hits"),
            count_if("by_baseline").alias("baseline_hits"),
        )

    def _everyone(self) -> DataFrame:
        return self._sizes.select("*", _context_key(None))

    def _join_groups(self) -> DataFrame:
        eligible = skew_join(
            self._owned,
            self._sets.filter(col("n_holders") > MIN_SHARED_OWNERS),
            ["set_num"],
        )
        ratio = col("n_holders").cast("double") ** 2 / self._n_owners
        seed_sets = top_k(
            eligible,
            ["profile_id"],
            [greatest(ratio, 1 / ratio), "set_num"],
            GROUPS_PER_OWNER,
        )
        return seed_sets.select("profile_id", _context_key(col("set_num")))

    def _learn(self) -> DataFrame:
        support = (
            skew_join(self._owned, self._members, ["profile_id"])
            .groupBy("cue", "set_num")
            .count()
        )
        group_sizes = self._members.groupBy("cue").agg(count("*").alias("n_members"))
        frequent_pairs = skew_join(
            support.filter(col("count") >= MIN_SHARED_OWNERS), group_sizes, ["cue"]
        )
        popularity = col("n_holders") / self._n_owners
        score = (col("count") + PRIOR_OWNERS * popularity) / (
            col("n_members") + PRIOR_OWNERS
        )
        rules = skew_join(frequent_pairs, self._sets, ["set_num"]).select(
            "cue", "set_num", score.alias("score")
        )
        return rules.union(self._sets.select(_context_key(None), "set_num", popularity))

    def _best(self, memberships: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` without joining every member of a large group to all of its rules.

        An owner of ``n`` sets excludes at most ``n`` candidates, so only the top ``n + k`` rules of
        each group matter. Rank tiers of doubling size make that bound part of the join key.
        """
        max_rank = col("n_owned") + k
        member_tiers = memberships.withColumn(
            "tier", explode(sequence(lit(0), _rank_tier(max_rank)))
        )
        matched = skew_join(
            member_tiers,
            self.rules.withColumn("tier", _rank_tier(col("rank"))),
            ["cue", "tier"],
        )
        scores = (
            matched.filter(col("rank") <= max_rank)
            .groupBy(*INTERACTION_KEY_COLUMNS)
            .agg(F.max("score").alias("score"))
        )
        candidates = scores.join(self._owned, INTERACTION_KEY_COLUMNS, "left_anti")
        top_candidates = top_k(
            candidates, ["profile_id"], [desc("score"), "set_num"], k
        )
        return top_candidates.select("profile_id", "rank", "set_num", "score")


def _context_key(set_num: Column | None) -> Column:
    """Build the ``cue`` key of a set's peer group, or of the global group for None. The prefix avoids collisions."""
    return (lit("anyone") if set_num is None else concat(lit("set "), set_num)).alias(
        "cue"
    )


def _rank_tier(rank: Column) -> Column:
    """Return tier 0 for ranks below 32, and one tier higher for each additional binary digit."""
    return greatest(length(F.bin(rank)) - 5, lit(0))
