"""Build and analyze the teammate graph.

Two players are teammates in a match if both are on Red or both on Blue, and a match counts once per
pair. Side size is unbounded, so enumerating all pairs of every side is not feasible:

- A regular side has at most ``MAX_REGULAR_SIDE_SIZE`` players, which bounds the pairs per player.
- Players in oversized matches ("crowds") are grouped into cohorts that appeared in exactly the same
  crowds. Members of a cohort are interchangeable in those matches, so shared crowds are counted
  between cohorts. A crowd of thousands who share no other match collapses to one cohort and one
  row. Cohort pairs are distributed across tasks and aggregated locally, never stored or shuffled.

All results are exact. No player is dropped, regardless of match size.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchvault.functions.arrays import size_or_zero
from matchvault.functions.players import is_bot, player_id
from matchvault.operators.graphs import connected_components, iterate_over_groups
from matchvault.operators.joins import skew_safe_join, union_all
from matchvault.session import materialize, estimate_num_tasks
from matchvault.sources.documents import parse_documents

MAX_REGULAR_SIDE_SIZE = 16
DAMPING_FACTOR = 0.85


def match_sides(matches: DataFrame) -> DataFrame:
    """Return each match's sorted ``red``, ``blue`` and ``everyone`` player ids, excluding bots."""

    def get_human_ids(players: Column) -> Column:
        ids = F.array_distinct(F.transform(F.map_keys(players), player_id))
        return F.sort_array(F.filter(ids, lambda steam_id: ~is_bot(steam_id)))

    def get_team_members(team: str) -> Column:
        return get_human_ids(
            F.map_filter("players", lambda _, player: player["team"] == team)
        )

    return parse_documents(matches, ["players.team"]).select(
        get_team_members("Red").alias("red"),
        get_team_members("Blue").alias("blue"),
        get_human_ids(F.col("players")).alias("everyone"),
    )


@dataclass(frozen=True)
class TeammateNetwork:
    """The weighted teammate graph. Each table grows linearly with player appearances.

    ``lineups``: each distinct side, with its ``members`` and its match count as ``weight``.
    ``partners``: pairs ``a < b`` from regular sides, with their total ``shared`` matches and how
    many of those were ``in_crowds``.
    ``cohorts``: for each ``steam_id`` that appeared in a crowd, its ``cohort`` (identified by the
    smallest member id) and its number of ``crowds``.
    ``attendance``: maps each ``cohort`` to each crowd ``lineup`` it was in, with its ``weight``.
    """

    lineups: DataFrame
    partners: DataFrame
    cohorts: DataFrame
    attendance: DataFrame

    @classmethod
    def of(cls, sides: DataFrame, regular_side: int = MAX_REGULAR_SIDE_SIZE) -> Self:
        """Build the graph from :func:`match_sides`. ``regular_side`` only affects performance."""
        lineups = materialize(_build_lineups(sides, regular_side))
        regular = lineups.where(~F.col("crowd"))
        in_crowds = _explode_members(lineups.where("crowd"))

        # Use a 128-bit fingerprint of each player's set of crowds, which may be too big to collect.
        hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "lineup")) for seed in (0, 1)]
        players = in_crowds.groupBy("steam_id").agg(
            F.array(*hashes).alias("fingerprint"), F.sum("weight").alias("crowds")
        )
        cohort_ids = players.groupBy("fingerprint").agg(
            F.min("steam_id").alias("cohort")
        )
        cohorts = materialize(
            skew_safe_join(players, cohort_ids, "fingerprint").drop("fingerprint")
        )
        leaders = cohorts.where("steam_id = cohort").select("steam_id", "cohort")
        attendance = materialize(
            skew_safe_join(in_crowds, leaders, "steam_id").drop("steam_id")
        )
        return cls(
            lineups,
            _build_partner_pairs(regular, cohorts, attendance),
            cohorts,
            attendance,
        )

    def most_frequent(self, size: int) -> DataFrame:
        """Return each player's top ``size`` teammates by shared matches, then by smallest id."""
        # For teammates seen only in crowds, a cohort's top size + 1 candidates cover all its
        # members. The extra one is needed because a candidate may be the member itself.
        top_members = _top_n_per_key(self.cohorts, ["cohort"], ["steam_id"], size + 1)
        pairs = self._met_in_crowds(
            top_members.select("cohort", F.col("steam_id").alias("other"))
        )
        order = [F.desc("shared"), "teammate_id"]
        columns = ["steam_id", "teammate_id", "shared"]
        pairs = pairs.withColumnRenamed("other", "teammate_id")
        crowd_candidates = _top_n_per_key(pairs, ["block", "cohort"], order, size + 1)
        candidates = union_all(
            [
                _top_n_per_key(
                    self._partners_both_ways(), ["steam_id"], order, size
                ).select(*columns),
                skew_safe_join(self.cohorts, crowd_candidates, "cohort").select(
                    *columns
                ),
            ]
        )
        deduplicated = (
            candidates.where(F.col("steam_id") != F.col("teammate_id"))
            .groupBy("steam_id", "teammate_id")
            .agg(F.max("shared").alias("shared"))
        )
        return _top_n_per_key(deduplicated, ["steam_id"], order, size).select(
            "steam_id",
            F.col("place").cast("long"),
            "teammate_id",
            F.col("shared").alias("shared_matches"),
        )

    def teammate_counts(self) -> DataFrame:
        """Count each player's distinct ``teammates``."""
        sizes = (
            self.cohorts.groupBy("cohort")
            .count()
            .selectExpr("cohort", "struct(*) AS other")
        )
        degrees = self._met_in_crowds(sizes).groupBy("block", "cohort")
        degrees = degrees.agg((F.sum("other.count") - 1).alias("teammates"))
        from_crowds = skew_safe_join(self.cohorts, degrees, "cohort").select(
            "steam_id", "teammates"
        )
        non_crowd = self._partners_both_ways().where(F.col("in_crowds") == 0)
        counts = from_crowds.unionByName(
            non_crowd.select("steam_id", F.lit(1).alias("teammates"))
        )
        return counts.groupBy("steam_id").agg(F.sum("teammates").alias("teammates"))

    def components(self, min_shared: int) -> DataFrame:
        """Run :func:`graphs.connected_components` on pairs with at least ``min_shared`` matches.

        Cohorts with fewer crowds are skipped. For the rest, each iteration keeps only the edges to
        the smallest and largest component id, which at least halves the components that can merge.
        """
        eligible = self.cohorts.where(F.col("crowds") >= min_shared)
        edges = self.partners.where(F.col("shared") >= min_shared).select("a", "b")
        roots = connected_components(edges.union(eligible.select("steam_id", "cohort")))
        leaders = eligible.where("steam_id = cohort").selectExpr(
            "cohort", "cohort AS node"
        )
        while not leaders.isEmpty():
            other = F.struct("node", F.coalesce("root", "node").alias("root")).alias(
                "other"
            )
            pairs = self._met_in_crowds(
                leaders.join(roots, "node", "left").select("cohort", other)
            )
            new_edges = materialize(
                pairs.where(F.col("shared") >= min_shared)
                .groupBy("block", "cohort")
                .agg(
                    F.min("other.root").alias("least"),
                    F.max("other.root").alias("greatest"),
                )
                .where("least <> greatest")
                .selectExpr("cohort AS a", "explode(array(least, greatest)) AS b")
            )
            if new_edges.isEmpty():
                break
            roots = connected_components(new_edges.union(roots))
        return roots

    def _met_in_crowds(self, cohort_labels: DataFrame) -> DataFrame:
        """Return ``(block, cohort, other, shared)`` for the given cohorts, labeled by ``other``.

        Cohorts are hash-partitioned into blocks of roughly equal work, and each block receives the
        rosters of its crowds. Pairs are generated and summed only after that shuffle, so
        aggregating the result by ``block`` and ``cohort`` never shuffles the pairs.
        """
        labeled_attendance = skew_safe_join(self.attendance, cohort_labels, "cohort")
        rosters = materialize(
            labeled_attendance.groupBy("lineup", "weight").agg(
                F.collect_set("cohort").alias("cohorts"),
                F.collect_list("other").alias("others"),
            )
        )
        num_pairs = (
            rosters.agg(
                F.sum(size_or_zero(F.col("cohorts")) * F.size("others"))
            ).first()[0]
            or 0
        )
        num_blocks = estimate_num_tasks(cohort_labels.sparkSession, num_pairs)

        def get_block_id(cohort: Column) -> Column:
            return F.pmod(F.xxhash64(cohort), num_blocks)

        block_ids = F.array_distinct(F.transform("cohorts", get_block_id))
        block_cohorts = F.filter(
            "cohorts", lambda cohort: get_block_id(cohort) == F.col("block")
        )
        return (
            rosters.withColumn("block", F.explode(block_ids))
            .withColumn("cohorts", block_cohorts)
            .repartition(num_blocks, "block")
            .select("block", "weight", "others", F.explode("cohorts").alias("cohort"))
            .select("block", "weight", "cohort", F.explode("others").alias("other"))
            .groupBy("block", "cohort", "other")
            .agg(F.sum("weight").alias("shared"))
        )

    def _partners_both_ways(self) -> DataFrame:
        directions = "stack(2, a, b, b, a) AS (steam_id, teammate_id)"
        return self.partners.selectExpr(directions, "shared", "in_crowds")


def player_circles(
    matches: DataFrame, min_shared: int, regular_side: int = MAX_REGULAR_SIDE_SIZE
) -> DataFrame:
    """Find each player's connected component over pairs with at least ``min_shared`` matches."""
    sides = materialize(match_sides(matches))
    players = sides.select(F.explode("everyone").alias("steam_id")).distinct()
    components = TeammateNetwork.of(sides, regular_side).components(min_shared)
    roots = components.select(
        F.col("node").alias("steam_id"), F.col("root").alias("circle_id")
    )
    sizes = roots.groupBy("circle_id").agg((F.count("*") + 1).alias("circle_size"))
    assignments = players.join(roots, "steam_id", "left").withColumn(
        "circle_id", F.coalesce("circle_id", "steam_id")
    )
    return skew_safe_join(assignments, sizes, "circle_id", "left").select(
        "steam_id",
        "circle_id",
        F.coalesce("circle_size", F.lit(1)).alias("circle_size"),
    )


def player_centrality(network: TeammateNetwork, iterations: int) -> DataFrame:
    """Compute the weighted PageRank ``score`` and ``teammates`` count of players with a teammate.

    A player contributes the same amount per shared match: their score divided by their total
    weight. Each member of a side therefore receives the side's sum minus their own contribution.
    """
    memberships = network.lineups.select(
        F.col("lineup").alias("group"),
        "weight",
        (F.size("members") - 1).alias("others"),
        F.explode("members").alias("steam_id"),
    )
    weight = F.col("weight")
    own_weight = F.col("own_weight")
    # Scores are scaled by the number of players so that they start at 1.
    contributions = iterate_over_groups(
        memberships,
        constants=[F.sum(weight * F.col("others")).alias("own_weight")],
        start=1 / own_weight,
        term=weight * (F.col("pool") - F.col("value")),
        update=(1 - DAMPING_FACTOR + DAMPING_FACTOR * F.col("total")) / own_weight,
        iterations=iterations,
    )
    player_count = contributions.agg(F.count("*")).scalar()
    return contributions.join(network.teammate_counts(), "steam_id").select(
        "steam_id",
        "teammates",
        (F.col("value") * own_weight / player_count).alias("score"),
    )


def _build_lineups(sides: DataFrame, regular_side: int) -> DataFrame:
    # Different id formats can put two accounts on both sides, which would double-count their pair.
    # An extra lineup of the players on both sides, with weight -1, cancels the duplicate.
    stack_expr = (
        "stack(3, red, 1, blue, 1, array_intersect(red, blue), -1) AS (members, weight)"
    )
    return (
        sides.withColumn(
            "crowd", F.greatest(F.size("red"), F.size("blue")) > regular_side
        )
        .selectExpr("crowd", stack_expr)
        .where(F.size("members") > 1)
        .groupBy("members", "crowd")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") != 0)
        .withColumn("lineup", F.monotonically_increasing_id())
    )


def _explode_members(lineups: DataFrame) -> DataFrame:
    return lineups.select("lineup", "weight", F.explode("members").alias("steam_id"))


def _build_partner_pairs(
    regular: DataFrame, cohorts: DataFrame, attendance: DataFrame
) -> DataFrame:
    def explode_pairs(lineups: DataFrame) -> DataFrame:
        indexed = lineups.select("*", F.posexplode("members").alias("place", "a"))
        remaining_members = F.slice("members", F.col("place") + 2, F.size("members"))
        return indexed.withColumn("b", F.explode(remaining_members))

    member = F.struct("crowds", "steam_id", "cohort")
    crowd_members = (
        skew_safe_join(_explode_members(regular), cohorts, "steam_id")
        .groupBy("lineup")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )
    # The player with fewer crowds sorts first in each pair, so the join expands the smaller set.
    pairs = explode_pairs(crowd_members).selectExpr(
        "least(a.steam_id, b.steam_id) AS a",
        "greatest(a.steam_id, b.steam_id) AS b",
        "a.cohort",
        "b.cohort AS other",
    )
    other_attendance = attendance.select("lineup", F.col("cohort").alias("other"))
    shared_crowds = (
        skew_safe_join(pairs.distinct(), attendance, "cohort")
        .join(other_attendance, ["lineup", "other"], "left_semi")
        .selectExpr("a", "b", "weight AS shared", "weight AS in_crowds")
    )
    return (
        explode_pairs(regular)
        .selectExpr("a", "b", "weight AS shared", "0L AS in_crowds")
        .unionByName(shared_crowds)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"), F.sum("in_crowds").alias("in_crowds"))
    )


def _top_n_per_key(
    df: DataFrame, keys: list[str], order: list[Column | str], size: int
) -> DataFrame:
    """Return the top rows per key with their ``place``. Spark also limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= size)
