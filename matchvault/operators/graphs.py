"""Two iterative algorithms on player graphs, both robust to skew from high-degree nodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchvault.operators.joins import (
    is_broadcastable,
    broadcast_if_small,
    skew_safe_join,
)
from matchvault.session import (
    materialize,
    materialize_as_table,
    materialize_and_count,
    scratch_folder,
    estimate_num_tasks,
)

# Approximate shard size when distributing a player's memberships across tasks.
MEMBERSHIPS_PER_SHARD = 100_000
_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the graph with edges ``(a, b)``.

    A component's root is its smallest node. Large-star and small-star steps alternate until only
    stars remain (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Each pair
    of steps roughly halves the longest path.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")

    def get_min_neighbours(links: DataFrame, key: str) -> DataFrame:
        return (
            links.groupBy(high.alias(key))
            .agg(F.min(low).alias("least"))
            .coalesce(num_tasks)
        )

    def is_star_forest(links: DataFrame) -> bool:
        endpoints = links.select(F.posexplode(F.array(high, low)).alias("end", "node"))
        nodes = endpoints.groupBy("node").agg(
            F.count("*").alias("links"), F.min("end").alias("end")
        )
        return (
            nodes.where((F.col("end") == 0) & (F.col("links") > 1))
            .coalesce(num_tasks)
            .isEmpty()
        )

    def checkpoint_distinct(links: DataFrame) -> DataFrame:
        return materialize_as_table(links.distinct().coalesce(num_tasks), scratch_dir)

    links = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links, edge_count = materialize_and_count(links.where(high != low))
    # No step adds edges, so the initial edge count determines the task count for every step.
    num_tasks = estimate_num_tasks(edges.sparkSession, edge_count)
    with scratch_folder(edges.sparkSession) as scratch_dir:
        links = checkpoint_distinct(links)
        while not is_star_forest(links):
            large_star = checkpoint_distinct(
                skew_safe_join(
                    links, get_min_neighbours(links, "low"), "low", "left"
                ).select(high, F.coalesce(min_neighbour, low).alias("low"))
            )
            links = checkpoint_distinct(
                skew_safe_join(
                    large_star, get_min_neighbours(large_star, "high"), "high"
                ).select(
                    F.when(low == min_neighbour, high).otherwise(low).alias("high"),
                    min_neighbour.alias("low"),
                )
            )
        return materialize(links.select(high.alias("node"), low.alias("root")))


def iterate_over_groups(
    memberships: DataFrame,
    constants: Sequence[Column],
    start: Column,
    term: Column,
    update: Column,
    iterations: int,
) -> DataFrame:
    """Iteratively update each player's ``value`` from the values of the groups they belong to.

    ``memberships`` has one row per ``group`` and ``steam_id``, with the group's ``weight``. A group
    must fit in one task; a player may be in any number of groups. ``constants`` are aggregates over
    a player's memberships, from which ``start`` computes the initial value.

    In each iteration a group's ``pool`` is the sum of its members' values. ``term`` is evaluated
    per membership from ``weight``, ``pool`` and ``value``, and summed per player into ``total``.
    ``update`` computes the next value from ``total``, ``value`` and the constants. The cost is
    linear in the number of memberships because member pairs are never generated.
    """
    memberships = materialize(memberships)
    shards = F.ceil(F.count("*") / MEMBERSHIPS_PER_SHARD).cast("int").alias("shards")
    players = materialize(
        memberships.groupBy("steam_id")
        .agg(shards, *constants)
        .withColumn("node", F.monotonically_increasing_id())
    )
    shard_count = players.agg(F.sum("shards")).first()[0] or 0
    static_cols = players.drop("steam_id").columns
    members = materialize(
        memberships.select("group", "steam_id", "weight")
        .join(players, "steam_id")
        .select(
            "group",
            "weight",
            *static_cols,
            F.pmod(F.hash("group"), "shards").alias("shard"),
        )
    )
    # Partition and sort the members once, by the keys of the first step that would shuffle them.
    partition_keys = ["group"] if is_broadcastable(shard_count) else ["node", "shard"]
    members = (
        members.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )

    # Build these expressions once to avoid JVM round trips in every iteration.
    shard_cols = [
        F.col("node"),
        F.col("value"),
        F.expr("explode(sequence(0, shards - 1)) AS shard"),
    ]
    group_sum = F.sum("value").over(Window.partitionBy("group"))
    state_cols = [F.col(name) for name in (*static_cols, "value")]
    total = F.sum(term).alias("total")

    values = players.withColumn("value", start)
    try:
        for iteration in range(1, iterations + 1):
            shard_values = broadcast_if_small(values.select(*shard_cols), shard_count)
            joined = members.join(shard_values, ["node", "shard"]).withColumn(
                "pool", group_sum
            )
            values = joined.groupBy(*state_cols).agg(total).withColumn("value", update)
            if (iterations - iteration) % _ITERATIONS_PER_CHECKPOINT == 0:
                values = materialize(values)
    finally:
        members.unpersist()
    return players.join(values.select("node", "value"), "node").drop("node", "shards")
