"""Traverse parent links by pointer doubling, supporting arbitrary depth and cycles.

Only *venues* (places that are the parent of some place) are traversed. After k iterations each
venue points to its ancestor 2^k links up, so the iteration count is logarithmic in the longest
chain and ancestor-descendant pairs are never enumerated. Paths converge on their root, so every
join on an ancestor key is skew-aware and spreads the rows of a hot key across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.operators.joins import join_table, materialize_and_join
from placeloom.operators.links import with_parent
from placeloom.sources.workspace import materialise, materialise_with_metrics

_CYCLE_STRETCH = 100_000


class AncestorTraversal:
    """Upward traversal of the hierarchy from every venue in `places`.

    `passes` holds the state of each iteration. `jump` is the ancestor reached from `venue` after
    `depth` links; a root points to itself. `low` is the smallest key visited, first reached after
    `low_depth` links. Visiting `low` twice indicates a cycle, in which case `head` is that key.
    Otherwise `head` is the root.
    """

    def __init__(self, places: DataFrame):
        self.places = places
        edges = places.select("place_key", "parent_key")
        parent_keys = edges.selectExpr("parent_key AS place_key").distinct()
        venues = materialise(edges.join(parent_keys, "place_key", "left_semi"))
        parent_lookup = venues.selectExpr("place_key AS parent_key", "place_key AS up")
        state = join_table(venues, parent_lookup, "parent_key", "left").selectExpr(
            "place_key AS venue",
            "coalesce(up, place_key) AS jump",
            "bigint(up IS NOT NULL) AS depth",
            "coalesce(up, place_key) AS low",
            "1L AS low_depth",
            "IF(up IS NULL, place_key, NULL) AS head",
        )
        self.passes: list[DataFrame] = []
        while True:
            state, metrics = materialise_with_metrics(
                state, walking="count_if(head IS NULL)"
            )
            self.passes.append(state)
            if not metrics["walking"]:
                break
            state = _double_pointers(state)

    def venues(self) -> DataFrame:
        """Return each `venue` with its `head`, `depth`, `low_depth` and `status`.

        Every final pointer targets a root or a cycle member, and the pointers of a cycle's members
        cover the whole cycle. The non-root targets are therefore exactly the cycle members.
        """
        final_state = self.passes[-1]
        jump_targets = final_state.selectExpr(
            "jump AS venue", "true AS is_end"
        ).distinct()
        roots = final_state.where("depth = 0").selectExpr(
            "venue AS head", "true AS is_rooted"
        )
        status_sql = "CASE WHEN is_rooted THEN 'rooted' WHEN is_end THEN 'in_cycle' ELSE 'under_cycle' END"
        return (
            join_table(final_state, roots, "head", "left")
            .join(jump_targets, "venue", "left")
            .selectExpr(
                "venue", "head", "depth", "low_depth", f"{status_sql} AS status"
            )
        )

    def ancestry(self) -> DataFrame:
        """Return each place's `status`, `root_id` and `depth`.

        `status` is 'rooted', 'in_cycle' or 'under_cycle'.
        """
        head_ids = self.places.selectExpr("place_key AS head", "id AS head_id")
        venues = materialise(join_table(self.venues(), head_ids, "head"))
        cycle_members = venues.where("status = 'in_cycle'").selectExpr(
            "venue AS place_key", "true AS loops"
        )
        status_sql = """
            CASE WHEN status IS NULL OR status = 'rooted' THEN 'rooted'
                 WHEN loops THEN 'in_cycle'
                 ELSE 'under_cycle' END"""
        return (
            with_parent(
                self.places, venues.select("venue", "status", "head_id", "depth")
            )
            .join(cycle_members, "place_key", "left")
            .withColumn("status", F.expr(status_sql))
            .selectExpr(
                "id",
                "status",
                "IF(status = 'rooted', coalesce(head_id, id), NULL) AS root_id",
                "IF(status = 'rooted', int(coalesce(depth + 1, 0)), NULL) AS depth",
            )
        )

    def totals(self) -> DataFrame:
        """Return `n_children`, `n_descendants`, `n_brands` and `n_levels` per place with children."""
        children = self.places.where("parent_key != place_key").withColumnRenamed(
            "parent_key", "venue"
        )
        unrooted, metrics = materialise_with_metrics(
            self.venues().where("status != 'rooted'"), n="count(*)"
        )
        cycles = unrooted.where("status = 'in_cycle'").select(
            "venue", "head", "low_depth"
        )
        totals = materialise(self._tree_totals(children, cycles))
        if metrics["n"]:
            totals = totals.unionByName(self._cycle_totals(unrooted, cycles, totals))
        return (
            totals.join(
                children.groupBy("venue").agg(F.expr("count(*) AS n_children")), "venue"
            )
            .join(self.places.selectExpr("place_key AS venue", "id"), "venue")
            .selectExpr(
                "id",
                "n_children",
                "n_descendants",
                "n_brands",
                "int(n_levels) AS n_levels",
            )
        )

    def _tree_totals(self, children: DataFrame, cycles: DataFrame) -> DataFrame:
        """Compute descendant totals for venues that are not in a cycle.

        A partial aggregate covering 2^k levels is propagated to the ancestor 2^k links up, doubling
        the levels covered. Brands are stored as a bitset, 64 per `word`, because a long chain
        propagates each brand to many ancestors.
        """

        def merge_partials(df: DataFrame) -> DataFrame:
            agg_exprs = [
                "sum(n) AS n",
                "bit_or(brands) AS brands",
                "max(levels) AS levels",
            ]
            return df.groupBy("venue", "word").agg(*map(F.expr, agg_exprs))

        partials = merge_partials(
            children.selectExpr(
                "venue",
                "shiftright(brand_key, 6) AS word",
                "shiftleft(1L, int(brand_key & 63)) AS brands",
                "1L AS n",
                "1L AS levels",
            )
        )
        cycle_jumps = cycles.selectExpr("venue AS jump")
        for k, state in enumerate(self.passes):
            jumps = join_table(
                state.where(f"depth = {2**k}"), cycle_jumps, "jump", "left_anti"
            )
            self_and_ancestor_sql = (
                f"stack(2, venue, levels, jump, levels + {2**k}) AS (venue, levels)"
            )
            partials = merge_partials(
                partials.join(jumps.select("venue", "jump"), "venue", "left")
                .selectExpr("word", "brands", "n", self_and_ancestor_sql)
                .where("venue IS NOT NULL")
            )
        return (
            partials.join(cycles, "venue", "left_anti")
            .groupBy("venue")
            .agg(
                F.expr("sum(n) AS n_descendants"),
                F.expr("coalesce(sum(bit_count(brands)), 0) AS n_brands"),
                F.expr("max(levels) AS n_levels"),
            )
        )

    def _cycle_totals(
        self, unrooted: DataFrame, cycles: DataFrame, tree_totals: DataFrame
    ) -> DataFrame:
        """Compute descendant totals for cycle members.

        A member's descendants are all places in or under its cycle, excluding the member itself.
        """
        places = self.places.selectExpr("place_key AS venue", "brand_key", "parent_key")
        brand_counts = materialise(
            join_table(
                places, unrooted.selectExpr("venue AS parent_key", "head"), "parent_key"
            )
            .groupBy("head", "brand_key")
            .agg(F.expr("count(*) AS n"), F.expr("min(venue) AS venue"))
        )
        component_totals = brand_counts.groupBy("head").agg(
            F.expr("sum(n) AS n_places"), F.expr("count(brand_key) AS all_brands")
        )
        singleton_brands = brand_counts.where("n = 1 AND brand_key IS NOT NULL").select(
            "venue", "n"
        )
        subtrees = (
            join_table(
                places, cycles.withColumnRenamed("venue", "parent_key"), "parent_key"
            )
            .join(cycles.select("venue"), "venue", "left_anti")
            .join(tree_totals, "venue", "left")
            .selectExpr("head", "low_depth", "coalesce(n_levels, 0) + 1 AS levels")
        )
        max_depths = _max_depths_to_cycle(
            subtrees.union(cycles.selectExpr("head", "low_depth", "0L"))
        )
        return (
            materialize_and_join(cycles, component_totals, "head")
            .join(singleton_brands, "venue", "left")
            .join(max_depths, ["head", "low_depth"])
            .selectExpr(
                "venue",
                "n_places - 1 AS n_descendants",
                "all_brands - coalesce(n, 0) AS n_brands",
                "n_levels",
            )
        )


def _double_pointers(state: DataFrame) -> DataFrame:
    next_hop = state.toDF("jump", *(f"next_{column}" for column in state.columns[1:]))
    return join_table(state, next_hop, "jump").selectExpr(
        "venue",
        "next_jump AS jump",
        "depth + next_depth AS depth",
        "least(low, next_low) AS low",
        "IF(low <= next_low, low_depth, depth + next_low_depth) AS low_depth",
        "coalesce(head, next_head, IF(low = next_low, low, NULL)) AS head",
    )


def _max_depths_to_cycle(subtree_depths: DataFrame) -> DataFrame:
    """Compute `n_levels` per cycle member: the maximum distance to it from any descendant.

    A member's `low_depth` is its distance in links to the cycle's head. Places that enter the cycle
    farther from the head reach the member directly; the others wrap around through the head. Both
    running maxima are computed within chunks (`stretch`) and then across chunks, so a long cycle is
    distributed across tasks.
    """
    members = (
        subtree_depths.groupBy("head", "low_depth")
        .agg(F.expr("max(levels + low_depth) AS reach"))
        .withColumn("stretch", F.expr(f"low_depth DIV {_CYCLE_STRETCH}"))
    )

    def max_preceding(order_by: Column, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("reach").over(window)

    chunk_stats = (
        members.groupBy("head", "stretch")
        .agg(F.expr("max(reach) AS reach"), F.expr("count(*) AS size"))
        .select(
            "head",
            "stretch",
            F.sum("size").over(Window.partitionBy("head")).alias("length"),
            max_preceding(F.asc("stretch"), "head").alias("far_ahead"),
            max_preceding(F.desc("stretch"), "head").alias("far_behind"),
        )
    )
    return (
        members.join(chunk_stats, ["head", "stretch"])
        .withColumn("ahead", max_preceding(F.asc("low_depth"), "head", "stretch"))
        .withColumn("behind", max_preceding(F.desc("low_depth"), "head", "stretch"))
        .selectExpr(
            "head",
            "low_depth",
            "greatest(reach, behind, far_behind, ahead + length, far_ahead + length) - low_depth"
            " AS n_levels",
        )
    )
