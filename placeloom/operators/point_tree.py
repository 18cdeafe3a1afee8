"""Spatial index for radius counts and nearest-neighbour search, avoiding all-pairs comparisons.

Points are sorted along a Z-order curve and packed 32 to a bounding box; the boxes are grouped by
32 in turn, up to the root. Probes (query points) descend the tree with one equi-join per level. A
box entirely outside the radius is pruned, and one entirely inside is counted from its aggregate
without being expanded. Each join key has at most 32 matches regardless of point density, and
probes that are skewed towards one box are spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions import geodesy
from placeloom.functions.binding import evaluate_once
from placeloom.functions.grids import z_order_key
from placeloom.operators.joins import (
    repartition_evenly,
    fits_broadcast,
    join_where,
    salted_join,
)
from placeloom.operators.ordering import top_n_per_group, with_global_position
from placeloom.sources.workspace import materialise

_FAN_OUT_BITS = 5
_ROW_BYTES = 160
_BOUNDED_COLUMNS = ["x", "y", "z", "scope", "label"]
_PROBE_COLUMNS = [f"probe_{name}" for name in _BOUNDED_COLUMNS]


def _norm_sql(component_template: str) -> str:
    components = [component_template.format(axis) for axis in "xyz"]
    return (
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


# Minimum and maximum chord distance from a probe to a bounding box, and the box's diagonal.
_MIN_DISTANCE_SQL = _norm_sql("greatest({0}_min - probe_{0}, probe_{0} - {0}_max, 0D)")
_MAX_DISTANCE_SQL = _norm_sql("greatest(probe_{0} - {0}_min, {0}_max - probe_{0})")
_DIAGONAL_SQL = _norm_sql("({0}_max - {0}_min)")
_IN_SCOPE_SQL = "probe_scope >= scope_min AND probe_scope <= scope_max"


def _box_id_sql(position: str, level: str) -> str:
    """Return SQL for the id of the box at `level` containing the point at curve `position`."""
    return f"shiftright({position}, {_FAN_OUT_BITS} * ({level})) * 16 + {level}"


def _with_defaults(rows: DataFrame) -> DataFrame:
    defaults = {"scope": 0, "label": 0, "weight": 1}
    missing = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing) if missing else rows


@dataclass(frozen=True)
class _Level:
    """One tree level of about `n_rows` boxes or points, each with its parent's id in `node`."""

    rows: DataFrame
    n_rows: int

    def under(
        self, probes: DataFrame, condition: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join probes to the children of their `node`, by broadcast if they fit, else by salting."""
        if fits_broadcast(probes.sparkSession, self.n_rows * _ROW_BYTES):
            return join_where(probes, F.broadcast(self.rows), ["node"], condition, how)
        return salted_join(
            materialise(probes), self.rows, "node", how, condition=condition
        )


def _break_codegen(rows: DataFrame) -> DataFrame:
    """Split whole-stage codegen without a shuffle; the JVM won't compile all levels as one."""
    return rows.coalesce(2**20)


class PointTree:
    """A spatial index of points, queried with probes. Both need `latitude` and `longitude`.

    If points and probes have an integer `scope`, a probe only matches points in the same scope.
    `label` is a second optional integer column; see `nearest`. A point with a `weight` is counted
    that many times. `key` names the column that uniquely identifies a point.
    """

    def __init__(self, points: DataFrame, key: str):
        self.key = key
        projected_df = _with_defaults(points).withColumns(
            {**geodesy.position(), "curve": z_order_key()}
        )
        sorted_df, self.size = with_global_position(
            projected_df, ["scope", "curve", key]
        )
        self.points = sorted_df.drop("curve")
        self._height = max(
            1, math.ceil((self.size - 1).bit_length() / _FAN_OUT_BITS) - 1
        )
        bounds = [
            f"{agg}({name}) AS {name}_{agg}"
            for name in _BOUNDED_COLUMNS
            for agg in ("min", "max")
        ]
        curve_range = [
            "min_by(curve, position) AS curve_first",
            "max_by(curve, position) AS curve_last",
        ]
        self._boxes = materialise(
            self._per_level(sorted_df)
            .groupBy("level", "box")
            .agg(
                *map(
                    F.expr,
                    [
                        *bounds,
                        "count(*) AS n_points",
                        "min(position) AS first",
                        *curve_range,
                    ],
                )
            )
            .withColumn("node", F.expr(_box_id_sql("first", "level + 1")))
            .drop("first")
        )

    def _per_level(self, points: DataFrame) -> DataFrame:
        levels = F.expr(f"explode(sequence(1, {self._height}))")
        return points.withColumn("level", levels).withColumn(
            "box", F.expr(_box_id_sql("position", "level"))
        )

    def _levels(self) -> list[_Level]:
        """Return the bounding boxes of each level, from the top down."""
        return [
            _Level(
                self._boxes.where(f"level = {level}"),
                self.size >> (_FAN_OUT_BITS * level),
            )
            for level in range(self._height, 0, -1)
        ]

    def _at_root(self, probes: DataFrame) -> DataFrame:
        return (
            _with_defaults(probes)
            .withColumns(geodesy.position("probe_"))
            .selectExpr("*", "scope AS probe_scope", "label AS probe_label")
            .withColumn(
                "node", evaluate_once(F.expr(_box_id_sql("0L", str(self._height + 1))))
            )
        )

    def counts_within(
        self,
        probes: DataFrame,
        keys: Sequence[str],
        radius_m: float | str,
        by: Sequence[str] = (),
        among: DataFrame | None = None,
        tolerance: float = 0.0,
    ) -> DataFrame:
        """Count the points within a radius as `n_near`, grouped by probe `keys` and point `by`.

        Groups with no points are omitted. `radius_m` is a number or the name of a probe column.
        `among` restricts the count to a subset of `points`, and may add columns for `by`.
        Counts are exact for radii up to `geodesy.SHORT_RANGE_M`. With a `tolerance`, points within
        that fraction of the radius from the boundary may or may not be counted, which avoids
        expanding the boxes on the boundary.
        """
        chord_radii = {
            "reach": geodesy.distance_to_chord(f"double({radius_m})"),
            "least_reach": geodesy.distance_to_chord(
                f"({1 - tolerance}D * {radius_m})"
            ),
            "most_reach": geodesy.distance_to_chord(f"({1 + tolerance}D * {radius_m})"),
        }
        passthrough_cols = [*keys, *_PROBE_COLUMNS, *chord_radii]
        intersects = f"{_MIN_DISTANCE_SQL} <= reach"
        is_inside = f"{_MAX_DISTANCE_SQL} <= reach"
        if tolerance:
            mostly_inside = f"{_MIN_DISTANCE_SQL} + {_MAX_DISTANCE_SQL} <= 2 * reach"
            intersects = f"({_MIN_DISTANCE_SQL} <= least_reach OR {mostly_inside})"
            is_inside = f"{_MAX_DISTANCE_SQL} <= most_reach AND {mostly_inside}"
        should_descend = F.expr(f"NOT whole AND {_IN_SCOPE_SQL} AND {intersects}")

        frontier = (
            self._at_root(repartition_evenly(probes))
            .withColumns(chord_radii)
            .selectExpr(*passthrough_cols, "node", "false AS whole")
        )
        for level in self._levels():
            frontier = (
                level.under(_break_codegen(frontier), should_descend, "left")
                .where("whole OR box IS NOT NULL")
                .selectExpr(
                    *passthrough_cols,
                    "coalesce(box, node) AS node",
                    f"whole OR (scope_min = scope_max AND {is_inside}) AS whole",
                )
            )
        within_radius = F.expr("scope = probe_scope") & (
            geodesy.chord("probe_", "") <= F.col("reach")
        )
        node_contents = self._contents(
            self.points if among is None else among, by, radius_m
        )
        return (
            _Level(node_contents, self.size)
            .under(
                _break_codegen(frontier).withColumn(
                    "node", F.expr("IF(whole, -node, node)")
                )
            )
            .where(F.col("whole") | within_radius)
            .groupBy(*keys, *by)
            .agg(F.expr("sum(weight) AS n_near"))
        )

    def _contents(
        self, points: DataFrame, by: Sequence[str], radius_m: float | str
    ) -> DataFrame:
        """Union the points, keyed by leaf box id, with box aggregates, keyed by negated box id."""
        points_by_box = self._per_level(points)
        if by and not isinstance(radius_m, str):
            longest_side = "greatest(x_max - x_min, y_max - y_min, z_max - z_min)"
            points_by_box = points_by_box.join(
                self._boxes.where(f"{longest_side} <= {2 * radius_m}"),
                "box",
                "left_semi",
            )
        box_totals = points_by_box.groupBy(F.expr("-box AS node"), *by).agg(
            F.expr("sum(weight) AS weight")
        )
        leaf_points = points.selectExpr(
            f"{_box_id_sql('position', '1')} AS node",
            *by,
            "weight",
            "x",
            "y",
            "z",
            "scope",
        )
        return leaf_points.unionByName(box_totals, allowMissingColumns=True)

    def nearest(
        self,
        probes: DataFrame,
        key: str,
        k: int,
        within_m: float = math.inf,
        other_label: bool = False,
    ) -> DataFrame:
        """Find the `k` nearest points per probe `key`, with `distance_m` and a 1-based `nearness`.

        Ties are broken by the smaller point key, so callers should first drop co-located points
        that can't make the top `k`. `other_label` excludes points with the probe's own `label` and
        requires `k = 1`. At each level, boxes known to contain `k` candidates give an upper bound
        on the distance, which is used to prune the other boxes.
        """
        if other_label and k != 1:
            raise ValueError("other_label finds a single nearest point")
        is_short_range = within_m <= geodesy.SHORT_RANGE_M
        eligible_box = _IN_SCOPE_SQL
        eligible_point = "scope = probe_scope"
        if other_label:
            eligible_box += (
                " AND (label_min != probe_label OR label_max != probe_label)"
            )
            eligible_point += " AND label != probe_label"
        has_k_points = f"n_points >= {k} AND scope_min = scope_max"

        frontier = (
            self._at_root(probes)
            .withColumn("bound", F.lit(float(within_m)))
            .select(key, *_PROBE_COLUMNS, "latitude", "longitude", "node", "bound")
        )
        if not is_short_range:
            frontier = self._with_first_bound(
                frontier, f"{eligible_box} AND {has_k_points}"
            )
        frontier = repartition_evenly(frontier, key)
        for level in self._levels():
            frontier = (
                level.under(
                    frontier, F.expr(f"{eligible_box} AND {_MIN_DISTANCE_SQL} <= bound")
                )
                .withColumn("span", _distance_bounds(is_short_range))
                .withColumn("known", F.expr(f"IF({has_k_points}, span.most, NULL)"))
                .withColumn(
                    "bound",
                    F.least("bound", F.min("known").over(Window.partitionBy(key))),
                )
                .where("span.least <= bound")
                .selectExpr(key, *_PROBE_COLUMNS, "box AS node", "bound")
            )
        points = self.points.selectExpr(
            f"{_box_id_sql('position', '1')} AS node", self.key, *_BOUNDED_COLUMNS
        )
        distance_fn = geodesy.short_distance if is_short_range else geodesy.distance
        candidates = (
            _Level(points, self.size)
            .under(frontier)
            .where(
                F.expr(eligible_point) & (geodesy.chord("probe_", "") <= F.col("bound"))
            )
            .withColumn("distance_m", distance_fn("probe_", ""))
            .select(key, self.key, "distance_m")
        )
        top_k = top_n_per_group(
            candidates, [key], ["distance_m", self.key], k, rank="nearness"
        )
        return top_k.where(F.col("distance_m") <= within_m)

    def _with_first_bound(self, probes: DataFrame, has_candidates: str) -> DataFrame:
        """Tighten `bound` by descending only into boxes that span the probe's Z-order key."""
        should_descend = (
            f"{has_candidates} AND curve_first <= curve AND curve < curve_last"
        )
        frontier = probes.withColumn("curve", evaluate_once(z_order_key())).selectExpr(
            "*", "node AS root"
        )
        for level in self._levels():
            _, upper_bound = geodesy.distance_bounds(
                _MIN_DISTANCE_SQL, _MAX_DISTANCE_SQL
            )
            updates = {
                "node": F.coalesce("box", "node"),
                "bound": F.least("bound", F.when(F.isnotnull("box"), upper_bound)),
            }
            joined = level.under(frontier, F.expr(should_descend), "left").withColumns(
                updates
            )
            frontier = _break_codegen(joined.select(frontier.columns))
        return frontier.withColumn("node", F.col("root")).select(probes.columns)


def _distance_bounds(is_short_range: bool) -> Column:
    """Return `struct<least, most>`, the bounds on the distance from a probe to a box's points.

    Chord-based bounds are loose by a few tenths of a percent, which at long range exceeds the size
    of a city. A box that is small relative to its distance is therefore bounded using the
    ellipsoidal distance to its centre.
    """
    lower_bound, upper_bound = geodesy.distance_bounds(
        _MIN_DISTANCE_SQL, _MAX_DISTANCE_SQL
    )
    chord_bounds = F.struct(lower_bound.alias("least"), upper_bound.alias("most"))
    if is_short_range:
        return chord_bounds
    centre_sql = ", ".join(f"({axis}_min + {axis}_max) / 2 AS {axis}" for axis in "xyz")
    diagonal = F.expr(_DIAGONAL_SQL)
    geodesic_bounds = F.transform(
        F.array(geodesy.distance("probe_", f"struct({centre_sql}).")),
        lambda distance_m: F.struct(
            (distance_m * 0.99999 - diagonal).alias("least"),
            (distance_m * 1.00001 + diagonal).alias("most"),
        ),
    )[0]
    return F.when(
        F.expr(f"{_DIAGONAL_SQL} < 0.02D * {_MIN_DISTANCE_SQL}"), geodesic_bounds
    ).otherwise(chord_bounds)
