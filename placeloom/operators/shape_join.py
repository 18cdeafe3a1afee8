"""Spatial joins of shapes of any size to the shapes they intersect or the points they cover.

The plane is partitioned into square grid cells at several resolutions, called *tiers*. Each shape
is assigned to the finest tier at which it spans at most three cells per axis. Two shapes are joined
at the tier of the larger one, so even tiny or continent-sized shapes are replicated only a few
times.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions import planar
from placeloom.functions.binding import evaluate_once
from placeloom.functions.text import is_not_blank
from placeloom.functions.wkt import has_positions, parse_wkt, wkt_bbox, wkt_kind
from placeloom.operators.joins import (
    MeasuredTable,
    balanced_join,
    explode_keys,
    materialize_and_measure,
)
from placeloom.operators.sieve import NO_FILTER_TERMS, FilterTerms

# Cell widths in degrees, starting at about 200 m. The last tier is a single cell.
_CELL_DEGREES = [2.0**-9, 2.0**-6, 2.0**-3, 1.0, 8.0, float("inf")]
_ALL_TIERS = range(len(_CELL_DEGREES))

# Subcells let the Bloom filter prune shapes that share a cell but no subcell before the join.
_SUBCELLS_PER_AXIS = 8


def with_outline(areas_df: DataFrame) -> DataFrame:
    """Replace `wkt` with its outline, `area`, dropping rows with empty or malformed geometry."""
    return (
        areas_df.where(has_positions("wkt"))
        .withColumn("_shape", evaluate_once(parse_wkt("wkt")))
        .where("_shape IS NOT NULL")
        .withColumn("area", evaluate_once(planar.build_outline("_shape")))
        .drop("wkt", "_shape")
    )


def with_bounding_box(places_df: DataFrame) -> DataFrame:
    """Add the bounding `box` of `footprint`, dropping rows that have none."""
    return places_df.withColumn("box", evaluate_once(wkt_bbox("footprint"))).where(
        "box IS NOT NULL"
    )


def ill_formed(df: DataFrame, wkt_col: str) -> DataFrame:
    """Return the rows whose WKT is neither blank nor well-formed."""
    return df.where(is_not_blank(wkt_col) & wkt_kind(wkt_col).isNull())


def _grid_tier(box: str) -> Column:
    extent_sql = f"greatest({box}.xmax - {box}.xmin, {box}.ymax - {box}.ymin)"
    return F.expr(
        " + ".join(f"int({extent_sql} > {2 * width}D)" for width in _CELL_DEGREES[:-1])
    )


def _cell_width_sql(tier: str) -> str:
    widths_sql = ", ".join(f"double('{width}')" for width in _CELL_DEGREES)
    return f"array({widths_sql})[{tier}]"


def _cell_index_sql(ordinate: str, tier: str) -> str:
    return f"floor({ordinate} / {_cell_width_sql(tier)})"


def _cell_key(x: str, y: str, tier: str, area_leads: str) -> Column:
    return F.expr(
        f"xxhash64({area_leads}, {tier}, {_cell_index_sql(x, tier)}, {_cell_index_sql(y, tier)})"
    )


def _covering_cells_sql(box: str, tiers: str, area_leads: str) -> str:
    """Return SQL for the cells covering a box at each of `tiers`; `bucket` is the join key."""
    x_indices, y_indices = (
        f"sequence({_cell_index_sql(f'{box}.{axis}min', 't')}, {_cell_index_sql(f'{box}.{axis}max', 't')})"
        for axis in "xy"
    )
    key_sql = f"xxhash64({area_leads}, t, i, j)"
    cell_sql = f"named_struct('bucket', {key_sql}, '_cell_tier', t, '_cell_x', i, '_cell_y', j)"
    return f"""
        flatten(flatten(transform({tiers}, t ->
            transform({x_indices}, i -> transform({y_indices}, j -> {cell_sql})))))"""


def _subcell_filter_terms_sql(terms_sql: str, box: str) -> str:
    """Return SQL that hashes each filter term with each subcell the box touches in the row's cell.

    The row must have the cell columns produced by `_covering_cells_sql`.
    """

    def subcell_index_sql(axis: str, bound: str) -> str:
        offset_sql = (
            f"{box}.{axis}{bound} / {_cell_width_sql('_cell_tier')} - _cell_{axis}"
        )
        return f"int(least(greatest({_SUBCELLS_PER_AXIS} * ({offset_sql}), 0), {_SUBCELLS_PER_AXIS - 1}))"

    x_indices, y_indices = (
        f"sequence({subcell_index_sql(axis, 'min')}, {subcell_index_sql(axis, 'max')})"
        for axis in "xy"
    )
    return f"""
        flatten(flatten(transform({x_indices}, i ->
            transform({y_indices}, j -> transform({terms_sql}, mark -> xxhash64(i, j, mark))))))"""


def _join_cells_sql(box: str, other_tiers: Iterable[int], is_area: bool) -> str:
    """Return SQL for all cells in which a shape can match a shape from the other side of the join.

    The join key encodes which side *leads*, that is, has the coarser tier; ties go to the area.
    This avoids comparing two small shapes just because both were replicated to one coarse cell.
    """
    other_tiers_sql = f"CAST(array({', '.join(map(str, other_tiers))}) AS array<int>)"
    leads_sql = "t <= tier" if is_area else "t < tier"
    own_tier_cells = _covering_cells_sql(
        box,
        f"IF(exists({other_tiers_sql}, t -> {leads_sql}), array(tier), array())",
        str(is_area),
    )
    other_tier_cells = _covering_cells_sql(
        box, f"filter({other_tiers_sql}, t -> NOT {leads_sql})", str(not is_area)
    )
    return f"concat({own_tier_cells}, {other_tier_cells})"


def prepare_areas(areas_df: DataFrame) -> MeasuredTable:
    """Materialize the outline of each area's `wkt` for reuse across `join_prepared` calls."""
    return materialize_and_measure(
        with_outline(areas_df).withColumn("tier", _grid_tier("area")),
        copies=f"size({_join_cells_sql('area', _ALL_TIERS, is_area=True)})",
    )


def shape_join(
    areas_df: DataFrame,
    places_df: DataFrame,
    condition: Column | None = None,
    filter_terms: FilterTerms = NO_FILTER_TERMS,
) -> DataFrame:
    """Join areas to places where `wkt` intersects `footprint`, returning their other columns."""
    return join_prepared(prepare_areas(areas_df), places_df, condition, filter_terms)


def join_prepared(
    prepared_areas: MeasuredTable,
    places_df: DataFrame,
    condition: Column | None = None,
    filter_terms: FilterTerms = NO_FILTER_TERMS,
) -> DataFrame:
    """Run `shape_join` on the output of `prepare_areas`. See `balanced_join` for filter terms.

    A pair that shares several cells is emitted only in the cell containing the lower-left corner of
    the bounding boxes' intersection (Dittrich and Seeger, 2000), so no deduplication is needed.
    """
    batch_dfs = [
        _join_area_batch(batch, places_df, condition, filter_terms)
        for batch in prepared_areas.by_tiers()
    ]
    return reduce(DataFrame.union, batch_dfs)


def _join_area_batch(
    area_batch: MeasuredTable,
    places_df: DataFrame,
    condition: Column | None,
    filter_terms: FilterTerms,
) -> DataFrame:
    output_columns = [
        *area_batch.rows.drop("area", "tier").columns,
        *places_df.drop("footprint").columns,
    ]
    places_df = with_bounding_box(places_df).withColumn("tier", _grid_tier("box"))
    area_cells_sql = f"inline({_join_cells_sql('area', _ALL_TIERS, is_area=True)})"
    place_cells_sql = (
        f"inline({_join_cells_sql('box', area_batch.tiers, is_area=False)})"
    )
    corner_key = _cell_key(
        "greatest(area.xmin, box.xmin)",
        "greatest(area.ymin, box.ymin)",
        tier="greatest(area_tier, tier)",
        area_leads="area_tier >= tier",
    )
    is_candidate = planar.boxes_intersect("area", "box") & (
        F.col("bucket") == corner_key
    )
    if condition is not None:
        is_candidate &= condition
    return balanced_join(
        places_df.selectExpr("*", place_cells_sql),
        area_batch.rows.selectExpr("*", area_cells_sql).withColumnRenamed(
            "tier", "area_tier"
        ),
        area_batch,
        condition=is_candidate & planar.intersects("area", "footprint", "box"),
        marks=filter_terms._replace(
            of_row=_subcell_filter_terms_sql(filter_terms.of_row, "box"),
            of_probe=_subcell_filter_terms_sql(filter_terms.of_probe, "area"),
        ),
    ).select(output_columns)


def containment_join(areas_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Join areas to the points (`x`, `y`) their `wkt` covers, returning all columns but `wkt`."""
    prepared_areas = materialize_and_measure(
        with_outline(areas_df)
        .withColumn("tier", _grid_tier("area"))
        .withColumn(
            "cells",
            F.expr(_covering_cells_sql("area", "array(tier)", "true"))["bucket"],
        ),
        copies="size(cells)",
    )
    in_box = F.expr(
        "x >= area.xmin AND x <= area.xmax AND y >= area.ymin AND y <= area.ymax"
    )
    return balanced_join(
        explode_keys(
            points_df,
            [_cell_key("x", "y", str(tier), "true") for tier in prepared_areas.tiers],
        ),
        prepared_areas.rows.withColumn("bucket", F.explode("cells")).drop("cells"),
        prepared_areas,
        condition=in_box & planar.covers_point("area", "x", "y"),
    ).select(*areas_df.drop("wkt").columns, *points_df.columns)
