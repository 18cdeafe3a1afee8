"""Parse and serialise well-known text (WKT) with Spark expressions.

A *shape* is `struct<kind, members, xmin, ymin, xmax, ymax>`. `members` has three levels: the
polygons, lines or points of the shape, then each member's paths (a polygon's rings, exterior
first), then each path's `struct<x, y>` positions. An empty shape has no members and null bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.binding import let
from placeloom.functions.text import DECIMAL_PATTERN

EMPTY_FOOTPRINT = "POLYGON EMPTY"
MEMBERS_TYPE = "array<array<array<struct<x: double, y: double>>>>"
FOOTPRINT_KINDS = ("POLYGON", "MULTIPOLYGON", "MULTILINESTRING", "MULTIPOINT")


def _list_pattern(item: str, at_least: int = 1) -> str:
    return rf"\s*+\({item}(?:,{item}){{{at_least - 1},}}+\)\s*+"


POSITION_PATTERN = rf"\s*+{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}\s*+"
_POINT_PATTERN = rf"\s*+\({POSITION_PATTERN}\)\s*+"
_LINE_PATTERN = _list_pattern(POSITION_PATTERN, at_least=2)
_POLYGON_PATTERN = _list_pattern(_list_pattern(POSITION_PATTERN, at_least=4))
_BODY_PATTERNS = {
    "POLYGON": _POLYGON_PATTERN,
    "MULTIPOLYGON": _list_pattern(_POLYGON_PATTERN),
    "LINESTRING": _LINE_PATTERN,
    "MULTILINESTRING": _list_pattern(_LINE_PATTERN),
    "POINT": _POINT_PATTERN,
    "MULTIPOINT": _list_pattern(f"(?:{_POINT_PATTERN}|{POSITION_PATTERN})"),
}
_SHAPE_PATTERN = "|".join(
    rf"{kind}(?:{body}|\s++EMPTY\s*+)" for kind, body in _BODY_PATTERNS.items()
)
_WKT_PATTERN = rf"(?i)\A\s*+(?:{_SHAPE_PATTERN})\z"

# Fast path: nearly all footprints are canonically formatted polygons whose rings start and end with
# identical text. This pattern validates them without parsing any numbers.
_CANONICAL_POSITION_PATTERN = r"-?+\d{1,9}+\.?+\d*+ -?+\d{1,9}+\.?+\d*+"
_CANONICAL_RING_PATTERN = rf"\((?<first>{_CANONICAL_POSITION_PATTERN})(?:, {_CANONICAL_POSITION_PATTERN}(?=,)){{2,}}+, \k<first>\)"
_CANONICAL_POLYGON_PATTERN = (
    rf"\APOLYGON (?:\((?:{_CANONICAL_RING_PATTERN}(?:, (?=\()|(?=\))))++\)|EMPTY)\z"
)


def parse_wkt_sql(wkt: str) -> str:
    """Return `parse_wkt` as a SQL string, for embedding in other SQL."""
    member_texts = rf"""
        CASE kind
            WHEN 'MULTIPOLYGON' THEN split({wkt}, r'\)\s*+\)\s*+,')
            WHEN 'MULTILINESTRING' THEN split({wkt}, r'\)\s*+,')
            WHEN 'MULTIPOINT' THEN split({wkt}, ',')
            ELSE array({wkt})
        END"""
    members = rf"""
        transform(IF(contains({wkt}, '('), {member_texts}, array()), member ->
            transform(regexp_extract_all(member, r'[-+.0-9][^)]*+', 0), path ->
                transform(split(regexp_replace(path, r'[\t-\r]', ' '), ','), text -> named_struct(
                    'x', double(substring_index(ltrim(text), ' ', 1)),
                    'y', double(substring_index(rtrim(text), ' ', -1))))))"""
    shape_struct = let(
        "every",
        "flatten(flatten(members))",
        """named_struct('kind', kind, 'members', members,
                        'xmin', array_min(every.x), 'ymin', array_min(every.y),
                        'xmax', array_max(every.x), 'ymax', array_max(every.y))""",
    )
    parsed = let(
        "kind",
        f"upper(regexp_extract({wkt}, '[A-Za-z]+', 0))",
        let("members", members, shape_struct),
    )
    is_valid = """
        greatest(0D, -parsed.xmin, -parsed.ymin, parsed.xmax, parsed.ymax) < double('inf')
        AND (NOT endswith(parsed.kind, 'POLYGON') OR forall(parsed.members, rings ->
            forall(rings, ring -> ring[0] = element_at(ring, -1))))"""
    validated = let("parsed", parsed, f"IF({is_valid}, parsed, NULL)")
    return f"IF({wkt} RLIKE r'{_WKT_PATTERN}', {validated}, NULL)"


def parse_wkt(wkt: str) -> Column:
    """Parse a WKT column into a shape, accepting any case and spacing; null if it is malformed."""
    return F.expr(parse_wkt_sql(wkt))


def wkt_kind(wkt: str) -> Column:
    """Return the geometry `kind`, or null for malformed WKT. Much cheaper than `parse_wkt`."""
    return F.expr(
        f"IF({wkt} RLIKE r'{_CANONICAL_POLYGON_PATTERN}', 'POLYGON', ({parse_wkt_sql(wkt)}).kind)"
    )


def wkt_bbox_unchecked(wkt: str) -> Column:
    """Return `wkt_bbox` without validation, so malformed WKT may produce arbitrary bounds."""
    xs, ys = (
        f"TRY_CAST(regexp_extract_all({wkt}, r'{pattern}', 1) AS array<double>)"
        for pattern in (r"[(,]\s*+([-+.0-9eE]++)", r"[0-9.]\s++([-+.0-9eE]++)")
    )
    bounds = """named_struct('xmin', array_min(xs), 'ymin', array_min(ys),
                             'xmax', array_max(xs), 'ymax', array_max(ys))"""
    return F.when(has_positions(wkt), F.expr(let("xs", xs, let("ys", ys, bounds))))


def wkt_bbox(wkt: str) -> Column:
    """Return only the bounding box `parse_wkt` would compute; null for empty or malformed WKT."""
    return F.when(
        has_positions(wkt) & wkt_kind(wkt).isNotNull(), wkt_bbox_unchecked(wkt)
    )


def polygon_to_wkt(kind: str, members: str) -> Column:
    """Serialise the members of a non-empty POLYGON or MULTIPOLYGON as WKT."""

    def format_list_sql(items: str, item_name: str, item_sql: str) -> str:
        return f"concat('(', array_join(transform({items}, {item_name} -> {item_sql}), ', '), ')')"

    ring_sql = format_list_sql("ring", "p", "concat(p.x, ' ', p.y)")
    multipolygon_sql = format_list_sql(
        members, "rings", format_list_sql("rings", "ring", ring_sql)
    )
    polygon_sql = format_list_sql(f"{members}[0]", "ring", ring_sql)
    return F.expr(
        f"concat({kind}, ' ', IF({kind} = 'POLYGON', {polygon_sql}, {multipolygon_sql}))"
    )


def normalize_footprint(wkt: str) -> Column:
    """Normalise an input footprint for storage by replacing blank text with an empty polygon."""
    return F.expr(f"IF(rtrim({wkt}) != '', {wkt}, '{EMPTY_FOOTPRINT}')")


def has_positions(wkt: str) -> Column:
    """True if the WKT has coordinates. Skips parsing, so the text must be well-formed or blank."""
    return F.expr(f"coalesce(contains({wkt}, '('), false)")


def is_polygonal(shape: str) -> Column:
    """True for a non-empty polygon or multipolygon."""
    return F.expr(
        f"coalesce(endswith({shape}.kind, 'POLYGON') AND size({shape}.members) > 0, false)"
    )


def position_count(shape: str) -> Column:
    """Count the positions in a shape, including the closing position of each ring."""
    return F.expr(f"array_size(flatten(flatten({shape}.members)))")
