"""Test column functions on generated input against pure-Python reference implementations."""

import random
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.functions import geodesy
from placeloom.functions.json_text import is_json_container
from placeloom.functions.text import match_form
from placeloom.functions.wkt import parse_wkt, wkt_bbox, wkt_kind
from placeloom.sources.csv_files import read_deliveries, restore_files
from tests.awkward import INVALID_WKTS, EMPTY_WKTS, HOURS, EDGE_CASE_BODIES
from tests.naive import earth, shapes
from tests.naive.catalog import parse_csv_lines
from tests.naive.text import form, parse_strict_json
from tests.support import assert_same_rows, make_df, to_tuples


def generate_typos(texts, alphabet: str, n: int) -> list[str]:
    """Return the original texts followed by `n` samples with random character edits."""
    rng, mutated = random.Random(11), list(texts)
    for _ in range(n):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randint(0, 1) :]
            )
        mutated.append(text)
    return mutated


def compute_distances(spark, pairs, distance_fn=geodesy.distance) -> list[float]:
    df = make_df(
        spark,
        "lat_a double, lon_a double, lat_b double, lon_b double",
        [a + b for a, b in pairs],
    )
    position_cols = {
        **geodesy.position("a_", "lat_a", "lon_a"),
        **geodesy.position("b_", "lat_b", "lon_b"),
    }
    return [
        metres
        for (metres,) in to_tuples(
            df.withColumns(position_cols).select(distance_fn("a_", "b_"))
        )
    ]


def test_known_distances(spark):
    expected = {
        ((0.0, 0.0), (90.0, 0.0)): 10_001_965.729,
        ((0.0, 0.0), (0.0, 90.0)): 10_018_754.171,
        ((0.0, 0.0), (0.0, 180.0)): 20_003_931.459,
        ((-30.0, 0.0), (29.9, 179.8)): 19_989_832.828,
        ((0.0, 179.999), (0.0, -179.999)): 222.639,
        ((89.999, 0.0), (89.999, 180.0)): 223.388,
        ((90.0, 5.0), (90.0, -170.0)): 0.0,
        ((12.0, 180.0), (12.0, -540.0)): 0.0,
    }
    assert compute_distances(spark, expected) == pytest.approx(
        list(expected.values()), rel=3e-6, abs=0
    )


def test_distance_accuracy_from_millimetre_to_antipodal_range(spark):
    rng, pairs = random.Random(2), []
    for _ in range(3000):
        a = (
            rng.choice([0.0, 90.0, rng.uniform(-90, 90), rng.uniform(-90, 90)]),
            rng.uniform(-180, 180),
        )
        centre, stddev = a, 10 ** rng.uniform(-8, 2)
        if rng.random() < 0.03:
            centre = (-a[0], a[1] + 180)
            stddev = 10 ** rng.uniform(-0.5, 1.5)
        latitude = max(-90.0, min(90.0, rng.gauss(centre[0], stddev)))
        pairs.append((a, (latitude, rng.gauss(centre[1], stddev))))
    expected = [earth.metres(a, b) for a, b in pairs]
    assert compute_distances(spark, pairs) == pytest.approx(
        expected, rel=4e-6, abs=1e-7
    )

    chords_df = make_df(
        spark, "chord double", zip(compute_distances(spark, pairs, geodesy.chord))
    )
    bounds = to_tuples(chords_df.select(*geodesy.distance_bounds("chord", "chord")))
    assert all(
        lower - 1e-7 <= metres <= upper + 1e-7
        for (lower, upper), metres in zip(bounds, expected)
    )


def test_wkt_parsing_on_fuzzed_input(spark):
    valid_wkts = [
        "POLYGON ((0 0, 1.5 0, 1 -1, 0 0), (1 1, 2 1, 2 2, 1 1))",
        "polygon((1 1,2 1,2 2,1.0 1e0))",
        " MultiPolygon ( ( (0 0, 1 0, 1 1, -0.0 0) ) , ((5 5,6\t5,6 6,\n5 5)) ) ",
        "MULTIPOINT (1 2, (3 4), +.5 6.)",
        "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8E-1))",
        "LINESTRING (1 2, 3 4)",
        "POINT (1 2)",
    ]
    texts = generate_typos(
        [*valid_wkts * 3, *EMPTY_WKTS, *INVALID_WKTS], " \t(),.-e01", 4000
    )
    parsed_df = make_df(spark, "wkt string", zip(texts)).select(
        parse_wkt("wkt"), wkt_kind("wkt"), wkt_bbox("wkt")
    )
    for text, (shape, kind, bbox) in zip(texts, parsed_df.collect()):
        expected = shapes.parse(text)
        assert (shape and shapes.Shape(shape.kind, shape.members)) == expected, text
        assert kind == (expected and expected.kind), text
        expected_bbox = expected.box if expected and expected.members else None
        assert (bbox and tuple(bbox)) == expected_bbox, text


def test_parses_ring_with_100k_vertices(spark):
    wkt = f"POLYGON (({', '.join(f'{i} {i % 7}' for i in range(100_000))}, 0 0))"
    parsed_df = make_df(spark, "wkt string", [(wkt,)]).select(
        wkt_kind("wkt"), parse_wkt("wkt")["xmax"]
    )
    assert to_tuples(parsed_df) == [("POLYGON", 99_999.0)]


def test_json_validation_on_fuzzed_input(spark):
    texts = generate_typos(
        [text for text in [*HOURS, *EDGE_CASE_BODIES] if text],
        ' \n\t{}[]",:\\0-.e/',
        6000,
    )
    results = to_tuples(
        make_df(spark, "text string", zip(texts)).select(is_json_container("text"))
    )
    for text, (is_container,) in zip(texts, results):
        assert is_container == isinstance(parse_strict_json(text), (dict, list)), text


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aZÉéßẞİıΣσςДд小🌿 \t"), min_size=20))
def test_match_form_lowercases_unicode_and_trims_trailing_spaces(spark, texts):
    normalized = to_tuples(
        make_df(spark, "text string", zip(texts)).select(match_form("text"))
    )
    assert normalized == [(form(text),) for text in texts]


def test_csv_parsing_on_fuzzed_input(spark, tmp_path):
    valid_lines = [
        'a,,"",  ," x ","p,q","""",007,"say ""hi"", \\",1.5,"-2e1",'
        'XA,Île 🌿,#,"{""a"":[""""]}",null,"P (1 2, 3)"',
        "#b,\\,,,,,,,, 1 ,.5,,,,,,",
    ]
    lines = [
        SimpleNamespace(file_id=1, line_no=line_no, batch_no=4, line=line)
        for line_no, line in enumerate(
            ["header", *generate_typos(valid_lines, '",\\ x\t\r', 3000)], 1
        )
    ]
    restore_files(make_df(spark, "place_csv_lines", map(vars, lines)), str(tmp_path))
    assert_same_rows(
        read_deliveries(spark, str(tmp_path)),
        [vars(row).values() for row in parse_csv_lines(lines)],
    )
