"""Generate small synthetic tables of edge cases, including deliberately malformed data.

Values are sampled from short lists, so IDs, names, points and footprints collide frequently.
Geometries lie on a coarse grid, so they touch and overlap along edges and at corners.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from placeloom.schemas import DELIVERY_COLUMNS

NAN, INF = float("nan"), float("inf")

TOWN_COORDINATES = [(33.4886, -112.0738)] * 4 + [
    (-40.5, 180.0),
    (89.9995, 0.0),
    (0.0, 0.0),
    (-33.49, 67.93),
]
NAMES = [
    "Tolvique Coffee",
    "tolvique coffee  ",
    "Tolvique Cofee",
    " Tolvique Coffee",
    "Café 🌿",
    "CAFÉ 🌿",
    "Cafe 🌵",
    'The "Q", \\ Bar',
    "Дом",
    "ДОМ ",
    "A",
    "b",
    "{braces}",
    "Mill",
    "Hill",
    "Halls",
    "",
    " ",
]
HOURS = [
    None,
    "",
    "closed",
    "{}",
    "[]",
    '"always"',
    "[1, 2]",
    '{"Mon":[["9:00","17:',
    "{'Mon':[]}",
    '{"Mon":[["8:00","12:00"],["11:00","2:00"]],"Sun":[["22:00","06:30"]]}',
    '{ "Tue" : [ [ "0:00" , "24:00" ] ] , "Tue":[["1:00","2:00"]], "mon":[["1:00","2:00"]]}',
    '{"Wed":[["9:00"],["9:00","10:00","11:00"],[9,10],"x",["24:01","1:00"],["7:05","7:05"]]}',
    '{"Thu":"[[\\"1:00\\",\\"2:00\\"]]","Fri":null,"Sat":[["24:00","0:00"],["24:00","3:00"]]}',
    '{"Mon":[["1:00","2:00"]]} trailing',
    '{"Mon":[["1:00","2:00"]],"x":NaN}',
    '[{"Mon":[["1:00","2:00"]]}]',
]
CITIES = [
    (1, "Orsavelle", "MV", "XA"),
    (2, "Orsavelle", "NW", "XA"),
    (3, "Île", "MV", "XB"),
    (4, " Île", "MV", "XB"),
    (5, "Nowhere", "mv ", "xa"),
]
CATEGORIES = [
    (1, "Food and Drink", None),
    (2, "Motors", None),
    (3, "Unused", None),
    (4, "Cafes", 1),
    (5, "Food and Drink", 1),
    (6, "Cafes", 2),
    (7, "Orphaned", 99),
    (8, "Deep", 6),
]
TAGS = [
    (1, 1, "Espresso"),
    (2, 1, "pastry "),
    (3, 1, " Pastry"),
    (4, 1, ""),
    (5, 1, None),
    (6, 2, "Espresso"),
    (7, 2, "Oil"),
    (8, 98, "Lost"),
    (9, 1, "Terrace"),
]
INVALID_WKTS = [
    "unknown",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0, 1 1, 0 0))",
    "POLYGON ((0 0, 1 0, 1 1, 0",
    "POLYGON (0 0, 1 0, 1 1, 0 0)",
    "POLYGON ((0 0, 1 0, a b, 1 1, 0 0))",
    "LINESTRING (1 1)",
    "POINT (1 2 3)",
    "POINT (NaN 1)",
    "POINT (1e999 1)",
    "GEOMETRYCOLLECTION (POINT (1 2))",
    "POINT (1 2) x",
]
EMPTY_WKTS = ["POLYGON EMPTY", "multipolygon  empty", "MULTILINESTRING EMPTY"]
EDGE_CASE_BODIES = [
    None,
    "",
    "  ",
    "{}",
    "{}  ",
    " {}",
    "{ }",
    "[]",
    "[{}]",
    "[1, {}]",
    '["{}"]',
    "42",
    "null",
    '"{}"',
    "{bad",
    '{"city":"Île"} x',
    '{"city":"Île"},{}',
    '{"city":"Île",}',
    "{'city':'Île'}",
    '{"radius":NaN}',
    '{"city":null,"city":"Île"}',
    '{"city":"Île","city":"Nope"}',
    '{"City":"Nope"}',
    '{"name":1.50}',
    '{"name":true}',
    '{"name":"{braces}"}',
    '{"name":{"name":"A"},"city":["Île"]}',
    '{"n\\u0061me":"A"}',
    '[{"name":"A"},7]',
    '{"latitude":"","longitude":" ","radius":""}',
    '{"latitude":91}',
    '{"latitude":91,"longitude":0}',
    '{"latitude":1e999,"longitude":"Infinity","radius":"1d"}',
    '{"latitude":" +.5e1 ","longitude":"5.","radius":2e7}',
    '{"country":"XA  cut"}',
    '{"country":"    cut"}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    feed_rows = [_random_delivery_row(rng) for _ in range(500)]
    return {
        "cities": CITIES,
        "categories": CATEGORIES,
        "tag_names": TAGS,
        "brands": [(1, "B1", "Acme"), (2, "b2 ", "Acme"), (3, "B3", "Zenith")],
        "search_settings": [
            (1, "DefaultLongiutude", "5"),
            (2, "defaultlongitude ", "-112.0738"),
            (3, "DefaultRadius", "wide"),
        ],
        "places": [_random_place(rng, key) for key in range(1, 241)],
        "place_tags": [(rng.randint(1, 250), rng.randint(1, 11)) for _ in range(700)],
        "place_feed": feed_rows + rng.sample(feed_rows, 40),
        "place_csv_lines": _random_csv_lines(rng),
        "search_requests": _random_requests(rng),
        "search_centres": [_random_centre(rng, key) for key in range(1, 61)],
        "search_areas": [(key, _random_edge_case_wkt(rng)) for key in range(1, 81)],
    }


def _random_point(rng) -> tuple[float, float]:
    latitude, longitude = rng.choice(TOWN_COORDINATES)
    if rng.random() < 0.3:
        return latitude, longitude
    if latitude > 89:
        return min(90.0, latitude + rng.uniform(-0.001, 0.001)), rng.uniform(-180, 180)
    return latitude + rng.gauss(0, 0.0012), longitude + rng.gauss(0, 0.0012)


def _shape(rng, geometry_types) -> str:
    step = rng.choice([2.0**-11] * 6 + [2.0**-6, 0.25, 64.0])

    def random_coords(n: int) -> list[str]:
        x, y = rng.randint(-8, 8), rng.randint(-8, 8)
        return [
            f"{-112.0703125 + (x + rng.randint(0, 5)) * step}"
            f" {33.48828125 + (y + rng.randint(0, 5)) * step}"
            for _ in range(n)
        ]

    def format_list(items) -> str:
        return f"({rng.choice([', ', ',', ' , ']).join(items)})"

    def random_ring() -> str:
        coords = random_coords(rng.choice([3, 3, 4, 5, 70]))
        return format_list([*coords, coords[0]])

    def random_polygon() -> str:
        return format_list(random_ring() for _ in range(rng.choice([1, 1, 2])))

    builders = {
        "POINT": lambda: format_list(random_coords(1)),
        "LINESTRING": lambda: format_list(random_coords(3)),
        "POLYGON": random_polygon,
        "MULTIPOINT": lambda: format_list(
            rng.choice([p, f"({p})"]) for p in random_coords(3)
        ),
        "MULTILINESTRING": lambda: format_list(
            format_list(random_coords(2)) for _ in range(2)
        ),
        "MULTIPOLYGON": lambda: format_list(
            random_polygon() for _ in range(rng.choice([1, 2]))
        ),
    }
    geometry_type = rng.choice(geometry_types)
    return f"{rng.choice([geometry_type, geometry_type.lower()])}{rng.choice([' ', ''])}{builders[geometry_type]()}"


def _random_footprint(rng) -> str:
    if rng.random() < 0.2:
        return rng.choice(EMPTY_WKTS)
    duplicate_rng = random.Random(rng.randrange(3))
    geometry_types = ["POLYGON"] * 4 + ["MULTIPOLYGON", "MULTIPOINT", "MULTILINESTRING"]
    return _shape(duplicate_rng if rng.random() < 0.2 else rng, geometry_types)


def _random_edge_case_wkt(rng) -> str | None:
    edge_cases = [
        rng.choice([None, "", " "]),
        rng.choice(INVALID_WKTS),
        _shape(rng, ["POINT", "LINESTRING"]),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.25 else _random_footprint(rng)


def _random_place(rng, key: int) -> tuple:
    parent_key = rng.choice(
        [None, None, None, key - 1, key - 1, key + 1, 7, rng.randint(1, 250)]
    )
    return (
        key,
        rng.choice(["p{}", "P{}", "p{} "]).format(key),
        key if key == 30 else parent_key,
        rng.choice([None, 1, 1, 2, 3, 4]),
        rng.choice([None, 1, 2, 4, 4, 4, 5, 6, 7, 8, 9]),
        rng.choice(["00100", "", "Q1 "]),
        rng.choice(NAMES),
        *_random_point(rng),
        rng.choice([1, 1, 1, 2, 3, 4, 6]),
        rng.choice(HOURS),
        "POLYGON",
        _random_footprint(rng),
    )


def _random_delivery_row(rng) -> dict:
    def random_place_id() -> str:
        return rng.choice(["p{}", "P{}", "p{} "]).format(rng.randint(150, 400))

    latitude, longitude = _random_point(rng)
    row = {
        "id": random_place_id(),
        "parent_id": rng.choice(
            [None, None, random_place_id(), random_place_id(), "mall"]
        ),
        "brand": rng.choice(["Acme", "ACME", "Other"]),
        "brand_id": rng.choice([None, "b1", "B2", "B8", "b8 ", "B9"]),
        "top_category": rng.choice(
            [None, "food and drink", "Motors ", "Cafes", "New", "NEW", "Orphaned"]
        ),
        "sub_category": rng.choice([None, "CAFES", "Deep", "New", "new "]),
        "category_tags": rng.choice(
            [None, "", "espresso,Pastry", "Oil, Oil,,OIL ", "Lost", "fresh,Fresh"]
        ),
        "postal_code": rng.choice(["00100", "", "Q1"]),
        "location_name": rng.choice(NAMES),
        "latitude": latitude,
        "longitude": longitude + rng.choice([0, 0, 0, 360, -720]),
        "country_code": rng.choice(["XA", "xa", "XB"]),
        "city": rng.choice(["Orsavelle", "ORSAVELLE ", "île", "Newtown", "NEWTOWN"]),
        "region": rng.choice(["MV", "mv "]),
        "operation_hours": rng.choice(HOURS),
        "geometry_type": rng.choice(["POINT", "POLYGON"]),
        "polygon_wkt": _random_edge_case_wkt(rng),
        "batch_no": rng.choice([-1, 2, 3, 10]),
    }
    if rng.random() < 0.12:
        row[rng.choice(DELIVERY_COLUMNS)] = None
    if rng.random() < 0.08:
        invalid_fields = [
            ("latitude", 90.5),
            ("latitude", NAN),
            ("longitude", -INF),
            ("longitude", NAN),
            ("region", "🌿" * 5),
        ]
        row.update([rng.choice(invalid_fields)])
    return row


def _random_csv_lines(rng) -> list[tuple]:
    header = ",".join(DELIVERY_COLUMNS)

    def random_line() -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            list(_random_delivery_row(rng).values())[:-1]
        )
        line = buffer.getvalue().removesuffix("\r\n")
        malformed_lines = [
            "",
            "  ",
            header,
            line[:-1],
            line[:40],
            line + ",",
            "," * 16,
            "#" + line,
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else line

    return [
        (
            file_id,
            line_no,
            batch_no,
            (header if line_no == 1 else random_line()) + line_ending,
        )
        for file_id, batch_no, line_ending in [
            (1, 1, ""),
            (2, 1, "\r"),
            (3, 2, ""),
            (4, 5, "\r"),
            (5, 6, ""),
        ]
        for line_no in range(1, 61)
    ]


def _random_centre(rng, key: int) -> tuple:
    edge_case_points = [
        (None, 1.0),
        (91.0, 1.0),
        (1.0, NAN),
        (-33.4886, 67.9262),
        (-89.0, 10.0),
        (33.4886, 247.9262),
    ]
    point = rng.choice(edge_case_points) if rng.random() < 0.25 else _random_point(rng)
    return (
        key,
        *point,
        rng.choice(
            [None, NAN, 0.0, -1.0, 30.0, 150.0, 150.0, 900.0, 6e4, 7e6, 1.5e7, INF]
        ),
    )


def _random_request_body(rng) -> str:
    latitude, longitude = _random_point(rng)
    radius_filter = {
        "latitude": str(latitude),
        "longitude": longitude,
        "radius": rng.choice([None, 0, 90, "400", 1.3e7]),
    }
    filters = [
        {"country": rng.choice(["xa", "XB ", "ZZ"])},
        {"region": rng.choice(["MV", "nw", ""])},
        {"city": rng.choice(["ORSAVELLE", "île", "Nowhere", "Newtown"])},
        {"category": rng.choice(["food and drink", "Motors", "Cafes", "Deep", "New"])},
        {"name": rng.choice(NAMES)},
        {"polygonWKT": _random_edge_case_wkt(rng)},
        radius_filter,
        radius_filter,
    ]
    return json.dumps(
        {
            k: v
            for fields in rng.sample(filters, rng.randint(1, 4))
            for k, v in fields.items()
        }
    )


def _random_requests(rng) -> list[tuple]:
    sunday_night = datetime(2030, 1, 6, 21, tzinfo=UTC)
    requests = []
    for request_id, body in enumerate(
        [*EDGE_CASE_BODIES, *(_random_request_body(rng) for _ in range(160))]
    ):
        sent_at = sunday_night + timedelta(
            minutes=10 * rng.randint(0, 110), microseconds=rng.choice([0, 0, 1])
        )
        received_at = sent_at + timedelta(minutes=rng.choice([0, 10, 11, 3000]))
        requests.append(
            (
                request_id,
                rng.choice([None, 1, 1, 2, 3]),
                rng.choice([None, *[sent_at] * 6]),
                received_at,
                body,
            )
        )
    return requests + rng.sample(requests, 20)
