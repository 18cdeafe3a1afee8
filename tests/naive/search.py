"""Reference search that evaluates each request with a full scan of the places."""

from functools import cache
from types import SimpleNamespace as Row

from tests.naive import earth, shapes
from tests.naive.catalog import NaiveCatalog
from tests.naive.text import is_blank, form, parse_number, parse_strict_json

_MAX_LENGTHS = {"country": 4, "region": 8, "city": 50, "name": 150, "category": 250}
_NUMERIC_FIELDS = ["latitude", "longitude", "radius"]


def parse_request(body) -> Row:
    null_criteria = dict.fromkeys([*_MAX_LENGTHS, *_NUMERIC_FIELDS, "polygon_wkt"])
    if form(body) in (None, "", "{}"):
        return Row(form="empty", **null_criteria)
    request = parse_strict_json(body, parse_float=str, parse_int=str)
    if isinstance(request, list) and request:
        request = request[0]
    if not isinstance(request, dict):
        return Row(form="invalid", **null_criteria)

    def get_text(key: str, max_length: int | None):
        value = request.get(key)
        value = str(value).lower() if isinstance(value, bool) else value
        return value[:max_length] if isinstance(value, str) else None

    criteria = {
        key: None if is_blank(get_text(key, max_length)) else get_text(key, max_length)
        for key, max_length in _MAX_LENGTHS.items()
    }
    criteria |= {
        key: 0.0 if form(get_text(key, 50)) == "" else parse_number(get_text(key, 50))
        for key in _NUMERIC_FIELDS
    }
    area_wkt = (
        None if is_blank(get_text("polygonWKT", None)) else get_text("polygonWKT", None)
    )
    is_out_of_range = (
        abs(criteria["latitude"] or 0) > 90 and criteria["longitude"] is not None
    )
    if is_out_of_range or (area_wkt and not shapes.parse(area_wkt)):
        return Row(form="invalid", **null_criteria)
    return Row(form="criteria", **criteria, polygon_wkt=area_wkt)


def apply_defaults(criteria: Row, catalog: NaiveCatalog) -> Row:
    def get_setting(default: float, *names: str) -> float:
        values = [
            row.value
            for _, row in sorted(catalog.settings.items())
            if form(row.name) in names
        ]
        return (
            default
            if not values or parse_number(values[-1]) is None
            else parse_number(values[-1])
        )

    overrides = {"defaulted": "none"}
    if criteria.form == "empty" or (
        criteria.radius is not None and criteria.radius <= 0
    ):
        overrides = {
            "defaulted": "radius",
            "radius": get_setting(200.0, "defaultradius"),
        }
    if criteria.form == "empty":
        overrides["defaulted"] = "all"
        overrides["latitude"] = get_setting(33.48838968274543, "defaultlatitude")
        overrides["longitude"] = get_setting(
            -112.07406594551456, "defaultlongiutude", "defaultlongitude"
        )
    return Row(**{**vars(criteria), **overrides})


def _matches(criterion, value) -> bool:
    return criterion is None or form(criterion) == form(value)


def _matches_city(criteria: Row, city) -> bool:
    pairs = [
        (criteria.city, city.name),
        (criteria.region, city.region),
        (criteria.country, city.country_code),
    ]
    return all(_matches(*pair) for pair in pairs)


def status(criteria: Row, catalog: NaiveCatalog) -> tuple:
    if criteria.form == "invalid":
        return "invalid_request", None, None
    n_cities = sum(_matches_city(criteria, city) for city in catalog.cities.values())
    top_categories = [
        catalog.category_path(Row(category_key=key))[0] for key in catalog.categories
    ]
    n_categories = sum(
        name is not None and _matches(criteria.category, name)
        for name in top_categories
    )
    return (
        "no_cities" if not n_cities else "ok" if n_categories else "no_categories",
        n_cities,
        n_categories,
    )


def get_searchable_places(catalog: NaiveCatalog) -> list[Row]:
    """Return searchable places sorted by id, with `city`, `top` category and `result` fields."""
    searchable = []
    for place in sorted(catalog.places.values(), key=lambda place: place.id):
        city, (top_category, sub_category) = catalog.cities.get(
            place.city_key
        ), catalog.category_path(place)
        if city and top_category is not None:
            result = {
                "id": place.id,
                "parent_id": catalog.parent_id(place),
                "country_code": city.country_code,
                "region_code": city.region,
                "city_name": city.name,
                "point": {
                    "type": "Point",
                    "coordinates": [place.longitude, place.latitude],
                },
                "category": top_category,
                "sub_category": sub_category,
                "polygon": shapes.parse(place.footprint).geojson,
                "location_name": place.location_name,
                "postal_code": place.postal_code,
                "operation_hours": place.operation_hours,
            }
            searchable.append(
                Row(
                    **{
                        **vars(place),
                        "city": city,
                        "top": top_category,
                        "result": result,
                    }
                )
            )
    return searchable


def document(place: Row) -> dict:
    hours = parse_strict_json(place.operation_hours)
    fields = {
        **place.result,
        "operation_hours": hours if isinstance(hours, (dict, list)) else None,
    }
    return {name: value for name, value in fields.items() if value is not None}


def find(body, catalog: NaiveCatalog, places: list[Row]) -> list[Row]:
    criteria = apply_defaults(parse_request(body), catalog)
    if criteria.form == "invalid":
        return []
    if None not in earth.point(criteria):
        radius = -1 if criteria.radius is None else criteria.radius
        places = [
            p
            for p in places
            if earth.is_within_radius(earth.point(criteria), earth.point(p), radius)
        ]
    if criteria.polygon_wkt:
        area = shapes.parse(criteria.polygon_wkt)
        places = [
            p for p in places if shapes.intersect(area, shapes.parse(p.footprint))
        ]
    return [
        p
        for p in places
        if _matches(criteria.name, p.location_name)
        and _matches(criteria.category, p.top)
        and _matches_city(criteria, p.city)
    ]


def evaluate_requests(requests, catalog: NaiveCatalog) -> list[Row]:
    """Deduplicate requests by id and return each with its `status` and matches (`found`)."""
    places = get_searchable_places(catalog)
    return [
        Row(
            **vars(request),
            status=status(parse_request(request.body), catalog)[0],
            found=find(request.body, catalog, places),
        )
        for request in {request.request_id: request for request in requests}.values()
    ]


@cache
def answers(data) -> list[Row]:
    return evaluate_requests(data.search_requests, NaiveCatalog(data))
