"""Reference validation, CSV parsing, and a sequential batch-by-batch, row-by-row import."""

import csv
import math
from collections import Counter
from copy import copy
from itertools import count
from types import SimpleNamespace as Row

from placeloom.schemas import (
    DELIVERY_COLUMNS,
    DELIVERY_REQUIRED_COLUMNS,
    DELIVERY_MAX_LENGTHS,
)
from tests.naive import shapes
from tests.naive.earth import wrap_longitude
from tests.naive.text import is_blank, form, nulls_first_key, parse_number
from tests.support import group_by


def _split_fields(line: str) -> list[str]:
    """Split a CSV line, preserving carriage returns, which the csv module treats as line ends."""
    fields = next(csv.reader([line.replace("\r", "\0")], strict=True))
    return [field.replace("\0", "\r") for field in fields]


def parse_csv_lines(lines) -> list[Row]:
    rows = []
    for record in lines:
        line = record.line.removesuffix("\r")
        if record.line_no == 1 or is_blank(line):
            continue
        try:
            fields = dict(zip(DELIVERY_COLUMNS, _split_fields(line), strict=True))
            values = {name: text or None for name, text in fields.items()}
            for name in ("latitude", "longitude"):
                values[name] = values[name] and float(parse_number(values[name]))
            rows.append(Row(batch_no=record.batch_no, **values, bad_line=None))
        except (csv.Error, ValueError, TypeError):
            rows.append(
                Row(
                    batch_no=record.batch_no,
                    **dict.fromkeys(DELIVERY_COLUMNS),
                    bad_line=line
                )
            )
    return rows


def reasons(row) -> list[str]:
    values = vars(row)
    shape = shapes.parse(row.polygon_wkt)
    violations = {
        "missing": any(values[name] is None for name in DELIVERY_REQUIRED_COLUMNS),
        "too_long": any(
            len(values[name] or "") > max_length
            for name, max_length in DELIVERY_MAX_LENGTHS.items()
        ),
        "nameless_brand": row.brand_id is not None and row.brand is None,
        "bad_point": not (
            abs(row.latitude or 0) <= 90 and math.isfinite(row.longitude or 0)
        ),
        "bad_footprint": not is_blank(row.polygon_wkt)
        and (not shape or shape.kind in ("POINT", "LINESTRING")),
    }
    return [reason for reason, is_violated in violations.items() if is_violated]


def accepted(rows) -> list[Row]:
    """Return the valid rows in batch order, deduplicated by batch and normalised id."""
    rows_by_key = group_by(
        (row for row in rows if not reasons(row)),
        lambda row: (row.batch_no, form(row.id)),
    )
    return [
        min(
            rows_by_key[key],
            key=lambda row: nulls_first_key(
                vars(row)[name] for name in DELIVERY_COLUMNS
            ),
        )
        for key in sorted(rows_by_key)
    ]


class NaiveCatalog:
    def __init__(self, data=None):
        def index_by_key(table: str, key: str) -> dict:
            return {getattr(row, key): copy(row) for row in getattr(data, table, [])}

        self.places = index_by_key("places", "place_key")
        self.cities = index_by_key("cities", "city_key")
        self.categories = index_by_key("categories", "category_key")
        self.brands = index_by_key("brands", "brand_key")
        self.tags = index_by_key("tag_names", "tag_key")
        self.settings = index_by_key("search_settings", "setting_id")
        self.place_tags = {
            (row.place_key, row.tag_key) for row in getattr(data, "place_tags", [])
        }
        self.ledger = []
        self._keys = count(10**15)

    def category_path(self, place) -> tuple:
        category = self.categories.get(place.category_key)
        if category and category.parent_key is None:
            return category.name, None
        parent = category and self.categories.get(category.parent_key)
        return (parent.name, category.name) if parent else (None, None)

    def parent_id(self, place):
        return (
            self.places[place.parent_key].id
            if place.parent_key in self.places
            else None
        )

    def listing(self) -> list[tuple]:
        tag_counts = Counter(place_key for place_key, _ in self.place_tags)
        rows = []
        for key, p in self.places.items():
            brand = self.brands.get(p.brand_key)
            city = self.cities.get(p.city_key)
            rows.append(
                (p.id, self.parent_id(p))
                + ((brand.brand_id, brand.name) if brand else (None, None))
                + self.category_path(p)
                + (
                    (city.country_code, city.region, city.name)
                    if city
                    else (None, None, None)
                )
                + (p.postal_code, p.location_name, p.latitude, p.longitude)
                + (p.operation_hours, p.geometry_type, tag_counts[key])
            )
        return rows

    def load(self, rows) -> "NaiveCatalog":
        for batch_no, batch in sorted(group_by(rows, lambda row: row.batch_no).items()):
            tables = [
                self.brands,
                self.cities,
                self.categories,
                self.tags,
                self.place_tags,
            ]
            sizes_before = list(map(len, tables))
            accepted_rows = accepted(batch)
            n_rejected = sum(bool(reasons(row)) for row in batch)
            change_counts = self._apply([copy(row) for row in accepted_rows])
            insert_counts = [
                len(table) - size for table, size in zip(tables, sizes_before)
            ]
            self.ledger.append(
                (
                    batch_no,
                    len(batch),
                    n_rejected,
                    len(batch) - n_rejected - len(accepted_rows),
                    *insert_counts,
                    *change_counts,
                )
            )
        return self

    def _key_of(self, table: dict, natural_key: dict, **attributes) -> int:
        def normalise(value):
            return form(value) if isinstance(value, str) else value

        for key, row in table.items():
            if all(
                normalise(getattr(row, name)) == normalise(value)
                for name, value in natural_key.items()
            ):
                return key
        key = next(self._keys)
        table[key] = Row(**natural_key, **attributes)
        return key

    def _resolve(self, rows) -> None:
        """Assign dimension keys in sorted order, so new entries use the first-sorting spelling."""

        def sorted_non_null(*columns):
            non_null_rows = [
                row
                for row in rows
                if all(vars(row)[name] is not None for name in columns)
            ]
            return sorted(
                non_null_rows, key=lambda row: [vars(row)[name] for name in columns]
            )

        for row in rows:
            row.brand_key = row.category_key = None
            row.tag_keys = []
        for row in sorted_non_null("brand_id", "brand"):
            row.brand_key = self._key_of(
                self.brands, {"brand_id": row.brand_id}, name=row.brand
            )
        for row in sorted_non_null("city", "region", "country_code"):
            city = {
                "name": row.city,
                "region": row.region,
                "country_code": row.country_code,
            }
            row.city_key = self._key_of(self.cities, city)
        for row in sorted_non_null("top_category"):
            root = {"parent_key": None, "name": row.top_category}
            row.root_key = row.category_key = self._key_of(self.categories, root)
        for row in sorted_non_null("sub_category", "top_category"):
            row.category_key = self._key_of(
                self.categories, {"parent_key": row.root_key, "name": row.sub_category}
            )
        tags = [
            (tag, row)
            for row in sorted_non_null("top_category", "category_tags")
            for tag in row.category_tags.split(",")
        ]
        for tag, row in sorted(tags, key=lambda pair: pair[0]):
            row.tag_keys.append(
                self._key_of(self.tags, {"top_category_key": row.root_key, "name": tag})
            )

    def _apply(self, rows) -> tuple[int, int, int]:
        self._resolve(rows)
        keys_by_id = {form(place.id): key for key, place in self.places.items()}

        def insert_if_absent(row, **overrides) -> bool:
            place = Row(**{**vars(row), "parent_key": None, **overrides})
            if form(place.id) in keys_by_id:
                return False
            place.longitude = wrap_longitude(row.longitude)
            place.footprint = (
                "POLYGON EMPTY" if is_blank(row.polygon_wkt) else row.polygon_wkt
            )
            keys_by_id[form(place.id)] = next(self._keys)
            self.places[keys_by_id[form(place.id)]] = place
            return True

        n_places = sum(map(insert_if_absent, rows))
        children = sorted(
            (row for row in rows if row.parent_id is not None), key=lambda row: row.id
        )
        placeholder_values = dict(
            location_name="",
            postal_code="",
            operation_hours="",
            brand_key=None,
            category_key=None,
        )
        n_placeholders = sum(
            insert_if_absent(row, id=row.parent_id, **placeholder_values)
            for row in children
        )
        n_links = 0
        for row in children:
            place, parent_key = (
                self.places[keys_by_id[form(row.id)]],
                keys_by_id[form(row.parent_id)],
            )
            n_links += place.parent_key != parent_key
            place.parent_key = parent_key
        self.place_tags |= {
            (keys_by_id[form(row.id)], tag_key)
            for row in rows
            for tag_key in row.tag_keys
        }
        return n_places, n_placeholders, n_links
