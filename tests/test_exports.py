"""Test that exported files can be read back by Spark and by other readers."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq

from placeloom import Catalog
from placeloom.jobs import exports, reports_sql
from placeloom.plans.exports import export_csv
from placeloom.sources.csv_files import HEADER
from tests.naive import search
from tests.naive.catalog import NaiveCatalog, parse_csv_lines
from tests.support import (
    assert_same_rows,
    to_records,
    settings,
    make_place_row,
    to_tuples,
    write_dataset,
)


def test_json_lines_export(spark, data, tmp_path):
    expected = {
        place.id: search.document(place)
        for place in search.get_searchable_places(NaiveCatalog(data))
    }
    exported = to_records(
        exports.json_export(spark, data.folder, str(tmp_path / "out"))
    )
    lines = [
        line
        for file in tmp_path.glob("out/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(line.decode() for line in lines) == sorted(
        row.document for row in exported
    )
    assert sorted(row.id for row in exported) == sorted(expected)
    for row in exported:
        expected_doc = expected[row.id]
        assert json.dumps(search.parse_strict_json(row.document)) == json.dumps(
            expected_doc
        )
        assert (row.n_fields, row.has_polygon) == (
            len(expected_doc),
            "polygon" in expected_doc,
        )
        assert row.has_hours == ("operation_hours" in expected_doc)


def test_control_characters_round_trip_in_json_and_csv(spark, tmp_path):
    name, hours = 'a\nb\t"c" \\', '{\r\n"Mon": []\n}'
    data = write_dataset(
        tmp_path,
        places=[
            make_place_row(
                1, id=" #1 ", location_name=name, operation_hours=hours, category_key=1
            )
        ],
        cities=[(1, "null", "", "XA")],
        categories=[(1, "Shops", None)],
    )
    [row] = to_records(exports.json_export(spark, data.folder))
    assert (row.id, json.loads(row.document)["location_name"], row.has_hours) == (
        " #1 ",
        name,
        True,
    )
    [row] = to_records(exports.catalog_csv_export(spark, data.folder))
    assert (row.id, row.location_name, row.operation_hours, row.city) == (
        " #1 ",
        name,
        hours,
        "null",
    )


def test_csv_export_conforms_to_delivery_format(spark, awkward, tmp_path):
    exported_df = export_csv(
        Catalog.from_folder(spark, awkward.folder), str(tmp_path / "out")
    )
    lines = [
        SimpleNamespace(batch_no=0, line_no=line_no, line=line)
        for file in tmp_path.glob("out/*.csv")
        for line_no, line in enumerate(file.read_text("utf-8").split("\n"), 1)
    ]
    assert {record.line for record in lines if record.line_no == 1} == {HEADER}
    assert_same_rows(
        exported_df, [tuple(vars(row).values())[1:-1] for row in parse_csv_lines(lines)]
    )


def test_map_tile_export(spark, data, tmp_path):
    places = {
        place.id: place for place in search.get_searchable_places(NaiveCatalog(data))
    }
    tiles_df = exports.map_tile_export(spark, data.folder)
    counts = write_dataset(tmp_path, places=map(vars, places.values())).sql(
        reports_sql.TILE_COUNTS
    )
    assert_same_rows(
        tiles_df.select("tile_x", "tile_y", "n_features"),
        [row[1:4] for row in to_tuples(counts) if row[0] == 12],
    )
    for tile in to_records(tiles_df):
        collection = json.loads(tile.collection)
        results = [
            places.pop(id).result
            for id in sorted(feature["id"] for feature in collection["features"])
        ]
        footprints = [
            (result["polygon"] or {}).get("coordinates") and result["polygon"]
            for result in results
        ]
        features = [
            {
                "type": "Feature",
                "id": result["id"],
                "geometry": footprint or result["point"],
                "properties": {
                    key: result[key]
                    for key in ("location_name", "category", "sub_category")
                    if result[key] is not None
                },
            }
            for result, footprint in zip(results, footprints)
        ]
        assert collection == {"type": "FeatureCollection", "features": features}
        assert tile.n_footprints == sum(map(bool, footprints))
    assert not places


def test_spatial_layout_enables_file_skipping(spark, medium, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exports.spatial_layout(spark, medium.folder, str(tmp_path / "out"))
    file_pdfs = [
        pq.read_table(file).to_pandas() for file in tmp_path.glob("out/*.parquet")
    ]
    bbox_contains_point = [
        pdf.latitude.min() <= 33.49 <= pdf.latitude.max()
        and pdf.longitude.min() <= -112.07 <= pdf.longitude.max()
        for pdf in file_pdfs
    ]
    assert len(file_pdfs) == 8
    assert 1 <= sum(bbox_contains_point) <= 2
