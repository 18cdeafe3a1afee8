"""Test the tables written by the individual import steps."""

import pytest

from placeloom import CatalogStore
from placeloom.analytics.inventory import find_dangling_references
from placeloom.jobs import import_steps
from placeloom.operators.views import catalog_listing
from placeloom.sources.csv_files import HEADER, read_delivery
from tests.naive.catalog import parse_csv_lines
from tests.support import (
    assert_same_rows,
    make_delivery_row,
    to_records,
    settings,
    make_place_row,
    write_dataset,
)

CSV_RECORD = "a,,,,,,,007,Name,1,2,XA,Alder,R1,,POINT,"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    feed = [
        make_delivery_row(
            "P1",
            brand="New",
            brand_id="b1",
            top_category="auto",
            category_tags="oil,Wax",
        ),
        make_delivery_row(
            "x", 2, brand="Zed", brand_id="B2", city="Birch", category_tags="Stray"
        ),
        make_delivery_row(
            "y", 2, top_category="Food", sub_category="Cafe", category_tags="Tea"
        ),
        make_delivery_row("y", 3, location_name="Later"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("steps"),
        place_feed=feed,
        places=[make_place_row(1)],
        cities=[(1, "Alder", "R1", "XA")],
        brands=[(1, "B1", "Acme")],
        categories=[(1, "Auto")],
        tag_names=[(1, 1, "Oil")],
    ).folder


def run_and_read_output(spark, job, input_dir: str, tmp_path, table: str = "") -> list:
    if not (tmp_path / "out").exists():
        job(spark, input_dir, str(tmp_path / "out"))
    return to_records(spark.read.parquet(str(tmp_path / "out" / table)))


def test_brand_dimension_preserves_keys_and_names_and_inserts_new_brand(
    spark, folder, tmp_path
):
    brands = {
        b.name: b
        for b in run_and_read_output(
            spark, import_steps.brand_dimension, folder, tmp_path
        )
    }
    assert brands.keys() == {"Acme", "Zed"} and brands["Zed"].brand_id == "B2"
    assert brands["Acme"].brand_key == 1 != brands["Zed"].brand_key


def test_city_dimension_preserves_keys_and_inserts_new_city(spark, folder, tmp_path):
    cities = run_and_read_output(spark, import_steps.city_dimension, folder, tmp_path)
    assert sorted((c.name, c.region, c.city_key == 1) for c in cities) == [
        ("Alder", "R1", True),
        ("Birch", "R1", False),
    ]


def test_new_child_category_references_new_root(spark, folder, tmp_path):
    rows = run_and_read_output(spark, import_steps.category_hierarchy, folder, tmp_path)
    names_by_key = {row.category_key: row.name for row in rows}
    assert names_by_key[1] == "Auto" and len(names_by_key) == len(rows)
    parents = {row.name: names_by_key.get(row.parent_key) for row in rows}
    assert parents == {"Auto": None, "Food": None, "Cafe": "Food"}


def test_new_tags_reference_root_categories_and_orphan_tags_are_skipped(
    spark, folder, tmp_path
):
    tags, categories, skipped = (
        run_and_read_output(spark, import_steps.tag_dimension, folder, tmp_path, table)
        for table in ("tag_names", "categories", "skipped")
    )
    root_names = {1: "Auto", **{row.category_key: row.name for row in categories}}
    assert {(root_names[t.top_category_key], t.name) for t in tags} == {
        ("Auto", "Wax"),
        ("Food", "Tea"),
    }
    assert [(row.id, row.category_tags) for row in skipped] == [("x", "Stray")]


def test_appending_places_preserves_referential_integrity(spark, folder, tmp_path):
    assert import_steps.poi_append(spark, folder, str(tmp_path)).count() == 2
    assert import_steps.poi_append(spark, folder, str(tmp_path)).count() == 0
    catalog = CatalogStore(spark, str(tmp_path)).catalog()
    assert_same_rows(
        catalog_listing(catalog).select(
            "id", "location_name", "city", "brand", "sub_category"
        ),
        [
            ("p1", "Place 1", "Alder", None, None),
            ("x", "Place x", "Birch", "Zed", None),
            ("y", "Place y", "Alder", None, "Cafe"),
        ],
    )
    assert find_dangling_references(catalog).count() == 0


def test_csv_ingest_parses_rows_and_quarantines_malformed_lines(spark, data, tmp_path):
    expected = parse_csv_lines(data.place_csv_lines)
    ingested_df = import_steps.csv_ingest(spark, data.folder, str(tmp_path))
    assert_same_rows(ingested_df, [vars(row).values() for row in expected])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [(row.batch_no, row.bad_line) for row in expected if row.bad_line],
    )


def test_read_delivery_skips_only_first_line_and_blank_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    body_lines = ["\t", "\r\r", "  ", "", "\r", HEADER, "\0", *[CSV_RECORD] * 40]
    for name, first_line in [
        ("usual", HEADER),
        ("headless", CSV_RECORD),
        ("blank", ""),
    ]:
        (tmp_path / f"{name}.csv").write_bytes(
            "\n".join([first_line, *body_lines]).encode()
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, small_split_conf):
        delivery_df = read_delivery(spark, str(tmp_path), batch_no=1).select(
            "id", "bad_line"
        )
        malformed = [(None, line) for line in ("\t", "\r", HEADER, "\0")]
        assert_same_rows(delivery_df, [*malformed, *[("a", None)] * 40] * 3)
