"""Test import rules and guarantees, and compare end-to-end imports with a row-by-row reference."""

import re
from types import SimpleNamespace

import pytest

from placeloom import CatalogStore, compact, import_csv, import_deliveries
from placeloom.analytics.inventory import find_dangling_references
from placeloom.jobs import imports
from placeloom.operators.arrivals import build_place_key_map, with_id_form
from placeloom.operators.views import catalog_listing
from placeloom.plans.importing import ImportRun
from placeloom.schemas import CATALOG_PRIMARY_KEYS, CATALOG_SCHEMAS
from placeloom.sources.csv_files import HEADER
from placeloom.sources.tables import read_table
from tests.naive import search
from tests.naive.catalog import NaiveCatalog, accepted, parse_csv_lines
from tests.support import (
    assert_same_rows,
    make_delivery_row,
    make_df,
    get_physical_plan,
    to_records,
    make_place_row,
    to_tuples,
    write_dataset,
)


def load(spark, store, *rows, source="feed"):
    import_deliveries(make_df(spark, "place_feed", rows), store, source)
    return {place.id: place for place in to_records(catalog_listing(store.catalog()))}


def test_multi_batch_import_matches_sequential_import(spark, data, tmp_path):
    expected = NaiveCatalog(data).load(data.place_feed)
    assert_same_rows(
        imports.incremental_import(spark, data.folder, str(tmp_path)),
        expected.listing(),
    )

    store = CatalogStore(spark, str(tmp_path))
    catalog = store.catalog()
    assert_same_rows(store.read("ledger").drop("source"), expected.ledger)
    assert_same_rows(
        catalog.places.select("id", "footprint"),
        [(p.id, p.footprint) for p in expected.places.values()],
    )
    assert store.read("quarantine").count() == len(data.place_feed) - len(
        accepted(data.place_feed)
    )
    assert {(p.place_key, p.id) for p in data.places} <= set(
        to_tuples(catalog.places.select("place_key", "id"))
    )
    for table, primary_key in CATALOG_PRIMARY_KEYS.items():
        keys = to_tuples(catalog.table(table).select(primary_key))
        assert len(keys) == len(set(keys))


def test_csv_import_matches_import_of_parsed_rows(spark, data):
    expected = NaiveCatalog(data).load(parse_csv_lines(data.place_csv_lines))
    assert_same_rows(imports.csv_import(spark, data.folder), expected.listing())


def test_initial_load_has_referential_integrity_and_default_settings(
    spark, data, tmp_path
):
    single_batch = [
        SimpleNamespace(**{**vars(row), "batch_no": 1}) for row in data.place_feed
    ]
    listing_df = imports.catalog_first_load(spark, data.folder, str(tmp_path))
    assert_same_rows(listing_df, NaiveCatalog().load(single_batch).listing())

    catalog = CatalogStore(spark, str(tmp_path)).catalog()
    assert find_dangling_references(catalog).count() == 0
    assert dict(to_tuples(catalog.search_settings.select("name", "value"))) == {
        "DefaultLatitude": "33.48838968274543",
        "DefaultLongiutude": "-112.07406594551456",
        "DefaultRadius": "200",
    }


def test_restarted_import_matches_uninterrupted_import(spark, awkward, tmp_path):
    expected = NaiveCatalog(awkward).load(awkward.place_feed)
    assert_same_rows(
        imports.import_restart(spark, awkward.folder, str(tmp_path)), expected.ledger
    )

    store = CatalogStore(spark, str(tmp_path))
    assert_same_rows(catalog_listing(store.catalog()), expected.listing())
    assert store.read("quarantine").count() == len(awkward.place_feed) - len(
        accepted(awkward.place_feed)
    )


def test_failure_between_commits_leaves_no_partial_batches(
    spark, awkward, tmp_path, monkeypatch
):
    feed_df = make_df(spark, "place_feed", map(vars, awkward.place_feed))
    store = CatalogStore(spark, str(tmp_path)).start_from(awkward.folder)
    original_commit = store.commit

    def fail_at_third_batch(*args, completes=None, **kwargs):
        if completes == ("feed", 3):
            raise OSError("made-up outage")
        original_commit(*args, completes=completes, **kwargs)

    monkeypatch.setattr(store, "commit", fail_at_third_batch)
    with pytest.raises(OSError):
        import_deliveries(feed_df, store)

    store = CatalogStore(spark, str(tmp_path))
    expected_after_failure = NaiveCatalog(awkward).load(
        row for row in awkward.place_feed if row.batch_no < 3
    )
    assert_same_rows(catalog_listing(store.catalog()), expected_after_failure.listing())
    import_deliveries(feed_df, store)
    assert_same_rows(
        catalog_listing(store.catalog()),
        NaiveCatalog(awkward).load(awkward.place_feed).listing(),
    )


def test_staged_rows_are_not_visible_before_commit(spark, tmp_path):
    run = ImportRun(CatalogStore(spark, str(tmp_path)))
    run.stage_places(
        run.stage_dimensions(
            make_df(
                spark, "place_feed", [make_delivery_row("a"), make_delivery_row(None)]
            )
        )
    )
    reader = CatalogStore(spark, str(tmp_path))
    assert [
        reader.read(table).count() for table in ("places", "cities", "quarantine")
    ] == [0, 0, 0]


def test_import_is_idempotent(spark, awkward, tmp_path):
    store = CatalogStore(spark, str(tmp_path)).start_from(awkward.folder)
    rows = list(map(vars, awkward.place_feed))
    initial_listing = load(spark, store, *rows)
    version = store.version
    assert load(spark, store, *rows) == initial_listing
    assert store.version == version
    assert load(spark, store, *rows, source="sent again") == initial_listing
    compact(store)
    assert {
        place.id: place for place in to_records(catalog_listing(store.catalog()))
    } == initial_listing
    assert all(len(store.folders(table)) == 1 for table in CATALOG_SCHEMAS)


def test_later_batches_add_links_and_tags_without_updating_attributes(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    places = load(
        spark,
        store,
        make_delivery_row(
            "a",
            top_category="Auto",
            sub_category="Tires",
            category_tags="Oil",
            brand="Acme",
            brand_id="B1",
        ),
        make_delivery_row("b", parent_id="a"),
        make_delivery_row("d", parent_id="m", latitude=4.0),
        make_delivery_row("c", parent_id="M", latitude=3.0),
        make_delivery_row(
            "A ",
            2,
            location_name="Renamed",
            parent_id="d",
            top_category="AUTO",
            category_tags="oil,Wash",
        ),
        make_delivery_row("b", 2),
        make_delivery_row("m", 2, parent_id="a"),
        make_delivery_row("f", 2, brand="Other", brand_id="b1", category_tags="Stray"),
        make_delivery_row("g", 2, top_category="Tires"),
        make_delivery_row("h", 2, latitude=91.0),
    )
    assert sorted(places) == ["M", "a", "b", "c", "d", "f", "g"]
    assert (places["a"].location_name, places["a"].parent_id, places["a"].n_tags) == (
        "Place a",
        "d",
        2,
    )
    assert places["b"].parent_id == "a"
    assert (places["M"].location_name, places["M"].latitude, places["M"].parent_id) == (
        "",
        3.0,
        "a",
    )
    assert (places["f"].brand, places["f"].n_tags) == ("Acme", 0)
    assert (places["g"].top_category, places["g"].sub_category) == ("Tires", None)
    assert_same_rows(
        store.read("notices"),
        [(2, "renamed_brand", "b1", "Other", 1), (2, "skipped_tags", "f", "Stray", 1)],
    )
    assert to_tuples(store.read("quarantine").select("id", "verdict", "reasons")) == [
        ("h", "rejected", "bad_point")
    ]


def test_new_surrogate_keys_avoid_dangling_references_and_overflow(spark, tmp_path):
    places = [make_place_row(key, parent_key=key + 20_000) for key in range(20_000)]
    folder = write_dataset(
        tmp_path / "in", places=places, cities=[(2**63 - 1, "Last", "R1", "XA")]
    ).folder
    listing = load(
        spark,
        CatalogStore(spark, str(tmp_path / "out")).start_from(folder),
        make_delivery_row("new"),
    )
    assert listing["new"].city == "Alder"
    assert {(place.parent_id, place.city) for place in listing.values()} == {
        (None, None),
        (None, "Alder"),
    }


def test_malformed_csv_lines_are_quarantined(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        f'{HEADER}\r\na,,,,,,,007,"A, ""B""",1,2,XA,Alder,R1,,POINT,\r\nb,"cut\r\n'
    )
    store = CatalogStore(spark, str(tmp_path / "catalog"))
    import_csv(str(tmp_path / "one.csv"), store, batch_no=1)
    assert to_tuples(store.read("places").select("postal_code", "location_name")) == [
        ("007", 'A, "B"')
    ]
    assert to_tuples(store.read("quarantine").select("bad_line", "reasons")) == [
        ('b,"cut', "malformed_line")
    ]


def test_import_without_broadcasts(spark, awkward, without_broadcasts):
    expected = NaiveCatalog(awkward).load(awkward.place_feed)
    assert_same_rows(
        imports.incremental_import(spark, awkward.folder), expected.listing()
    )


def test_small_delivery_into_large_catalog_uses_broadcast_semi_join(
    spark, medium, with_tight_broadcasts, tmp_path
):
    rows = medium.place_feed[:12]
    store = CatalogStore(spark, str(tmp_path / "out")).start_from(medium.folder)
    feed = write_dataset(tmp_path / "in", place_feed=map(vars, rows))
    delivery_df = read_table(spark, feed.folder, "place_feed")
    key_map_df = build_place_key_map(
        with_id_form(delivery_df), store.catalog().places, base=0
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(key_map_df))
    import_deliveries(delivery_df, store)
    assert_same_rows(
        catalog_listing(store.catalog()), NaiveCatalog(medium).load(rows).listing()
    )


def test_search_after_import(spark, data):
    existing_ids = {place.id for place in data.places}
    expected = [
        (
            request.request_id,
            p.id,
            p.result["parent_id"],
            p.city.name,
            p.top,
            p.location_name,
            p.id not in existing_ids,
        )
        for request in search.evaluate_requests(
            data.search_requests, NaiveCatalog(data).load(data.place_feed)
        )
        for p in request.found
    ]
    assert_same_rows(imports.import_then_search(spark, data.folder), expected)
