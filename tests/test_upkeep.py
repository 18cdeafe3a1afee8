"""Test that compaction preserves rows, rollback reverts one batch and merges update references."""

from collections import Counter

import pytest

from placeloom import (
    CatalogStore,
    compact,
    import_deliveries,
    merge_duplicates,
    withdraw,
)
from placeloom.jobs import upkeep
from placeloom.operators.views import catalog_listing
from placeloom.plans.maintenance import CompactionError
from placeloom.schemas import CATALOG_PRIMARY_KEYS, CATALOG_SCHEMAS
from placeloom.sources.tables import read_table
from tests.naive import shapes
from tests.naive.catalog import NaiveCatalog
from tests.naive.text import form
from tests.support import (
    assert_same_rows,
    make_delivery_row,
    make_df,
    to_records,
    make_place_row,
    to_tuples,
    write_dataset,
)


def snapshot_catalog(store: CatalogStore) -> dict[str, Counter]:
    catalog = store.catalog()
    return {name: Counter(to_tuples(catalog.table(name))) for name in CATALOG_SCHEMAS}


def test_compaction_merges_files_and_preserves_rows(spark, awkward, tmp_path):
    reference = NaiveCatalog(awkward).load(awkward.place_feed)
    expected = []
    for row, place in zip(reference.listing(), reference.places.values()):
        bbox = (
            shapes.parse(place.footprint).box if "(" in place.footprint else [None] * 4
        )
        expected.append((*row, *bbox))
    assert_same_rows(
        upkeep.catalog_compaction(spark, awkward.folder, str(tmp_path)), expected
    )

    store = CatalogStore(spark, str(tmp_path))
    before = snapshot_catalog(store.as_of(store.version - 1))
    assert snapshot_catalog(store) == before
    assert len(store.folders("ledger")) == 1
    assert_same_rows(store.read("ledger").drop("source"), reference.ledger)
    report = to_records(
        spark.read.parquet(f"{store.location}/compactions/{store.version}")
    )
    assert {
        entry.table_name: (entry.rows_before, entry.rows_after) for entry in report
    } == {name: (rows.total(), rows.total()) for name, rows in before.items()}
    assert (
        {entry.files_after for entry in report}
        == {1}
        != {entry.files_before for entry in report}
    )

    compact(store)
    import_deliveries(read_table(spark, awkward.folder, "place_feed"), store)
    assert snapshot_catalog(store) == before


def test_corrupt_compaction_is_not_committed(spark, small, tmp_path, monkeypatch):
    store = CatalogStore(spark, str(tmp_path)).start_from(small.folder)
    original_stage = store.stage
    version = store.version
    monkeypatch.setattr(
        store, "stage", lambda table, df: original_stage(table, df.fillna(""))
    )
    with pytest.raises(CompactionError, match="places"):
        compact(store)
    assert CatalogStore(spark, str(tmp_path)).version == version


def test_rollback_equals_importing_remaining_batches(spark, data, tmp_path):
    full_catalog = NaiveCatalog(data).load(data.place_feed)
    remaining = NaiveCatalog(data).load(
        row for row in data.place_feed if row.batch_no != 3
    )
    remaining_by_id = {form(row[0]): row[1:] for row in remaining.listing()}
    expected = []
    for place_id, *before in full_catalog.listing():
        after = remaining_by_id.get(form(place_id))
        action = (
            "removed"
            if after is None
            else "kept" if after == tuple(before) else "changed"
        )
        expected.append((form(place_id), action, *(after or [None] * len(before))))
    assert_same_rows(
        upkeep.delivery_rollback(spark, data.folder, str(tmp_path)), expected
    )

    store = CatalogStore(spark, str(tmp_path))
    old = snapshot_catalog(store.as_of(store.version - 1))
    new = snapshot_catalog(store)
    expected_tables = [
        remaining.places,
        remaining.cities,
        remaining.categories,
        remaining.brands,
        remaining.tags,
    ]
    assert [new[table].total() for table in CATALOG_PRIMARY_KEYS] == list(
        map(len, expected_tables)
    )
    for table in CATALOG_PRIMARY_KEYS:
        name_index = 2 if table == "tag_names" else 1
        new_keys, old_keys = (
            {(row[0], form(row[name_index])) for row in snapshot[table]}
            for snapshot in (new, old)
        )
        assert new_keys <= old_keys

    store.commit(completes=("feed", 50))
    version = store.version
    for withdrawn_empty_or_unknown_batch in (3, 50, 99):
        withdraw(store, withdrawn_empty_or_unknown_batch)
    assert store.version == version


def test_successive_rollbacks_across_sources_and_compaction(spark, tmp_path):
    def read_places() -> list[tuple]:
        return sorted(
            to_tuples(
                catalog_listing(store.catalog()).select("id", "parent_id", "city")
            )
        )

    store = CatalogStore(spark, str(tmp_path))
    feed = [
        make_delivery_row("a", 1, parent_id="m"),
        make_delivery_row("a", 2, parent_id="n", city="Birch"),
    ]
    import_deliveries(make_df(spark, "place_feed", feed), store)
    compact(store)
    import_deliveries(
        make_df(spark, "place_feed", [make_delivery_row("a", 1, city="Cedar")]),
        store,
        "other",
    )
    withdraw(store, 1)
    assert read_places() == [("a", "n", "Birch"), ("n", None, "Birch")]
    withdraw(store, 2)
    assert read_places() == [("a", None, "Cedar")]

    store.save(store.catalog())
    with pytest.raises(ValueError, match="other than by an import"):
        withdraw(store, 1, "other")


def test_merge_moves_attributes_tags_and_children_to_surviving_record(spark, tmp_path):
    footprint_wkt = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    places = [
        make_place_row(
            1, location_name="Mall", parent_key=3, operation_hours=" ", category_key=99
        ),
        make_place_row(
            2, location_name="Malls", parent_key=5, brand_key=7, category_key=1
        ),
        make_place_row(
            3,
            location_name="MALL",
            brand_key=8,
            operation_hours="{}",
            footprint=footprint_wkt,
        ),
        make_place_row(4, location_name="Bakery", parent_key=2),
        make_place_row(5, location_name="Own landlord", parent_key=5),
        make_place_row(6, location_name="", parent_key=404),
    ]
    dataset = write_dataset(
        tmp_path / "in", places=places, place_tags=[(1, 10), (2, 10), (3, 404)]
    )
    assert_same_rows(
        upkeep.duplicate_merge(spark, dataset.folder, str(tmp_path / "out")),
        [
            (1, "p1", None, 7, 99, "Mall", "{}", footprint_wkt, 2, 2),
            (4, "p4", 1, None, None, "Bakery", None, "POLYGON EMPTY", 0, 0),
            (5, "p5", 5, None, None, "Own landlord", None, "POLYGON EMPTY", 0, 0),
            (6, "p6", 404, None, None, "", None, "POLYGON EMPTY", 0, 0),
        ],
    )
    store = CatalogStore(spark, str(tmp_path / "out"))
    merged = snapshot_catalog(store)
    assert merged["place_tags"] == {(1, 10): 1, (1, 404): 1}
    merge_duplicates(store)
    assert snapshot_catalog(store) == merged
    assert_same_rows(store.read("redirects"), [("p2", "p1"), ("p3", "p1")])
