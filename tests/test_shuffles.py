"""Test how often large columns are shuffled when the places table is too big to broadcast."""

import json
import re
from datetime import UTC, datetime

import pytest

from placeloom import Catalog, CatalogStore, compact, import_deliveries, withdraw
from placeloom.jobs import imports, searches, streams
from placeloom.models.conflation import Conflation
from placeloom.operators.joins import BROADCAST_SETTING
from placeloom.operators.similar_names import MatchThresholds, build_listings
from placeloom.operators.views import catalog_listing
from placeloom.sources.tables import read_table, write_table
from tests.support import (
    make_delivery_row,
    executed_plans,
    make_df,
    settings,
    make_place_row,
    to_tuples,
    write_dataset,
)

FOOTPRINT_WKT = "POLYGON ((20 10, 20.001 10, 20 10.001, 20 10))"
PLACE_KEYS = range(100, 200)


@pytest.fixture(autouse=True)
def with_only_dimensions_broadcast(spark):
    with settings(
        spark, {BROADCAST_SETTING: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write a synthetic dataset of places with one shared parent, all redelivered under new IDs."""
    body = '{"city": "Alder"}'
    return write_dataset(
        tmp_path_factory.mktemp("town"),
        places=[
            make_place_row(
                key,
                latitude=key / 10,
                category_key=1,
                parent_key=100,
                footprint=FOOTPRINT_WKT,
            )
            for key in PLACE_KEYS
        ],
        place_feed=[
            make_delivery_row(
                str(key),
                1 + key % 2,
                latitude=key / 10,
                parent_id="100",
                polygon_wkt=FOOTPRINT_WKT,
            )
            for key in PLACE_KEYS
        ],
        cities=[(1, "Alder", "R1", "XA")],
        categories=[(1, "Shops", None)],
        search_requests=[
            {
                "request_id": i,
                "received_at": datetime(2024, 1, 1, tzinfo=UTC),
                "body": body,
            }
            for i in range(3)
        ],
    )


def count_shuffles_with_columns(column_pattern: str, plans: list[str]) -> int:
    """Count the Exchange nodes in formatted plans with an input column matching the regex."""
    exchange_inputs = [
        re.search(rf"\({node_id}\) Exchange\nInput .*", plan)[0]
        for plan in plans
        for node_id in set(
            re.findall(r" Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0])
        )
    ]
    return sum(
        bool(re.search(rf"\b({column_pattern})#", line)) for line in exchange_inputs
    )


def test_pair_scoring_does_not_shuffle_footprints(spark, town):
    feed_df = read_table(spark, town.folder, "place_feed")
    with executed_plans(spark, "formatted") as plans:
        model = Conflation.of_feed(feed_df, Catalog.from_folder(spark, town.folder))
    assert count_shuffles_with_columns("footprint|polygon_wkt", plans) == 1
    matched_df = model.merged("NOT is_stored").select("delivered_id", "place_key")
    assert sorted(to_tuples(matched_df)) == [(str(key), key) for key in PLACE_KEYS]


def test_name_blocking_applies_only_to_dense_areas(spark, monkeypatch):
    dense_rows = [make_place_row(key, location_name=f"Stall {key}") for key in range(6)]
    sparse_rows = [
        make_place_row(key, location_name=f"Farm {key}", latitude=11.0)
        for key in (6, 7)
    ]
    places_df = build_listings(
        make_df(spark, "places", dense_rows + sparse_rows), "place_key"
    )
    blocked_names = set()
    original_blocks = MatchThresholds.blocks

    def spy_blocks(thresholds, names_df):
        blocked_names.update(name for (name,) in to_tuples(names_df.select("name")))
        return original_blocks(thresholds, names_df)

    monkeypatch.setattr(MatchThresholds, "blocks", spy_blocks)
    pairs_df = MatchThresholds(crowded_names=4).pairs(places_df, places_df)
    assert sorted(
        to_tuples(pairs_df.select("place_key", "right_place_key", "name_edits"))
    ) == [(a, b, int(a != b)) for a in range(8) for b in range(8) if (a < 6) == (b < 6)]
    assert blocked_names == {f"stall {key}" for key in range(6)}


def test_import_shuffles_records_twice_and_search_matches_once(spark, town):
    with executed_plans(spark, "formatted") as plans:
        results = to_tuples(imports.import_then_search(spark, town.folder))
    assert sorted(row[:3] for row in results) == [
        (request_id, f"p{key}", "p100") for request_id in range(3) for key in PLACE_KEYS
    ]
    import_plans = [plan for plan in plans if "is_placeholder" in plan]
    assert count_shuffles_with_columns("footprint|polygon_wkt", import_plans) == 2
    assert (
        sum(bool(re.search(r"want_region#\d+ = has_region", plan)) for plan in plans)
        == 1
    )


def extract_response_ids(response: str) -> list[str]:
    return [document["id"] for document in json.loads(response)["data"]]


def test_pagination_shuffles_documents_once(spark, town):
    with executed_plans(spark, "formatted") as plans:
        pages_df = searches.response_pages(spark, town.folder, page_size=30)
    assert count_shuffles_with_columns("documents?|response", plans) == 1
    sorted_pages = sorted(
        to_tuples(pages_df.select("request_id", "page_no", "response"))
    )
    assert [i for *_, page in sorted_pages for i in extract_response_ids(page)] == 3 * [
        f"p{key}" for key in PLACE_KEYS
    ]


def test_micro_batch_shuffles_documents_once(spark, town):
    with executed_plans(spark, "formatted") as plans:
        results_df = streams.streaming_search(spark, town.folder)
    assert count_shuffles_with_columns("documents?|response_part", plans) == 1
    assert sorted(to_tuples(results_df)) == [
        (i, "ok", 100, "p100", "p199") for i in range(3)
    ]


def test_assembled_responses_are_written_without_extra_shuffle(spark, town):
    with executed_plans(spark, "formatted") as plans:
        responses_df = searches.search_responses(spark, town.folder)
    assert count_shuffles_with_columns("documents?|response", plans) == 1
    assert [extract_response_ids(row[-1]) for row in to_tuples(responses_df)] == 3 * [
        [f"p{key}" for key in PLACE_KEYS]
    ]


def test_rollback_rewrites_only_places_from_later_deliveries(spark, town, tmp_path):
    store = CatalogStore(spark, str(tmp_path)).start_from(town.folder)
    initial_folders = store.folders("places")
    reparented_df = make_df(
        spark, "place_feed", [make_delivery_row("p101", 2, parent_id="103")]
    )
    import_deliveries(
        read_table(spark, town.folder, "place_feed").union(reparented_df), store
    )
    keys_before = set(to_tuples(store.read("places").select("id", "place_key")))
    withdraw(store, 1)
    assert store.folders("places")[:-1] == initial_folders
    assert set(to_tuples(store.read("places").select("id", "place_key"))) < keys_before
    assert dict(
        to_tuples(catalog_listing(store.catalog()).select("id", "parent_id"))
    ) == {
        **{f"p{key}": "p100" for key in PLACE_KEYS},
        **{str(key): "100" for key in PLACE_KEYS if key % 2},
        "p101": "103",
        "100": None,
    }


def test_building_documents_shuffles_matched_places_once(spark, town):
    response_cache_df = searches.response_envelope(spark, town.folder)
    with executed_plans(spark, "formatted") as plans:
        [(_, n_requests, *_, response)] = to_tuples(response_cache_df)
    assert count_shuffles_with_columns("footprint", plans) == 1
    assert (n_requests, extract_response_ids(response)) == (
        3,
        [f"p{key}" for key in PLACE_KEYS],
    )


def test_compaction_shuffles_places_only_for_sorting(spark, town, tmp_path):
    store = CatalogStore(spark, str(tmp_path)).start_from(town.folder)
    with executed_plans(spark, "formatted") as plans:
        compact(store)
    assert count_shuffles_with_columns("footprint", plans) == 1


def test_compression_deduplicates_documents_shared_across_responses(spark, tmp_path):
    # Synthetic data: 1.3 MB of hash digests simulate the documents in each response.
    documents_expr = (
        "array_join(transform(sequence(1, 20000), n -> sha2(string(n), 256)), ',')"
    )
    responses_df = spark.range(5, numPartitions=1).selectExpr(
        f"concat(id, {documents_expr}) AS response"
    )
    assert to_tuples(write_table(responses_df, str(tmp_path / "out"))) == to_tuples(
        responses_df
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("out/part-*")) < 1_300_000


def test_only_documents_are_shuffled_when_routes_fit_in_broadcast(spark, town):
    with settings(spark, {BROADCAST_SETTING: "20000"}):
        response_cache_df = searches.response_envelope(spark, town.folder)
    with executed_plans(spark, "formatted") as plans:
        [(*_, response)] = to_tuples(response_cache_df)
    assert (
        count_shuffles_with_columns("footprint", plans),
        count_shuffles_with_columns("documents?", plans),
    ) == (0, 1)
    results = [
        (place["id"], place["parent_id"]) for place in json.loads(response)["data"]
    ]
    assert results == [(f"p{key}", "p100") for key in PLACE_KEYS]
