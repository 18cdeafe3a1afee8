"""Tests for physical plan structure and for running every job on empty tables."""

import json
import re
from itertools import compress, product

import pytest
from pyspark.sql import functions as F

from placeloom import CatalogStore, import_deliveries, search
from placeloom.cli import discover_jobs
from placeloom.jobs import geometry, import_steps, proximity, searches
from placeloom.operators.joins import balanced_join
from placeloom.operators.shape_join import shape_join
from placeloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    run_jobs_concurrently,
    make_place_row,
    to_tuples,
    write_dataset,
)
from tests.test_search import expected_pairs

SEARCH_JOIN_JOBS = [
    searches.batch_search,
    proximity.radius_join,
    geometry.polygon_join,
    proximity.nearest_places,
]


def collect_plans(spark, job, folder: str) -> str:
    """Run a job and return the executed plans for its intermediate tables and its result."""
    with executed_plans(spark) as plans:
        job(spark, folder).write.format("noop").mode("append").save()
    return "".join(plans)


@pytest.mark.parametrize("job", SEARCH_JOIN_JOBS)
def test_searches_use_equi_joins_and_no_python_udfs(spark, medium, job):
    plans = collect_plans(spark, job, medium.folder)
    assert "Join" in plans and not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", plans
    )


@pytest.mark.parametrize("job", SEARCH_JOIN_JOBS)
def test_searches_use_sort_merge_joins_without_broadcasts(
    spark, medium, without_broadcasts, job
):
    plan = get_physical_plan(job(spark, medium.folder))
    assert "SortMergeJoin" in plan and not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan
    )


def test_radius_search_pushes_down_filters_and_prunes_columns(spark, medium):
    plan = get_physical_plan(searches.radius_search(spark, medium.folder))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(latitude", plan)
    assert "footprint" not in plan and "Exchange" not in plan


def test_radius_join_with_few_centres_does_not_shuffle_places(spark, medium):
    assert "hashpartitioning" not in get_physical_plan(
        proximity.radius_join(spark, medium.folder)
    )


def test_text_searches_replicate_places_at_most_three_times(
    spark, small, without_broadcasts, tmp_path, monkeypatch
):
    text_criteria = list(json.loads(searches.EXAMPLE_REQUEST).items())[:5]
    bodies = [
        dict(compress(text_criteria, mask), unknown=1)
        for mask in product([0, 1], repeat=5)
    ]
    tables = {
        name: map(vars, getattr(small, name))
        for name in ("places", "cities", "categories")
    }
    requests = [
        {"request_id": i, "body": json.dumps(body)} for i, body in enumerate(bodies)
    ]
    data = write_dataset(tmp_path, search_requests=requests, **tables)
    shuffled_counts = []

    def balanced_join_spy(places, *args, **kwargs):
        shuffled_counts.append(places.count())
        return balanced_join(places, *args, **kwargs)

    monkeypatch.setattr("placeloom.plans.batch_search.balanced_join", balanced_join_spy)
    assert_same_rows(searches.batch_search(spark, data.folder), expected_pairs(data))
    assert 0 < sum(shuffled_counts) <= 3 * len(small.places)


def test_imported_catalog_supports_data_skipping_by_location(
    spark, medium, many_small_tasks, tmp_path
):
    store = CatalogStore(spark, str(tmp_path))
    import_deliveries(
        read_table(spark, medium.folder, "place_feed").where("batch_no = 6"), store
    )
    with executed_plans(spark) as plans:
        search(store.catalog(), searches.EXAMPLE_REQUEST)
    pushed_filters = "".join(re.findall(r"PushedFilters: \[.*?\]", "".join(plans)))
    for predicate in (
        "ThanOrEqual(latitude,",
        "ThanOrEqual(footprint_box.xmin,",
        "EqualTo(name_form,",
    ):
        assert predicate in pushed_filters
    contains_centre = """33.4886 BETWEEN min(latitude) AND max(latitude)
        AND -112.0738 BETWEEN min(longitude) AND max(longitude)"""
    files = (
        store.read("places").groupBy("_metadata.file_path").agg(F.expr(contains_centre))
    )
    scan_flags = [needs_scan for _, needs_scan in to_tuples(files)]
    assert 0 < sum(scan_flags) <= len(scan_flags) / 2


def test_validation_sorts_only_rows_with_duplicate_keys(spark, medium):
    plans = collect_plans(spark, import_steps.row_validation, medium.folder)
    unique_rows_plan, _, duplicate_rows_plan = plans.partition("Window")
    assert re.search(r"isnull\(_n_rivals", unique_rows_plan)
    assert re.search(r"BroadcastHashJoin \[_entry.*Inner", duplicate_rows_plan)


def test_areas_and_footprints_are_deduplicated_before_spatial_join(
    spark, tmp_path, monkeypatch
):
    polygon_wkt = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    input_counts = []
    data = write_dataset(
        tmp_path,
        places=[
            make_place_row(key, brand_key=key % 3 // 2, footprint=polygon_wkt)
            for key in range(30)
        ],
        brands=[(0, "B0", "Major"), (1, "B1", "Minor")],
        search_areas=[(area_id, polygon_wkt) for area_id in range(20)],
    )

    def shape_join_spy(areas, footprints):
        input_counts.append((areas.count(), footprints.count()))
        return shape_join(areas, footprints)

    monkeypatch.setattr("placeloom.analytics.footprints.shape_join", shape_join_spy)
    shares = [("B0", "Major", 20, 2 / 3, 1), ("B1", "Minor", 10, 1 / 3, 2)]
    expected = [(area_id, *share) for area_id in range(20) for share in shares]
    assert_same_rows(geometry.area_brand_share(spark, data.folder), expected)
    assert input_counts == [(1, 1)]


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark, discover_jobs().values(), write_dataset(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("job", discover_jobs().values())
def test_job_on_empty_tables(on_empty_tables, job):
    expected = {"catalog_sink": 31, "geography_rollup": 1}.get(job.__name__, 0)
    assert on_empty_tables[job].result().num_rows == expected
