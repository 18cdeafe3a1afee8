"""Test that only candidate places are shuffled when there are too many searches to broadcast."""

import json
from datetime import UTC, datetime

import pytest

from placeloom.jobs import searches, streams
from placeloom.operators import joins
from placeloom.operators.sieve import FilterTerms, BloomFilter
from placeloom.sources.workspace import repartition_for_reuse
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    make_place_row,
    to_tuples,
    write_dataset,
)
from tests.test_search import expected_pairs


@pytest.mark.parametrize(
    ("most_bytes", "most_rows"), [(10_000, 2500), (600, 20_000), (-1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, most_bytes, most_rows):
    df = spark.range(20_000).selectExpr(
        "id % 5000 AS key", "string(id DIV 5000) AS has"
    )
    probes_df = spark.range(2000).selectExpr("int(id) AS key", "'1' AS want")
    terms = FilterTerms("array(has)", "array(want)", compared=(("has", "want"),))
    candidates = to_tuples(BloomFilter(probes_df, ["key"], most_bytes, terms).sift(df))
    assert (
        set(candidates) >= {(key, "1") for key in range(2000)}
        and len(candidates) <= most_rows
    )


def test_micro_batch_shuffles_only_candidate_places(spark, tmp_path, monkeypatch):
    def make_triangle_wkt(key: int, side: float) -> str:
        x, y = 20 + key % 20 / 1000, 10 + key // 20 / 1000
        return f"POLYGON (({x} {y}, {x + side} {y}, {x} {y + side}, {x} {y}))"

    # Synthetic data: 40 searches that match one place each, and two that match every place.
    keys = range(100, 500)
    centre = {"latitude": 10, "longitude": 20}
    bodies = [
        *({**centre, "radius": 100, "name": f"Place {key}"} for key in keys[::20]),
        *({"polygonWKT": make_triangle_wkt(key, 0.0001)} for key in keys[::20]),
        {**centre, "radius": 5000},
        {"polygonWKT": make_triangle_wkt(0, 0.1)},
    ]
    dataset = write_dataset(
        tmp_path,
        places=[
            make_place_row(
                key, category_key=1, footprint=make_triangle_wkt(key, 0.0001)
            )
            for key in keys
        ],
        cities=[(1, "Alder", "R1", "XA")],
        categories=[(1, "Shops", None)],
        search_requests=[
            (i, None, None, datetime(2024, 1, 1, tzinfo=UTC), json.dumps(body))
            for i, body in enumerate(bodies)
        ],
    )
    shuffled_row_counts = []
    original_in_blocks = joins._in_blocks

    def spy_in_blocks(side_df, *args, own, other):
        if own == "row":
            shuffled_row_counts.append(side_df.count())
        return original_in_blocks(side_df, *args, own=own, other=other)

    monkeypatch.setattr(joins, "_in_blocks", spy_in_blocks)
    with settings(spark, {joins.BROADCAST_SETTING: "15000"}):
        results = sorted(to_tuples(streams.streaming_search(spark, dataset.folder)))
    single_matches = [("ok", 1, f"p{key}", f"p{key}") for key in keys[::20]]
    assert [row[1:] for row in results] == 2 * single_matches + 2 * [
        ("ok", 400, "p100", "p499")
    ]
    assert 40 <= sum(shuffled_row_counts) <= 50


def test_bloom_filtered_search_returns_all_matches(spark, awkward):
    with settings(spark, {joins.BROADCAST_SETTING: "30000", joins.BLOCK_SETTING: "20"}):
        assert_same_rows(
            searches.batch_search(spark, awkward.folder), expected_pairs(awkward)
        )


def test_single_file_table_is_repartitioned_only_once(spark, tmp_path):
    spark.range(100_000, numPartitions=1).write.parquet(
        path := str(tmp_path / "numbers")
    )
    df = repartition_for_reuse(spark.read.parquet(path))
    assert len(df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(df) and repartition_for_reuse(df) is df
    assert df.count() == 100_000
