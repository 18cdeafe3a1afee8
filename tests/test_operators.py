"""Tests for the generic operators, mainly under skew where one key holds at least a third of the rows."""

import random
from collections import Counter
from statistics import median_low

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placeloom.jobs import import_steps, proximity
from placeloom.operators import point_tree
from placeloom.operators.ancestry import AncestorTraversal
from placeloom.operators.components import connected_components
from placeloom.operators.joins import (
    BROADCAST_SETTING,
    measure_and_join,
    join_table,
    materialize_and_join,
    salted_join,
)
from placeloom.operators.keys import (
    build_hashed_keys,
    require_unique,
    with_surrogate_keys,
)
from placeloom.operators.ordering import lower_medians, with_global_position
from placeloom.operators.point_tree import PointTree
from placeloom.operators.similar_names import MatchThresholds, build_listings
from placeloom.operators.validation import with_validation_status
from placeloom.sources.files import FileSystemClient
from placeloom.sources.tables import read_table
from placeloom.sources.workspace import materialise
from tests.naive.text import edit_distance, normalise_all
from tests.support import (
    assert_same_rows,
    make_delivery_row,
    make_df,
    group_by,
    get_physical_plan,
    to_records,
    settings,
    make_place_row,
    to_tuples,
    write_dataset,
)


def test_large_table_with_small_compressed_files_is_not_broadcast(spark):
    table = materialise(
        spark.range(400).selectExpr("id", "repeat('x', 500000) AS text")
    )
    assert (
        FileSystemClient(spark.sparkContext).bytes_behind(table, most_files=100) < 2**24
    )
    for joined in (
        join_table(spark.range(9), table, "id"),
        materialize_and_join(spark.range(9), table, "id"),
    ):
        assert "Broadcast" not in get_physical_plan(joined)
    assert "Broadcast" in get_physical_plan(join_table(table, table.select("id"), "id"))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_spreads_hot_key_across_tasks_without_aqe(
    spark, without_broadcasts, hot_key
):
    skewed_df = spark.range(3000).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(2000).selectExpr("int(id) AS key", "-id AS value")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_table(skewed_df, lookup_df, "key", "left").withColumn(
            "task", F.spark_partition_id()
        )
        actual = to_tuples(joined)
    assert_same_rows(
        [row[:3] for row in actual], skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4


def test_ancestor_traversal_spreads_hot_root_across_tasks(spark, without_broadcasts):
    parent_expr = (
        "CASE WHEN id >= 3000 THEN id - 3000 WHEN id % 3 = 1 THEN 0 END AS parent_key"
    )
    places = spark.range(6000).selectExpr(
        "id AS place_key", "string(id) AS id", parent_expr
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        traversal = AncestorTraversal(places)
        rows_per_task = traversal.passes[-1].groupBy(F.input_file_name()).count()
        assert max(row.count for row in to_records(rows_per_task)) < 3000 / 4
        assert traversal.ancestry().where("root_id = '0'").count() == 2002


def test_point_tree_spreads_skewed_probes_across_tasks(
    spark, without_broadcasts, monkeypatch
):
    def salted_join_spy(*args, **kwargs):
        joined = salted_join(*args, **kwargs)
        partition_sizes.append(
            Counter(to_tuples(joined.select(F.spark_partition_id())))
        )
        return joined

    partition_sizes = []
    monkeypatch.setattr(point_tree, "salted_join", salted_join_spy)
    points = spark.range(500).selectExpr(
        "id AS point", "id / 100 AS latitude", "0D AS longitude"
    )
    skewed_latitude = "IF(id % 3 = 0, 0, id % 500) / 100 AS latitude"
    probes = spark.range(1500).selectExpr("id", skewed_latitude, "0D AS longitude")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts = PointTree(points, "point").counts_within(probes, ["id"], 10.0)
        assert_same_rows(counts, [(probe, 1) for probe in range(1500)])
    assert len(partition_sizes) == 2 and all(
        max(sizes.values()) < sizes.total() / 4 for sizes in partition_sizes
    )


def test_name_blocks_stay_bounded_for_single_place_next_to_dense_cell(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(20_000)]
    # The equator is a grid cell boundary: the dense cluster is just north of it, and the single
    # place is 22 m to the south.
    dense_rows = [
        make_place_row(key, location_name=name, latitude=1e-4)
        for key, name in enumerate(names)
    ]
    single_row = make_place_row(-1, location_name=names[0][2:], latitude=-1e-4)
    places = make_df(spark, "places", [*dense_rows, single_row])
    thresholds = MatchThresholds()
    listings = build_listings(places, "id")
    single_listing = listings.where("id = 'p-1'")
    block_sizes = (
        thresholds.blocks(thresholds.pooled_names(single_listing, listings))
        .groupBy("block")
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] <= thresholds.crowded_names
    similar_ids = [
        f"p{key}"
        for key, name in enumerate(names)
        if edit_distance(name, names[0][2:]) <= 2
    ]
    actual = thresholds.pairs(single_listing, listings).select("right_id")
    assert_same_rows(actual, [(place_id,) for place_id in ["p-1", *similar_ids]])


def test_skewed_join_matches_plain_join_and_spreads_hot_key_across_tasks(
    spark, without_broadcasts, many_small_tasks
):
    left_df = spark.range(900).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS a")
    right_df = spark.range(300).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS b")
    joined = to_records(
        measure_and_join(left_df, right_df, "key").withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_same_rows(
        [(row.key, row.a, row.b) for row in joined], left_df.join(right_df, "key")
    )
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 4


def test_join_spreads_copies_of_large_row_across_tasks(spark, many_small_tasks):
    left_df = spark.range(40).selectExpr("IF(id < 30, 0, id) AS key", "id")
    right_df = spark.range(40).selectExpr(
        "id AS key", "repeat('x', IF(id = 0, 9000000, 1)) AS text"
    )
    with settings(spark, {BROADCAST_SETTING: "1000000"}):
        joined = measure_and_join(left_df, right_df, "key").select(
            "key", F.spark_partition_id()
        )
        rows_per_task = Counter(task for key, task in to_tuples(joined) if key == 0)
    assert rows_per_task.total() == 30 and len(rows_per_task) >= 3


def test_global_positions_and_medians_across_range_partitions(spark, many_small_tasks):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 11) AS city", "hash(id) % 40 AS value"
    )
    ordered, row_count = with_global_position(df, ["value", "id"])
    assert [
        row.position
        for row in sorted(to_records(ordered), key=lambda row: (row.value, row.id))
    ] == list(range(row_count))
    rows_by_city = group_by(to_records(df), lambda row: row.city)
    expected = [
        (city, median_low(row.value for row in city_rows))
        for city, city_rows in rows_by_city.items()
    ]
    assert_same_rows(lower_medians(df, ["city"], "value", "id"), expected)


def test_connected_components_of_chain_star_and_self_loop(spark, many_small_tasks):
    chain = random.Random(4).sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(5001, 6000)),
        (-7, -7),
    ]
    components = group_by(
        to_records(connected_components(make_df(spark, "a bigint, b bigint", edges))),
        lambda r: r.component,
    )
    members = sorted(sorted(row.node for row in rows) for rows in components.values())
    assert members == [[-7], list(range(2000)), list(range(5000, 6000))]


def test_validation_accepts_one_row_among_duplicates_across_partitions(spark):
    rows = [
        make_delivery_row("Hot" if i % 2 else "hot ", latitude=float(i % 5))
        for i in range(600)
    ]
    validated = to_records(
        with_validation_status(make_df(spark, "place_feed", rows).repartition(7))
    )
    assert Counter(row.verdict for row in validated) == {
        "accepted": 1,
        "duplicate": 599,
    }
    assert [
        (row.id, row.latitude) for row in validated if row.verdict == "accepted"
    ] == [("Hot", 0.0)]


def test_surrogate_keys_are_unique_compact_and_deterministic(spark):
    df = spark.range(100_000)
    keys = dict(to_tuples(with_surrogate_keys(df, "id", "key", base=500)))
    assert len(set(keys.values())) == len(keys)
    assert 500 < min(keys.values()) and max(keys.values()) < 1_000_000
    assert (
        dict(to_tuples(with_surrogate_keys(df.repartition(3), "id", "key", base=500)))
        == keys
    )


def test_hashed_keys_are_unique_and_stable_across_batches(spark, data):
    first_batch_by_key = {}
    for row in sorted(data.place_feed, key=lambda row: row.batch_no):
        natural_keys = [
            ("place", row.id),
            ("place", row.parent_id),
            ("brand", row.brand_id),
            ("city", row.country_code, row.region, row.city),
            ("category", row.top_category),
            ("category", row.top_category, row.sub_category),
            *(
                ("tag", row.top_category, tag)
                for tag in (
                    [] if row.category_tags is None else row.category_tags.split(",")
                )
            ),
        ]
        for entity, *parts in natural_keys:
            if None not in parts:
                first_batch_by_key.setdefault(
                    (entity, "|".join(normalise_all(*parts))), row.batch_no
                )
    keys_df = import_steps.surrogate_keys(spark, data.folder)
    assert_same_rows(
        keys_df.drop("surrogate_key"),
        [(*key, batch_no) for key, batch_no in first_batch_by_key.items()],
    )
    assert len({row.surrogate_key for row in to_records(keys_df)}) == len(
        first_batch_by_key
    )
    earlier_keys_df = build_hashed_keys(
        read_table(spark, data.folder, "place_feed").where("batch_no <= 2")
    )
    assert_same_rows(earlier_keys_df, keys_df.where("first_batch <= 2"))


def test_require_unique_raises_on_duplicate_key(spark):
    with pytest.raises(PySparkException, match="share the key"):
        require_unique(
            make_df(spark, "name string, key bigint", [("a", 1), ("b", 1)]), "key"
        ).collect()


def test_proximity_jobs_avoid_pairwise_join_of_coincident_places(spark, tmp_path):
    n = 40_000
    coincident_places = [
        make_place_row(
            key,
            id=f"p{key:05}",
            location_name="Kiosk",
            brand_key=key % 2,
            category_key=1,
        )
        for key in range(n)
    ]
    folder = write_dataset(
        tmp_path, places=coincident_places, categories=[(1, "Shops", None)]
    ).folder

    def collect_distinct(job, *columns):
        return set(to_tuples(job(spark, folder).select(*columns).distinct()))

    assert collect_distinct(
        proximity.commercial_districts, "role", "district_id", "n_near"
    ) == {("core", "p00000", n)}
    assert collect_distinct(
        proximity.duplicate_groups, "survivor_id", "group_size"
    ) == {("p00000", n)}
    assert collect_distinct(proximity.category_colocation, "n_pairs") == {
        (n * (n - 1),)
    }
    assert collect_distinct(proximity.nearest_competitor, "n_rivals", "rival_id") == {
        (n // 2, "p00000"),
        (n // 2, "p00001"),
    }
