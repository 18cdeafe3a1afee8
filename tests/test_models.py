"""Test that the models outperform their baselines on held-out data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from placeloom import Catalog
from placeloom.jobs import learning
from placeloom.models import logistic
from placeloom.models.conflation import Conflation
from placeloom.sources.tables import read_table
from tests.naive.catalog import NaiveCatalog, reasons
from tests.naive.text import is_blank, form
from tests.support import (
    make_delivery_row,
    group_by,
    to_records,
    make_place_row,
    to_tuples,
    write_dataset,
)


def test_category_prediction_beats_majority_class_baseline(spark, medium, tmp_path):
    catalog = NaiveCatalog(medium)
    examples = [
        (p, catalog.category_path(p)[0])
        for p in medium.places
        if not is_blank(p.location_name)
    ]
    train_counts = Counter(label for p, label in examples if label and p.place_key % 5)
    expected_labels = {
        p.id: label for p, label in examples if not label or p.place_key % 5 == 0
    }

    rows = to_records(learning.category_prediction(spark, medium.folder, str(tmp_path)))
    assert {row.id: row.actual for row in rows} == expected_labels
    assert all(row.role == ("held_out" if row.actual else "unlabelled") for row in rows)
    assert all(
        row.predicted in train_counts and 0 < row.confidence <= 1 for row in rows
    )
    accuracy = np.mean([row.predicted == row.actual for row in rows if row.actual])
    baseline = np.mean(
        [train_counts.most_common(1)[0][0] == row.actual for row in rows if row.actual]
    )
    assert accuracy >= baseline + 0.4
    [report] = to_records(spark.read.parquet(str(tmp_path / "report")))
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_held_out_labels_and_tags_do_not_leak_into_training(spark, small, tmp_path):
    def relabel_held_out(place) -> dict:
        is_held_out = (
            place.place_key % 5 == 0 and NaiveCatalog(small).category_path(place)[0]
        )
        return {**vars(place), "category_key": 1 if is_held_out else place.category_key}

    base_tables = {
        table: list(map(vars, getattr(small, table)))
        for table in ("places", "categories", "tag_names")
    }
    with_changed_labels = write_dataset(
        tmp_path / "a", **{**base_tables, "places": map(relabel_held_out, small.places)}
    )
    without_held_out_tags = write_dataset(
        tmp_path / "b",
        **base_tables,
        place_tags=[vars(t) for t in small.place_tags if t.place_key % 5],
    )
    for job, modified_data, columns in [
        (learning.category_prediction, with_changed_labels, ["id", "predicted"]),
        (
            learning.tag_suggestions,
            without_held_out_tags,
            ["id", "suggestion_no", "tag_key"],
        ),
    ]:
        before, after = (
            sorted(to_tuples(job(spark, data.folder).select(columns)))
            for data in (small, modified_data)
        )
        assert before == after


def test_tag_suggestions_beat_popularity_baseline(spark, medium, tmp_path):
    catalog = NaiveCatalog(medium)
    tags_by_category = group_by(
        (t for t in medium.tag_names if not is_blank(t.name)),
        lambda tag: tag.top_category_key,
    )
    suggestions_by_id = group_by(
        to_records(learning.tag_suggestions(spark, medium.folder, str(tmp_path))),
        lambda row: row.id,
    )
    train_counts = Counter()
    held_out_counts = Counter()
    n_hits = 0
    for place in (p for p in medium.places if catalog.category_path(p)[0]):
        candidate_tags = {
            tag.tag_key
            for tag in tags_by_category[
                catalog.categories[place.category_key].parent_key or place.category_key
            ]
        }
        known_tags = {
            key
            for key in candidate_tags
            if (place.place_key, key) in catalog.place_tags
        }
        rows = suggestions_by_id.pop(place.id, [])
        if known_tags and place.place_key % 5:
            assert not rows
            train_counts.update(known_tags)
            continue
        assert (
            sorted(row.suggestion_no for row in rows)
            == [1, 2, 3][: len(candidate_tags)]
        )
        assert len({row.tag_key for row in rows} & candidate_tags) == len(rows)
        assert all(
            (row.role, row.is_known)
            == ("held_out" if known_tags else "untagged", row.tag_key in known_tags)
            for row in rows
        )
        held_out_counts.update(known_tags)
        n_hits += sum(row.is_known for row in rows)
    assert not suggestions_by_id

    most_popular = [
        sorted((-train_counts[tag.tag_key], tag.tag_key) for tag in tags)[:3]
        for tags in tags_by_category.values()
    ]
    baseline = (
        sum(held_out_counts[key] for tags in most_popular for _, key in tags)
        / held_out_counts.total()
    )
    assert n_hits / held_out_counts.total() >= baseline + 0.15
    [report] = to_records(spark.read.parquet(str(tmp_path / "report")))
    assert (report.recall, report.baseline_recall) == pytest.approx(
        (n_hits / held_out_counts.total(), baseline)
    )


def run_and_check_segmentation(spark, data) -> tuple[np.ndarray, np.ndarray, float]:
    """Run and validate city segmentation; return city profiles, weights and clustering cost."""
    catalog = NaiveCatalog(data)
    counts = Counter(
        (p.city_key, catalog.category_path(p)[0])
        for p in data.places
        if p.city_key in catalog.cities
    )
    top_categories = sorted({category for _, category in counts} - {None})
    rows = to_records(learning.city_segments(spark, data.folder))
    assert sorted(row.city_key for row in rows) == sorted(
        {city for city, category in counts if category}
    )
    count_matrix = np.array(
        [
            [counts[row.city_key, category] for category in top_categories]
            for row in rows
        ]
    )
    weights = count_matrix.sum(axis=1)
    segments = np.array([row.segment for row in rows])
    profiles = count_matrix / weights[:, None]
    assert set(segments) <= set(range(5)) and [row.n_places for row in rows] == list(
        weights
    )
    distances = centroid_distances(profiles, weights, segments)[
        np.arange(len(rows)), segments
    ]
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    return profiles, weights, weights @ distances**2


def centroid_distances(profiles, weights, segments) -> np.ndarray:
    membership = (segments == np.arange(5)[:, None]) * weights
    centroids = membership @ profiles / membership.sum(axis=1, keepdims=True).clip(1)
    return np.linalg.norm(profiles[:, None] - centroids, axis=2)


def clustering_cost(profiles, weights, segments) -> float:
    return (
        weights
        @ centroid_distances(profiles, weights, segments)[
            np.arange(len(segments)), segments
        ]
        ** 2
    )


def test_segmentation_cost_is_near_optimal_for_few_cities(spark, small):
    profiles, weights, actual_cost = run_and_check_segmentation(spark, small)
    segment_choices = [range(min(i + 1, 5)) for i in range(len(weights))]
    costs = [
        clustering_cost(profiles, weights, np.array(segments))
        for segments in product(*segment_choices)
    ]
    assert actual_cost <= min(costs) + costs[0] / 10


def test_segmentation_cost_is_near_best_kmeans_restart_for_many_cities(spark, medium):
    profiles, weights, actual_cost = run_and_check_segmentation(spark, medium)
    rng, costs = np.random.default_rng(0), []
    for _ in range(300):
        segments = rng.integers(5, size=len(weights))
        for _ in range(20):
            segments = centroid_distances(profiles, weights, segments).argmin(axis=1)
        costs.append(clustering_cost(profiles, weights, segments))
    assert (
        actual_cost
        <= min(costs)
        + clustering_cost(profiles, weights, np.zeros(len(weights), int)) / 20
    )


def test_conflation_matches_places_redelivered_with_new_ids(spark, medium, tmp_path):
    # Assign synthetic new ids to a sample of the redelivered places.
    id_by_normalized_id = {
        form(place.id): place.id
        for place in medium.places
        if not is_blank(place.location_name)
    }
    relisted_ids = set(
        random.Random(5).sample(
            sorted(id_by_normalized_id), len(id_by_normalized_id) // 4
        )
    )
    feed = [
        {**vars(r), "id": f"new-{form(r.id)}" if form(r.id) in relisted_ids else r.id}
        for r in medium.place_feed
    ]
    catalog_tables = {
        table: map(vars, getattr(medium, table))
        for table in ("places", "cities", "categories", "brands")
    }
    data = write_dataset(tmp_path / "in", place_feed=feed, **catalog_tables)

    rows = to_records(
        learning.listing_conflation(spark, data.folder, str(tmp_path / "out"))
    )
    n_true_positives = sum(
        row.is_match
        and row.id == id_by_normalized_id.get(row.delivered_id.removeprefix("new-"))
        for row in rows
    )
    assert (
        n_true_positives
        >= 0.9 * sum(row.delivered_id.startswith("new-") for row in rows)
        > 0
    )
    assert n_true_positives >= 0.97 * sum(row.is_match for row in rows)
    hours_by_id = {place.id: place.operation_hours for place in medium.places}
    assert all(
        is_blank(hours_by_id[row.id])
        for row in rows
        if row.is_match and is_blank(row.operation_hours)
    )
    [report] = to_records(spark.read.parquet(str(tmp_path / "out" / "report")))
    assert report.precision >= 0.97 and report.recall >= 0.9


def test_conflation_without_labels_handles_renames_duplicates_and_blank_names(
    spark, tmp_path
):
    # The names and new ids are synthetic.
    rng = random.Random(1)
    names = [
        f"{''.join(rng.choices('abcdefghijklmnop', k=9))} Outlet" for _ in range(60)
    ]
    colocated_places = [
        make_place_row(key, location_name=names[key]) for key in range(40)
    ]
    isolated_places = [
        make_place_row(key, location_name=names[key], latitude=key / 2)
        for key in range(40, 60)
    ]
    feed = [
        *(
            make_delivery_row(f"n{key}", location_name=f"{names[key]} Store")
            for key in range(40)
        ),
        *(
            make_delivery_row(f"n{k}", location_name=names[k], latitude=k / 2)
            for k in range(40, 60)
        ),
        make_delivery_row("nameless", location_name=" ", latitude=-5.0),
    ]
    data = write_dataset(
        tmp_path,
        places=colocated_places + isolated_places,
        cities=[(1, "Alder", "R1", "XA")],
        place_feed=feed,
    )
    model = Conflation.of_feed(
        read_table(spark, data.folder, "place_feed"),
        Catalog.from_folder(spark, data.folder),
    )
    expected = {f"n{key}": key for key in range(60)}
    assert sorted(to_tuples(model.pairs.select("record_key", "place_key"))) == sorted(
        expected.items()
    )
    matches = dict(to_tuples(model.merged().select("delivered_id", "place_key")))
    assert matches == {**expected, "nameless": None}


def test_partner_conflation_agrees_with_held_out_reviews(spark, medium, tmp_path):
    tables = ("partner_listings", "places", "cities", "categories", "brands")
    data = write_dataset(
        tmp_path / "in",
        listing_reviews=[vars(review) for review in medium.listing_reviews[::2]],
        **{table: map(vars, getattr(medium, table)) for table in tables},
    )
    rows = to_records(
        learning.partner_conflation(spark, data.folder, str(tmp_path / "out"))
    )
    predictions = {row.listing_key: row.place_key for row in rows}
    valid_keys = [
        listing.listing_key
        for listing in medium.partner_listings
        if not reasons(listing)
    ]
    assert sorted(predictions) == sorted(valid_keys) and len(rows) == len(valid_keys)
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine_df.count() == len(medium.partner_listings) - len(valid_keys)

    held_out = [
        review
        for review in medium.listing_reviews[1::2]
        if review.listing_key in predictions
    ]
    n_true_positives = sum(
        predictions[r.listing_key] == r.place_key
        for r in held_out
        if r.place_key is not None
    )
    assert n_true_positives >= 0.9 * sum(
        predictions[r.listing_key] is not None for r in held_out
    )
    assert n_true_positives >= 0.85 * sum(r.place_key is not None for r in held_out)


def test_logistic_fit_converges_from_prior_to_true_weights(spark):
    train_df = spark.range(8000).selectExpr(
        "array(1D, double(id % 2)) AS features",
        "double(id % 8 IN (0, 1, 3, 5)) AS label",
    )
    assert logistic.fit(train_df, [9, -9]) == pytest.approx(
        [-np.log(3), np.log(9)], abs=0.2
    )
    assert list(logistic.fit(train_df.limit(0), [9, -9])) == [9, -9]
