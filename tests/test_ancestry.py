"""Test pointer doubling against a sequential traversal of the parent links."""

import random

import pytest

from placeloom.jobs import reports
from placeloom.operators import ancestry
from tests.support import assert_same_rows, group_by, make_place_row, write_dataset


def walk_ancestors(data):
    """Yield each place, its ancestor path (itself first), and the cycle entry place or None."""
    places = {place.place_key: place for place in data.places}
    for place in data.places:
        visited, key = {}, place.place_key
        while key in places and key not in visited:
            visited[key] = places[key]
            key = places[key].parent_key
        yield place, list(visited.values()), places.get(key)


def check_ancestry_jobs(spark, data):
    expected_statuses, ancestor_links = [], []
    for place, path, cycle_entry in walk_ancestors(data):
        if cycle_entry:
            expected_statuses.append(
                (
                    place.id,
                    "in_cycle" if cycle_entry is place else "under_cycle",
                    None,
                    None,
                )
            )
        else:
            expected_statuses.append((place.id, "rooted", path[-1].id, len(path) - 1))
        ancestor_links += [
            (ancestor.id, depth, place.brand_key)
            for depth, ancestor in enumerate(path)
            if depth
        ]
    expected_totals = []
    for venue_id, descendants in group_by(ancestor_links, lambda link: link[0]).items():
        _, depths, brand_keys = zip(*descendants)
        expected_totals.append(
            (
                venue_id,
                depths.count(1),
                len(depths),
                len(set(brand_keys) - {None}),
                max(depths),
            )
        )
    assert_same_rows(reports.place_ancestry(spark, data.folder), expected_statuses)
    assert_same_rows(reports.venue_totals(spark, data.folder), expected_totals)


def test_stored_parent_links_match_reference(spark, data):
    check_ancestry_jobs(spark, data)


@pytest.mark.parametrize("shuffle_keys", [False, True])
def test_long_chains_and_cycles_with_branches(
    spark, tmp_path, monkeypatch, shuffle_keys
):
    monkeypatch.setattr(ancestry, "_CYCLE_STRETCH", 5)
    rng, parents = random.Random(3), [None, *range(128)]
    for cycle_length, tail_length in [
        (1, 0),
        (1, 3),
        (2, 0),
        (3, 150),
        (16, 16),
        (64, 1),
        (97, 40),
    ]:
        start = len(parents)
        parents += [
            start + step + 1 for step in range(tail_length + cycle_length - 1)
        ] + [start + tail_length]
    for _ in range(400):
        parents.append(rng.choice([len(parents) - 1, rng.randrange(len(parents))]))
    keys = (
        rng.sample(range(-5000, 5000), len(parents))
        if shuffle_keys
        else range(len(parents))
    )
    places = [
        make_place_row(
            key,
            parent_key=None if parent_index is None else keys[parent_index],
            brand_key=rng.choice([None, rng.randrange(90)]),
        )
        for key, parent_index in zip(keys, parents)
    ]
    check_ancestry_jobs(spark, write_dataset(tmp_path, places=places))
