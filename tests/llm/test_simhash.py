"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import re
from random import Random

import pytest
import xxhash

from placeloom.llm import queries
from placeloom.llm.simhash import (
    group_fingerprints,
    find_near_duplicate_edges,
    group_near_duplicates,
)
from placeloom.sources.workspace import materialise
from tests.llm.corpora import make_documents_df, split_words
from tests.support import assert_same_rows, make_df


def reference_simhash(text: str) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def connected_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        for node in queue:
            component_ids[node] = root
            neighbors = [
                i
                for i in fingerprints
                if (fingerprints[i] ^ fingerprints[node]).bit_count() <= radius
            ]
            queue += [i for i in neighbors if i not in queue]
    return component_ids


def test_groups_match_brute_force(spark, corpus):
    fingerprints = {i: reference_simhash(text) for i, text in corpus.texts.items()}
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in connected_components(fingerprints, 2).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus.folder), expected)


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_groups_near_duplicate_fingerprints_transitively(
    spark, without_broadcasts, radius
):
    rng, random_walk = Random(radius), [0] * 60
    for _ in range(120):
        flipped_bits = rng.sample([*range(10), 62, 63], rng.randint(1, 5))
        random_walk.append(
            random_walk[-1]
            ^ sum(1 << bit for bit in flipped_bits)
            ^ 1 << rng.randrange(64)
        )
    fingerprints = dict(zip(rng.sample(range(1000), len(random_walk)), random_walk))
    signed_rows = [(i, bits - (bits >> 63 << 64)) for i, bits in fingerprints.items()]
    fingerprints_df = materialise(
        make_df(spark, "doc_id bigint, fingerprint bigint", signed_rows)
    )
    result_df = group_fingerprints(fingerprints_df, radius).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result_df, connected_components(fingerprints, radius).items())


def test_edge_count_is_linear_for_fingerprints_sharing_a_variant(spark):
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(0,), *((1 << bit,) for bit in range(60))]
    )
    assert find_near_duplicate_edges(fingerprints_df, radius=1).count() == 60


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A B C"),
        (None, "a b c"),
        (None, "other"),
        (9, None),
    ]
    docs_df = make_documents_df(spark, rows, "fingerprint", "component_id", "variant")
    expected = [(5, 5), (5, 5), (7, 5), (None, 5), (None, None), (9, 9)]
    assert_same_rows(
        group_near_duplicates(docs_df).select("doc_id", "component_id"), expected
    )
