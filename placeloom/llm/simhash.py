"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within a given Hamming radius share a variant within half that radius of both.
Each distinct fingerprint therefore emits all variants in its Hamming ball, and fingerprints that
collide after the shuffle become candidates. The number of rows per variant is bounded by the ball
size (65 for radius 2), so there are no hot keys, however many duplicates the corpus contains.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.llm.batches import (
    to_byte_buffers,
    concat_ranges,
    map_texts,
    sizes_to_offsets,
    segment_sums,
)
from placeloom.llm.words import Words
from placeloom.operators.components import connected_components
from placeloom.operators.joins import repartition_evenly, materialize_and_join
from placeloom.sources.workspace import materialise, shuffle_cleanup

_FINGERPRINT_BITS = 64
_SEED = 42


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `(doc_id, fingerprint)` for each row, with the 64-bit SimHash as a signed `bigint`.

    ASCII letters are lowercased, and each space-joined shingle of `shingle_words` words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes, so a tie gives 0. A text
    with fewer words forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return map_texts(
        docs,
        lambda texts: [_compute_simhash(texts, shingle_words)],
        "fingerprint bigint",
        ["doc_id"],
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, radius: int
) -> DataFrame:
    """Return enough edges `(a, b)` to connect every pair of `fingerprint`s within `radius`.

    Each edge links two distinct fingerprints within the radius. Fingerprints that share a variant
    are paired only with the one nearest to that variant, rather than with each other. For any two
    within the radius, that nearest fingerprint is within the radius of both.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flipped in range((radius + 1) // 2 + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n_flipped)
    ]
    mask_array = F.lit(np.array(flip_masks, np.uint64).view(np.int64))
    variant_window = (
        Window.partitionBy("variant")
        .orderBy(F.expr("bit_count(variant ^ fingerprint)"), "fingerprint")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        distinct_fingerprints.select("fingerprint", F.explode(mask_array).alias("mask"))
        .selectExpr("fingerprint", "fingerprint ^ mask AS variant")
        .withColumn("hub", F.first("fingerprint").over(variant_window))
        .where("hub != fingerprint")
        .selectExpr("least(hub, fingerprint) AS a", "greatest(hub, fingerprint) AS b")
        .distinct()
        .where(f"bit_count(a ^ b) <= {radius}")
    )


def group_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add `component_id`, the smallest connected `doc_id`, to materialised `fingerprints`."""
    with shuffle_cleanup(fingerprints.sparkSession):
        distinct_fingerprints = materialise(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
            )
        )
        edges = find_near_duplicate_edges(
            repartition_evenly(distinct_fingerprints), radius
        )
        components = connected_components(edges).toDF("fingerprint", "component")
        grouped = materialise(
            distinct_fingerprints.join(components, "fingerprint", "left")
            .where("component IS NOT NULL OR n_rows > 1")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        component_ids = grouped.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = materialize_and_join(grouped, component_ids, "component").select(
            "fingerprint", "component_id", "n_rows"
        )
        return materialize_and_join(
            fingerprints, assignments, "fingerprint", "left", counted="n_rows"
        ).selectExpr(
            "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
        )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each row, including duplicate rows.

    Null and blank texts form one group. Rows with a null id are linked like any other but never
    supply the group id, so a group containing only such rows has a null `component_id`.
    """
    return group_fingerprints(
        materialise(compute_fingerprints(docs, shingle_words)), radius
    )


def _compute_simhash(texts: pa.StringArray, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    word_bytes, word_starts = to_byte_buffers(
        pc.binary_join_element_wise(words.strings, "", " ")
    )
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(shingle_sizes, n_shingles)] - 1
    shingles = map(word_bytes.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )

    offsets = sizes_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(_FINGERPRINT_BITS // 2):
        # Count two bit positions per pass, one in each 32-bit half of the sum.
        bit_counts = segment_sums(hashes >> bit & 0x1_0000_0001, offsets)
        for shift in (0, 32):
            fingerprints[
                2 * (bit_counts >> shift & 0xFFFF_FFFF) > n_shingles
            ] |= np.uint64(1 << bit + shift)
    return fingerprints.view(np.int64)
