"""Entity resolution: match incoming records to places stored under another id, and merge them.

Each record is compared with the stored places that share a selective blocking key with it, and a
logistic regression model scores each candidate pair. Training labels come from manual review, or
from stored places that a feed resends under their existing id, which show the same drift in name
and coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions import geodesy
from placeloom.functions.grids import cube_key, cube_keys_within
from placeloom.functions.text import hash_key, is_not_blank, match_form
from placeloom.functions.wkt import has_positions
from placeloom.models import logistic
from placeloom.operators.arrivals import storage_conversions, with_id_form
from placeloom.operators.joins import (
    measure_and_join,
    join_table,
    materialize_and_join,
    prefilter_by_keys,
    salted_join,
)
from placeloom.operators.ordering import top_n_per_group
from placeloom.operators.similar_names import MatchThresholds, build_listings
from placeloom.operators.validation import get_latest_rows
from placeloom.operators.views import with_dimensions
from placeloom.session import run_concurrently
from placeloom.sources.tables import repartition_if_small
from placeloom.sources.workspace import materialise

_MATCH_THRESHOLDS = MatchThresholds(radius_m=100.0)
_CUBE_SIDE = f"{3 * _MATCH_THRESHOLDS.radius_m}D"
_IS_HELD_OUT = "pmod(xxhash64(digest), 5) = 0"

# A blocking key is selective if at most this many stored records share it.
_MAX_SELECTIVE_BLOCK_SIZE = 8

# Related fields are merged as a group: all come from the incoming record if it has a value for the
# group's first field, otherwise from the stored record.
_FIELD_GROUPS = [
    ["location_name"],
    ["postal_code"],
    ["latitude", "longitude"],
    ["city", "region", "country_code"],
    ["brand_id", "brand"],
    ["top_category", "sub_category"],
    ["operation_hours"],
    ["footprint"],
]

# Prior log-odds weights per field, as (if equal, if different), when both records have a value.
_FIELD_PRIORS = {
    "location_name": (1.0, 0.0),
    "postal_code": (0.5, -1.0),
    "city": (0.5, -2.0),
    "brand_id": (1.0, -3.0),
    "top_category": (0.5, -2.0),
    "sub_category": (0.5, -1.0),
    "operation_hours": (1.0, -0.5),
    "footprint": (1.0, -0.5),
}

# Long text fields that are only compared for equality, so candidate pairs need only their hashes.
_HASHED_FIELDS = ["operation_hours", "footprint"]


class Conflation:
    """Scores validated incoming rows, each with a `record_key`, against the stored places.

    `labels` gives the ground truth for some records: the matching `place_key`, or null for a new
    place. Records that differ only by id are deduplicated on their `digest` and compared once.
    `carry` lists extra columns of `rows` to keep, so that `merged` can filter on them.
    """

    def __init__(
        self,
        rows: DataFrame,
        labels: DataFrame,
        catalog: Catalog,
        threshold: float = 0.9,
        carry: Sequence[str] = (),
    ):
        named_places = with_dimensions(catalog.places, catalog).where(
            is_not_blank("location_name")
        )
        self._delivered, stored = run_concurrently(
            rows.sparkSession,
            lambda: _materialize_records(
                rows.withColumns(storage_conversions()), "record_key", *carry
            ),
            lambda: _materialize_records(named_places, "place_key"),
        )
        new_df, old_df = run_concurrently(
            rows.sparkSession,
            lambda: _deduplicate_by_digest(self._delivered, "record_key"),
            lambda: _deduplicate_by_digest(stored, "id"),
        )
        self._old = old_df.selectExpr("digest AS right_digest", "struct(*) AS old")
        digest_lookup = stored.selectExpr("place_key", "digest AS own_digest")
        labelled = self._delivered.select("record_key", "digest").join(
            labels, "record_key"
        )
        self._judged = materialise(
            join_table(labelled, digest_lookup, "place_key", "left")
            .where("place_key IS NULL OR own_digest IS NOT NULL")
            .select("digest", "own_digest")
        )
        row_no_lookup = old_df.selectExpr(
            "row_no AS right_row_no", "digest AS right_digest"
        )
        digest_lookup = self._judged.groupBy("digest").agg(
            F.min("own_digest").alias("right_digest")
        )
        ground_truth = (
            join_table(digest_lookup, row_no_lookup, "right_digest", "left")
            .join(new_df, "digest")
            .withColumn("is_held_out", F.expr(_IS_HELD_OUT))
            .selectExpr("row_no", "struct(right_row_no AS own) AS truth", "is_held_out")
        )
        old_structs = old_df.select(
            F.expr("row_no AS right_row_no"),
            _comparison_struct("place_key").alias("old"),
        )
        self.pairs = materialise(
            join_table(
                materialise(_generate_candidate_pairs(new_df, old_df)),
                old_structs,
                "right_row_no",
            )
            .join(
                new_df.select("row_no", _comparison_struct("record_key").alias("new")),
                "row_no",
            )
            .join(ground_truth, "row_no", "left")
            .select(
                "row_no",
                "right_row_no",
                "is_held_out",
                "new.record_key",
                "old.place_key",
                F.array(
                    *(feature.cast("double") for feature, _ in _similarity_features())
                ).alias("features"),
                _pair_label().alias("label"),
            )
        )
        training_pairs = self.pairs.where("label IS NOT NULL AND NOT is_held_out")
        weights = logistic.fit(
            training_pairs, [prior for _, prior in _similarity_features()]
        )
        likely_matches = (
            self.pairs.withColumn("probability", logistic.predict_probability(weights))
            .where(F.col("probability") >= threshold)
            .select("row_no", "right_row_no", "probability")
        )
        order_by = [F.desc("probability"), "right_digest"]
        best_matches = top_n_per_group(
            join_table(likely_matches, row_no_lookup, "right_row_no"),
            ["row_no"],
            order_by,
        )
        self._matches = materialise(
            best_matches.join(new_df, "row_no").select(
                "digest", "right_digest", "probability"
            )
        )

    @classmethod
    def of_feed(cls, rows: DataFrame, catalog: Catalog) -> Conflation:
        """Build from a feed's latest row per id, using the normalized id as `record_key`.

        Ids already in the catalog are flagged `is_stored` and labelled with their stored place.
        """
        labels = with_id_form(catalog.places).selectExpr(
            "id_form AS record_key", "place_key"
        )
        latest_rows = (
            get_latest_rows(rows)
            .withColumnRenamed("id_form", "record_key")
            .join(labels.groupBy("record_key").count(), "record_key", "left")
            .withColumn("is_stored", F.isnotnull("count"))
        )
        return cls(latest_rows, labels, catalog, carry=["is_stored"])

    def merged(self, where: str | None = None) -> DataFrame:
        """Return one merged record per `record_key`, optionally filtered by a SQL condition.

        For a match, `id` is the stored id, and stored values fill in missing incoming values.
        """
        incoming, matches = self._delivered, self._matches
        if where:
            incoming = incoming.where(where)
            matches = materialise(
                matches.join(incoming.select("digest").distinct(), "digest")
            )
        merge_exprs = [
            f"IF(old IS NULL OR rtrim({group[0]}) != '', {field}, old.{field}) AS {field}"
            for group in _FIELD_GROUPS
            for field in group
        ]
        old_df = prefilter_by_keys(self._old, matches.select("right_digest"))
        matched_df = join_table(matches, old_df, "right_digest")
        return materialize_and_join(incoming, matched_df, "digest", "left").selectExpr(
            "record_key",
            "id AS delivered_id",
            "coalesce(old.id, id) AS id",
            "old.place_key",
            "old IS NOT NULL AS is_match",
            "probability",
            *merge_exprs,
        )

    def report(self) -> DataFrame:
        """Return one row with precision and recall on the held-out labels."""
        held_out = self._judged.where(_IS_HELD_OUT)
        return join_table(held_out, self._matches, "digest", "left").selectExpr(
            "count(*) AS n_held_out",
            "try_divide(count_if(right_digest = own_digest), count(right_digest)) AS precision",
            "try_divide(count_if(right_digest = own_digest), count(own_digest)) AS recall",
        )


def _materialize_records(places: DataFrame, *keys: str) -> DataFrame:
    """Materialize the places with a surrogate key, `row_no`, to shuffle instead of full records."""
    fields = [field for group in _FIELD_GROUPS for field in group]
    words = F.regexp_extract_all(F.lower("location_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return materialise(
        places.withColumn(
            "footprint", F.when(has_positions("footprint"), F.col("footprint"))
        )
        .select(hash_key(*fields).alias("digest"), *keys, "id", *fields)
        .withColumns(
            {
                "words": F.array_distinct(words),
                "row_no": F.monotonically_increasing_id(),
            }
        )
    ).withColumns(geodesy.position())


def _deduplicate_by_digest(records: DataFrame, order_by: str) -> DataFrame:
    """Keep the first record per digest. Duplicates are found without comparing full records."""
    duplicates = (
        records.groupBy("digest")
        .agg(
            F.expr(f"min_by(row_no, struct({order_by})) AS first_no"),
            F.expr("count(*) AS n_copies"),
        )
        .where("n_copies > 1")
    )
    return (
        materialize_and_join(records, duplicates, "digest", "left", counted="n_copies")
        .where("first_no IS NULL OR first_no = row_no")
        .select(records.columns)
    )


def _comparison_struct(key: str) -> Column:
    """Return a struct of the record's key and the fields needed to score a candidate pair."""
    fields = [
        (
            F.when(is_not_blank(field), F.xxhash64(match_form(field))).alias(field)
            if field in _HASHED_FIELDS
            else field
        )
        for field in _FIELD_PRIORS
    ]
    return F.struct(key, "x", "y", "z", "words", *fields)


def _generate_candidate_pairs(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Pair new records with stored ones that have a similar name nearby or share a blocking key."""

    def pair_by_name() -> DataFrame:
        return _MATCH_THRESHOLDS.pairs(
            build_listings(repartition_if_small(new_df), "row_no"),
            build_listings(repartition_if_small(old_df), "row_no"),
        )

    def pair_by_blocking_key() -> DataFrame:
        nearby_cubes = cube_keys_within(
            "", _CUBE_SIDE, f"{_MATCH_THRESHOLDS.radius_m}D"
        )
        old_keys = _build_blocking_keys(old_df, nearby_cubes).withColumnRenamed(
            "row_no", "right_row_no"
        )
        return _join_on_blocking_keys(
            _build_blocking_keys(new_df, F.array(cube_key("", _CUBE_SIDE))), old_keys
        )

    name_pairs, key_pairs = (
        pairs.select("row_no", "right_row_no")
        for pairs in run_concurrently(
            new_df.sparkSession, pair_by_name, pair_by_blocking_key
        )
    )
    return name_pairs.union(key_pairs).distinct()


def _join_on_blocking_keys(new_keys: DataFrame, old_keys: DataFrame) -> DataFrame:
    """Join each new record on all its selective blocking keys, or on its rarest key if it has none.

    A record is therefore compared with a large block only as a fallback. Blocks are truncated at
    one record over the size limit, which is enough to detect a non-selective key. Full block sizes
    are computed only for the records that need the fallback.
    """
    blocks = (
        top_n_per_group(
            old_keys, ["clue"], ["right_row_no"], _MAX_SELECTIVE_BLOCK_SIZE + 1
        )
        .groupBy("clue")
        .agg(F.collect_list("right_row_no").alias("holders"))
    )
    is_selective = f"size(holders) <= {_MAX_SELECTIVE_BLOCK_SIZE}"
    key_matches = materialise(
        salted_join(new_keys, blocks, "clue").selectExpr(
            "row_no",
            f"IF({is_selective}, holders, NULL) AS holders",
            f"IF({is_selective}, NULL, clue) AS clue",
        )
    )
    selective_matches = key_matches.where("clue IS NULL")
    fallback_keys = materialise(
        key_matches.where("clue IS NOT NULL")
        .drop("holders")
        .join(selective_matches, "row_no", "left_anti")
    )
    large_blocks = materialise(
        prefilter_by_keys(old_keys, fallback_keys.select("clue"))
    )
    rarest_keys = (
        materialize_and_join(
            fallback_keys, large_blocks.groupBy("clue").count(), "clue"
        )
        .withColumn("rarest", F.min("count").over(Window.partitionBy("row_no")))
        .where("count = rarest")
    )
    fallback_pairs = measure_and_join(
        large_blocks, rarest_keys.select("clue", "row_no"), "clue"
    ).drop("clue")
    return selective_matches.selectExpr(
        "row_no", "explode(holders) AS right_row_no"
    ).unionByName(fallback_pairs)


def _build_blocking_keys(records: DataFrame, cubes: Column) -> DataFrame:
    """Return one `(row_no, clue)` row per blocking key, either global or local to a grid cube."""

    def blocking_key(kind: str, *values: Column | str) -> Column:
        return F.when(F.isnotnull(values[0]), F.xxhash64(F.lit(kind), *values))

    attribute_keys = F.array(
        blocking_key("anything", F.lit(True)),
        blocking_key("brand", match_form("brand_id")),
        blocking_key(
            "category", match_form("top_category"), match_form("sub_category")
        ),
        blocking_key("hours", "operation_hours"),
    )
    local_keys = F.concat(
        F.array_compact(attribute_keys),
        F.transform("words", lambda w: blocking_key("word", w)),
    )
    global_keys = F.array(
        blocking_key("point", "latitude", "longitude"),
        blocking_key("footprint", "footprint"),
        blocking_key("premises", "footprint", match_form("location_name")),
        blocking_key(
            "name",
            match_form("location_name"),
            match_form("city"),
            match_form("postal_code"),
        ),
    )
    per_cube_keys = F.expr(
        "flatten(transform(cubes, c -> transform(nearby, t -> xxhash64(c, t))))"
    )
    exploded_keys = F.explode(
        F.concat(per_cube_keys, F.array_compact("anywhere"))
    ).alias("clue")
    keyed_df = repartition_if_small(
        records.withColumns({"nearby": local_keys, "anywhere": global_keys})
    )
    return keyed_df.withColumn("cubes", cubes).select("row_no", exploded_keys)


def _pair_label() -> Column:
    """Return a pair's training label: 1 for the true match, 0 for a different place, else null.

    The catalog itself contains duplicates. A likely duplicate of the true match is left unlabelled
    because it is not a valid negative example.
    """
    names = match_form("new.location_name"), match_form("old.location_name")
    duplicate_thresholds = MatchThresholds()
    is_duplicate = (
        F.isnotnull("truth.own")
        & (F.levenshtein(*names) <= duplicate_thresholds.max_edits)
        & (geodesy.chord("new.", "old.") <= duplicate_thresholds.radius_m)
        & F.expr(
            "new.top_category <=> old.top_category AND new.brand_id <=> old.brand_id"
        )
    )
    is_negative = F.isnotnull("truth") & ~is_duplicate
    return F.when(F.expr("truth.own = right_row_no"), 1.0).when(is_negative, 0.0)


def _similarity_features() -> list[tuple[Column, float]]:
    """Return `(feature, prior weight)` pairs that compare the `new` and `old` record structs."""
    distance_m = geodesy.chord("new.", "old.")
    names = match_form("new.location_name"), match_form("old.location_name")
    n_shared = F.size(F.array_intersect("new.words", "old.words"))
    n_words = F.size("new.words"), F.size("old.words")
    features = [
        (F.lit(1), -14.0),
        (distance_m < 0.01, 1.5),
        (1 - F.least(distance_m / _MATCH_THRESHOLDS.radius_m, F.lit(1.0)), 3.0),
        (1 - F.least(distance_m / (10 * _MATCH_THRESHOLDS.radius_m), F.lit(1.0)), 4.0),
        (1 - F.levenshtein(*names) / F.greatest(*map(F.length, names)), 3.0),
        (n_shared / F.greatest(*n_words, F.lit(1)), 2.0),
        ((n_shared > 0) & (n_shared == F.least(*n_words)), 4.5),
        (names[0] == "", 4.0),
    ]
    for field, (agree_weight, disagree_weight) in _FIELD_PRIORS.items():
        new_value, old_value = F.col(f"new.{field}"), F.col(f"old.{field}")
        if field not in _HASHED_FIELDS:
            new_value, old_value = (
                F.nullif(match_form(text), F.lit("")) for text in (new_value, old_value)
            )
        features += [
            ((new_value == old_value).eqNullSafe(True), agree_weight),
            ((new_value != old_value).eqNullSafe(True), disagree_weight),
            (new_value.isNull() != old_value.isNull(), 0.0),
        ]
    return features
