"""Build the JSON response to each request: `{"data":[...]}` with its places, or an error document.

Responses are built in parts, one per chunk of places, so no task holds a full response unless the
caller asks for it as a single value. Chunks and their recipients are computed from keys only. The
documents, which make up most of the data, are shuffled once, to the tasks that assemble the parts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.catalog import Catalog
from placeloom.functions.grids import locality_key
from placeloom.operators.joins import (
    get_block_size,
    join_table,
    materialize_and_measure,
    build_bloom_filter,
)
from placeloom.operators.ordering import PART_ROWS, concat_ordered, with_parts
from placeloom.operators.sieve import FilterTerms
from placeloom.operators.views import select_result_columns, render_result_documents
from placeloom.plans.batch_search import (
    MATCH_KEYS,
    distinct_searches,
    get_matched_places,
    match_places,
    get_places_without_shuffle,
    prepare_requests,
)
from placeloom.sources.workspace import (
    materialise,
    materialise_with_metrics,
    repartition_for_reuse,
)

# Callers expect these exact strings: the JSON envelope, and the errors for no city or category match.
DATA_OPENING, DATA_CLOSING = '{"data":[', "]}"
ERROR_DOCUMENTS = {
    "no_cities": '{"error": "No cities found. Please refine input criteria."}',
    "no_categories": '{"error": "No Categories found. Please refine input criteria."}',
}

PARTS_SCHEMA = (
    "request_id bigint, status string, n_places bigint, first_id string, last_id string, "
    "from_id string, response_part string"
)

_SUMMARY_COLUMNS = ["status", "n_places", "first_id", "last_id"]

# Approximate number of output documents per bucket (the `lane` column) and per task.
_DOCUMENTS_PER_BUCKET = 50_000
_DOCUMENTS_PER_TASK = 2 * _DOCUMENTS_PER_BUCKET

# Above this many candidates per output document, Bloom filter false positives cancel out the savings.
_OFFERS_PER_DOCUMENT = 16


def empty_response(status: Column) -> Column:
    """Return the response for a search with no matches, or null for an invalid request."""
    response = F.when(status == "ok", DATA_OPENING + DATA_CLOSING)
    for error_status, document in ERROR_DOCUMENTS.items():
        response = response.when(status == error_status, document)
    return response


def add_json_delimiters(
    documents_col: str, is_first: Column, is_last: Column
) -> Column:
    """Prefix a chunk of documents with the JSON opening or a comma, and close the last chunk."""
    prefix = F.when(is_first, DATA_OPENING).otherwise(",")
    return F.concat(prefix, documents_col, F.when(is_last, DATA_CLOSING).otherwise(""))


def respond_in_parts(
    log_df: DataFrame, catalog: Catalog, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return at least one `PARTS_SCHEMA` row per logged request, for responses of any size.

    Concatenate a request's `response_part` values in `from_id` order to get its full response.
    """
    return _ResponseBuilder(log_df, catalog, part_rows).parts("request_id")


def build_distinct_responses(
    log_df: DataFrame, catalog: Catalog, part_rows: int = PART_ROWS
) -> DataFrame:
    """Like `respond_in_parts`, but per distinct search, with its first request id and request count."""
    builder = _ResponseBuilder(log_df, catalog, part_rows, per_request=False)
    return builder.parts("first_request_id", "n_requests")


def respond_to_all(log_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per logged request with its full `response`, which Spark limits to 2 GB."""
    responses_df = _ResponseBuilder(log_df, catalog, part_rows=None).parts("request_id")
    return responses_df.selectExpr(
        "request_id", *_SUMMARY_COLUMNS, "response_part AS response"
    )


def paged_responses(
    log_df: DataFrame, catalog: Catalog, page_size: int = PART_ROWS
) -> DataFrame:
    """Paginate each request's results into responses of at most `page_size` places.

    No task holds more than a page, so results can be of any size. `page_no` starts at 1 and follows
    id order. Any page may be short, and requests with no matches have no pages.
    """
    builder = _ResponseBuilder(log_df, catalog, page_size)
    response_window = Window.partitionBy("search_id", "slice")
    pages_df = builder.stretches.withColumns(
        {
            "page_no": F.row_number().over(response_window.orderBy("from_id")),
            "n_pages": F.count("from_id").over(response_window).cast("int"),
        }
    )
    output_columns = [
        "request_id",
        "page_no",
        "n_pages",
        "n_documents",
        "from_id",
        "to_id",
    ]
    return (
        builder.with_documents(pages_df, *output_columns)
        .withColumnsRenamed(
            {"n_documents": "n_places", "from_id": "first_id", "to_id": "last_id"}
        )
        .withColumn(
            "response",
            add_json_delimiters("documents", is_first=F.lit(True), is_last=F.lit(True)),
        )
        .drop("documents")
    )


class _ResponseBuilder:
    """Build responses, running each distinct search once and rendering each matched place once.

    A *recipient* is a request, or a distinct search if `per_request` is false. Each search's
    recipients are salted into *slices* according to their total output size. For each slice,
    `stretches` holds the search's places in chunks from `from_id` to `to_id`. A chunk has at most
    `part_rows` places, or all of them if there is no limit.
    """

    def __init__(
        self,
        log_df: DataFrame,
        catalog: Catalog,
        part_rows: int | None,
        per_request: bool = True,
    ):
        catalog = replace(catalog, hinted_places=repartition_for_reuse(catalog.places))
        requests_df = prepare_requests(log_df, catalog)
        self._catalog = catalog
        self._matches = materialise(
            match_places(
                distinct_searches(requests_df),
                ["search_id"],
                catalog,
                [*MATCH_KEYS, "id", "locality"],
            )
        )
        summary_df = materialise(
            _with_slice_counts(
                _summarize_matches(requests_df, self._matches), part_rows, per_request
            )
        )
        self.stretches, metrics = materialise_with_metrics(
            _assign_buckets(_build_chunks(self._matches, part_rows), summary_df),
            n_sent="coalesce(sum(n_sent), 0L)",
        )
        parallelism = log_df.sparkSession.sparkContext.defaultParallelism
        self._n_sent = metrics["n_sent"]
        self._tasks = max(parallelism, self._n_sent // _DOCUMENTS_PER_TASK)
        if per_request:
            request_keys_df = requests_df.select("request_id", "search_id")
            self._recipients = join_table(
                request_keys_df, summary_df, "search_id", counted="n_requests"
            ).withColumn("slice", F.expr("pmod(xxhash64(request_id), n_slices)"))
        else:
            self._recipients = summary_df.withColumn("slice", F.expr("0L"))

    def parts(self, *recipient_columns: str) -> DataFrame:
        """Return each recipient's `response_part` rows with the given columns and its summary."""
        response_part = add_json_delimiters(
            "documents", F.expr("from_id = first_id"), F.expr("to_id = last_id")
        )
        matched_df = self.with_documents(
            self.stretches, *recipient_columns, *_SUMMARY_COLUMNS, "from_id", "to_id"
        )
        unmatched_df = self._recipients.where("n_places = 0")
        parts_df = matched_df.withColumn("response_part", response_part).unionByName(
            unmatched_df.withColumn("response_part", empty_response(F.col("status"))),
            allowMissingColumns=True,
        )
        return parts_df.select(
            *recipient_columns, *_SUMMARY_COLUMNS, "from_id", "response_part"
        )

    def with_documents(self, chunks_df: DataFrame, *columns: str) -> DataFrame:
        """Return the given columns and the `documents` for each (chunk, recipient) pair.

        The columns are shuffled to the chunk's bucket as a `label` struct, so the assembled text is
        never shuffled. The chunk's place keys go to the same bucket and select its documents there.
        """
        labels_df = self._recipients.join(chunks_df, ["search_id", "slice"]).select(
            "lane", "stretch_no", F.struct(*columns).alias("label")
        )
        chunk_keys_df = self.stretches.select("lane", "stretch_no", "place_keys")
        return (
            self._documents_by_lane()
            .unionByName(chunk_keys_df, allowMissingColumns=True)
            .unionByName(labels_df, allowMissingColumns=True)
            .repartition(self._tasks, "lane")
            .withColumn(
                "place_key", F.expr("explode(coalesce(place_keys, array(place_key)))")
            )
            .groupBy("place_key", "lane", "label")
            .agg(
                F.expr("collect_list(stretch_no) AS holders"),
                F.expr(
                    "collect_list(nvl2(document, struct(id, document), NULL)) AS entries"
                ),
            )
            .selectExpr("lane", "label", "holders", "inline_outer(entries)")
            .withColumn("stretch_no", F.explode("holders"))
            .groupBy("lane", "stretch_no")
            .agg(
                F.collect_list("label").alias("labels"),
                concat_ordered("document", order="id").alias("documents"),
            )
            .selectExpr("inline(labels)", "documents")
        )

    def _documents_by_lane(self) -> DataFrame:
        """Return each place's `place_key`, `id` and `document`, once per bucket that may need it."""
        bucket_keys_df = self.stretches.selectExpr(
            "lane", "explode(place_keys) AS place_key"
        )
        places_df = self._addressed_at_rest(bucket_keys_df)
        if places_df is None:
            places_df = self._addressed_by_key(bucket_keys_df)
        documents_df = render_result_documents(
            select_result_columns(places_df, "place_key", "lanes"), "place_key", "lanes"
        )
        return documents_df.withColumn("lane", F.explode("lanes")).drop("lanes")

    def _addressed_at_rest(self, bucket_keys_df: DataFrame) -> DataFrame | None:
        """Return the matched places with their target buckets (`lanes`), without a shuffle.

        A place's candidate buckets are those with any place in the same coarse cell (`district`). A
        Bloom filter prunes the candidates, so a few false-positive places and buckets may remain.
        Returns None if the broadcast would be too large or there are too many candidates.
        """
        cell_buckets = materialize_and_measure(
            self.stretches.selectExpr("lane", "explode(districts) AS district")
            .groupBy("district")
            .agg(F.collect_set("lane").alias("lanes"))
        )
        if not cell_buckets.fits_broadcast:
            return None

        def with_candidate_buckets(places_df: DataFrame) -> DataFrame:
            with_cell_df = places_df.withColumn(
                "district", _coarse_cell(locality_key())
            )
            return with_cell_df.join(F.broadcast(cell_buckets.rows), "district")

        n_candidates = (
            with_candidate_buckets(self._catalog.places)
            .agg(F.sum(F.size("lanes")))
            .first()[0]
            or 0
        )
        bloom_filter = build_bloom_filter(
            bucket_keys_df,
            ["place_key"],
            FilterTerms(of_row="lanes", of_probe="array(lane)"),
        )
        if (
            n_candidates > _OFFERS_PER_DOCUMENT * self._n_sent
            or not bloom_filter.has_room
        ):
            return None
        return bloom_filter.sift(
            with_candidate_buckets(
                get_places_without_shuffle(self._matches, self._catalog)
            ),
            known_as="lanes",
        )

    def _addressed_by_key(self, bucket_keys_df: DataFrame) -> DataFrame:
        """Return the matched places with their target buckets (`lanes`), using one shuffle."""
        buckets_df = (
            bucket_keys_df.repartition(self._tasks, "place_key")
            .groupBy("place_key")
            .agg(F.collect_set("lane").alias("lanes"))
        )
        matched_df = get_matched_places(self._matches, self._catalog, self._tasks)
        return matched_df.join(buckets_df.hint("merge"), "place_key")


def _coarse_cell(locality: Column) -> Column:
    """Return the key of the enclosing grid cell of 8x8 localities."""
    return F.shiftright(locality, 6)


def _summarize_matches(requests_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    request_stats_df = requests_df.groupBy("search_id", "status").agg(
        F.expr("min(request_id) AS first_request_id"), F.expr("count(*) AS n_requests")
    )
    match_stats_df = matches_df.groupBy("search_id").agg(
        *map(
            F.expr,
            ["count(*) AS n_places", "min(id) AS first_id", "max(id) AS last_id"],
        )
    )
    return request_stats_df.join(match_stats_df, "search_id", "left").fillna(
        0, ["n_places"]
    )


def _with_slice_counts(
    summary_df: DataFrame, part_rows: int | None, per_request: bool
) -> DataFrame:
    """Add `n_slices`, sized so that each chunk outputs about one block of documents per slice."""
    max_chunk_size = f"least(n_places, {part_rows})" if part_rows else "n_places"
    n_blocks = f"ceil(n_recipients * ({max_chunk_size} + 1D) / {get_block_size(summary_df.sparkSession)})"
    return summary_df.withColumn(
        "n_recipients", F.expr("n_requests" if per_request else "1L")
    ).withColumn("n_slices", F.expr(f"least({n_blocks}, n_recipients)"))


def _build_chunks(matches_df: DataFrame, part_rows: int | None) -> DataFrame:
    grouped = (
        with_parts(matches_df, ["search_id"], "id", part_rows).groupBy(
            "search_id", "part"
        )
        if part_rows
        else matches_df.groupBy("search_id")
    )
    return grouped.agg(
        *map(
            F.expr,
            ["count(*) AS n_documents", "min(id) AS from_id", "max(id) AS to_id"],
        ),
        F.expr("min_by(locality, id) AS locality"),
        F.collect_set(_coarse_cell(F.col("locality"))).alias("districts"),
        F.expr("collect_list(place_key) AS place_keys"),
    ).drop("part")


def _assign_buckets(chunks_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Replicate each chunk per `slice`, and assign it an id (`stretch_no`) and a bucket (`lane`).

    Chunks that start near each other share many places. Buckets are filled in locality order because
    a document is shuffled to a bucket only once, however many of the bucket's chunks contain it.
    """
    sizes_df = summary_df.select("search_id", "n_places", "n_recipients", "n_slices")
    replicated_df = (
        join_table(chunks_df, sizes_df, "search_id", counted="n_places")
        .withColumn("slice", F.expr("explode(sequence(0L, n_slices - 1))"))
        .withColumn("n_sent", F.expr("n_documents * ceil(n_recipients / n_slices)"))
    )
    sort_columns = ["locality", "from_id", "search_id", "slice"]
    offset = F.sum("n_sent").over(
        Window.partitionBy("part").orderBy(*sort_columns)
    ) - F.col("n_sent")
    return (
        with_parts(replicated_df, sort_columns[:-1], sort_columns[-1])
        .withColumn("lane", F.xxhash64("part", F.floor(offset / _DOCUMENTS_PER_BUCKET)))
        .select(*chunks_df.columns, "slice", "n_sent", "lane")
        .withColumn("stretch_no", F.monotonically_increasing_id())
    )
