"""Skew-tolerant joins that cope with a third of the rows on one key, under any session config.

A *lookup* join matches at most one row per key; `join_table` and `materialize_and_join` spread the
rows of a hot key across tasks. A *many-to-many* join can be skewed even on small inputs, as its
cost is the product of the two sides; `balanced_join` handles that case. Nothing is broadcast until
its size has been measured.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from placeloom.operators.sieve import NO_FILTER_TERMS, FilterTerms, BloomFilter
from placeloom.session import run_concurrently
from placeloom.sources.files import FileSystemClient
from placeloom.sources.workspace import materialise, materialise_with_metrics

# Spark session config keys and their defaults.
BROADCAST_SETTING = "spark.placeloom.broadcastBytes"
_BROADCAST_BYTES = 64 * 2**20
BLOCK_SETTING = "spark.placeloom.blockPairs"
_BLOCK_PAIRS = 50_000

# A stored table with more files than this is assumed to be large and is not measured.
_SMALL_TABLE_MAX_FILES = 200

# A table whose files total at most this fraction of the broadcast threshold isn't worth optimizing.
_TINY_TABLE_FRACTION = 1 / 16

_TYPICAL_PROBE_BYTES = 512
_BLOCKS_PER_TASK = 8

# Caps the broadcast list of hot keys. Any key left out has under 1/64 of an average task's load.
_HOT_KEYS_PER_TASK = 64

_MAX_CACHED_SIZES = 1000
_size_cache: dict[tuple, int] = {}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_block_size(spark: SparkSession) -> int:
    """Return the number of rows or row pairs above which a key is treated as hot."""
    return int(spark.conf.get(BLOCK_SETTING, str(_BLOCK_PAIRS)))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, n_bytes: float) -> bool:
    """Return whether an in-memory size of `n_bytes` is within the broadcast threshold."""
    return n_bytes <= _get_broadcast_threshold(spark)


def _is_tiny_table(table: DataFrame) -> bool:
    spark = table.sparkSession
    files = FileSystemClient(spark.sparkContext).versions_behind(
        table, most_files=_SMALL_TABLE_MAX_FILES
    )
    n_bytes = math.inf if files is None else sum(file.n_bytes for file in files)
    return fits_broadcast(spark, n_bytes / _TINY_TABLE_FRACTION)


def size_in_memory(table: DataFrame) -> float:
    """Estimate the in-memory size in bytes of a stored table or a view of one.

    Returns infinity if the files alone are too large to broadcast. File sizes are only a lower
    bound, since the compression ratio is unknown. Results are cached for as long as the query plan
    and its input files are unchanged.
    """
    spark = table.sparkSession
    files = FileSystemClient(spark.sparkContext).versions_behind(
        table, most_files=_SMALL_TABLE_MAX_FILES
    )
    if files is None or not fits_broadcast(spark, sum(file.n_bytes for file in files)):
        return math.inf
    cache_key = (table.semanticHash(), files)
    n_bytes = _size_cache.get(cache_key) if files else None
    if n_bytes is None:
        n_bytes = table.selectExpr(
            f"coalesce(sum({_row_bytes_sql(table)}), 0L)"
        ).collect()[0][0]
        if len(_size_cache) >= _MAX_CACHED_SIZES:
            _size_cache.clear()
        _size_cache[cache_key] = n_bytes
    return n_bytes


def prefetch_sizes(*tables: DataFrame) -> None:
    """Warm the `size_in_memory` cache concurrently, so later joins don't measure sequentially."""
    run_concurrently(
        tables[0].sparkSession, *(partial(size_in_memory, table) for table in tables)
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data to a fixed partition count, by `keys` if given.

    Adaptive query execution only considers data size and would coalesce it into one partition.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        cores if _is_tiny_table(rows) else max(cores, get_shuffle_partitions(spark))
    )
    return rows.repartition(n_partitions, *keys)


def build_bloom_filter(
    probes: DataFrame, keys: Sequence[str], marks: FilterTerms = NO_FILTER_TERMS
) -> BloomFilter:
    """Build a `BloomFilter` on the `keys` of `probes`, sized to fit the broadcast threshold."""
    return BloomFilter(
        probes, keys, _get_broadcast_threshold(probes.sparkSession), marks
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, or_sifted: bool = False
) -> DataFrame:
    """Filter a large table to the keys in `keys_df`, if those are small enough to broadcast.

    A left join can't broadcast its left side. With the prefiltered table on its right, a small
    batch or query result scans the catalog without shuffling it. Non-matching rows may remain.
    With `or_sifted`, larger key sets fall back to a Bloom filter, at the cost of being read twice.
    """
    spark = table.sparkSession
    distinct_keys = keys_df.distinct()
    if _is_tiny_table(table):
        return table
    if not fits_broadcast(spark, size_in_memory(distinct_keys)):
        return (
            build_bloom_filter(keys_df, keys_df.columns).sift(table)
            if or_sifted
            else table
        )
    return table.join(F.broadcast(distinct_keys), keys_df.columns, "left_semi")


def join_table(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join to a stored table, or a view of one, by broadcast if it fits and by salting otherwise.

    The table must have one row per key, or at most a bounded number.
    """
    if fits_broadcast(table.sparkSession, size_in_memory(table)):
        return rows.join(F.broadcast(table), on, how)
    return salted_join(rows, table, on, how, counted)


def materialize_and_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Like `join_table`, but first materialize and measure a lookup that isn't stored yet."""
    measured = materialize_and_measure(lookup_df)
    if measured.fits_broadcast:
        return rows.join(F.broadcast(measured.rows), on, how)
    return salted_join(rows, measured.rows, on, how, counted)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    counted: str | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Run a lookup as a shuffle join, salting hot keys (including null) to spread them over tasks.

    Detecting hot keys takes an extra pass over `rows`, unless `counted` names a column of `table`
    that already holds the row count for each key. See `join_where` for `condition`.
    """
    spark = rows.sparkSession
    keys = [on] if isinstance(on, str) else on
    n_partitions = get_shuffle_partitions(spark)
    block_size = get_block_size(spark)
    key_hash = F.xxhash64(*map(_widen_join_key, rows.select(keys).schema)).alias(
        "_digest"
    )
    key_counts = (
        table.select(key_hash, F.col(counted).alias("count"))
        if counted
        else rows.groupBy(key_hash).count()
    )
    hot_keys, metrics = materialise_with_metrics(
        key_counts.where(f"count > {block_size}")
        .orderBy(F.desc("count"))
        .limit(_HOT_KEYS_PER_TASK * n_partitions)
        .groupBy("_digest")
        .agg(
            F.expr(
                f"least(ceil(max(count) / {block_size}), {_BLOCKS_PER_TASK * n_partitions}) AS _slices"
            )
        ),
        n_keys="count(*)",
    )
    if not metrics["n_keys"]:
        return join_where(rows, table.hint("merge"), keys, condition, how)

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        df = side.select("*", key_hash).join(F.broadcast(hot_keys), "_digest", "left")
        df = df.fillna(1, ["_slices"]).withColumn("_salt", F.expr(salt_sql))
        return df.drop("_digest", "_slices")

    salted_df = add_salt(rows, f"pmod({_row_hash_sql(rows)}, _slices)")
    replicated_df = add_salt(table, "explode(sequence(0L, _slices - 1))")
    joined = join_where(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], condition, how
    )
    return joined.drop("_salt")


def join_where(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    """Equi-join on the shared columns `keys`, with an optional extra join `condition`."""
    if condition is None:
        return rows.join(table, keys, how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


def _widen_join_key(key: StructField) -> Column:
    """Cast integral keys to bigint: equal values of different widths join but hash differently."""
    column = F.col(key.name)
    return column.cast("bigint") if isinstance(key.dataType, IntegralType) else column


def _row_hash_sql(rows: DataFrame) -> str:
    """Return SQL that hashes a row's atomic columns together with its partition ID.

    The partition ID separates exact duplicates in different partitions. Unlike a random number,
    the hash is deterministic across task retries.
    """
    atomic_cols = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return f"xxhash64({', '.join([*atomic_cols, 'spark_partition_id()'])})"


def anti_join(rows: DataFrame, exclude_df: DataFrame, on: str | list[str]) -> DataFrame:
    """Anti join as a left join plus a null filter, so the optimizer doesn't push it down.

    Spark pushes a native anti join below windows, where hot keys haven't been deduplicated yet.
    """
    flagged_keys = exclude_df.select(on).withColumn("_known", F.lit(True))
    return rows.join(flagged_keys, on, "left").where("_known IS NULL").drop("_known")


@dataclass(frozen=True)
class MeasuredTable:
    """Materialized rows with their `tier` values, and their count and size once exploded by key."""

    rows: DataFrame
    n_keys: int
    n_bytes: int
    tiers: list[int]
    copies: str

    @property
    def fits_broadcast(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.n_bytes)

    def by_tiers(self) -> list[MeasuredTable]:
        """Split into the highest tiers that fit in a broadcast and the rest, if needed and possible.

        A few large shapes match as many places as all the small ones combined, so broadcasting
        them avoids shuffling those places.
        """
        if self.fits_broadcast:
            return [self]
        size_exprs = _sizes(self.rows, self.copies).values()
        tier_stats = sorted(
            self.rows.groupBy("tier").agg(*map(F.expr, size_exprs)).collect()
        )

        def select_tiers(stats: list[Row]) -> MeasuredTable:
            tiers, n_keys, n_bytes = map(list, zip(*stats))
            rows = self.rows.where(F.col("tier").isin(tiers))
            return MeasuredTable(rows, sum(n_keys), sum(n_bytes), tiers, self.copies)

        for split_index in range(1, len(tier_stats)):
            if (coarse := select_tiers(tier_stats[split_index:])).fits_broadcast:
                return [coarse, select_tiers(tier_stats[:split_index])]
        return [self]


def _value_bytes_sql(value_sql: str, kind: DataType, depth: int = 0) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, StructType):
        field_sizes = [
            _value_bytes_sql(f"{value_sql}.{field.name}", field.dataType, depth)
            for field in kind
        ]
        return " + ".join(["16L", *field_sizes])
    if isinstance(kind, ArrayType):
        element_size = _value_bytes_sql(f"item{depth}", kind.elementType, depth + 1)
        array_size = f"aggregate({value_sql}, 24L, (n{depth}, item{depth}) -> n{depth} + {element_size})"
        return f"coalesce({array_size}, 8L)"
    return "8L"


def _row_bytes_sql(rows: DataFrame) -> str:
    """Return SQL that estimates the in-memory size of one row in a join, in bytes."""
    return f"(32L + {' + '.join(_value_bytes_sql(field.name, field.dataType) for field in rows.schema)})"


def _sizes(rows: DataFrame, copies: str) -> dict[str, str]:
    return {
        "n_keys": f"coalesce(sum({copies}), 0L)",
        "n_bytes": f"coalesce(sum({_row_bytes_sql(rows)} * {copies}), 0L)",
    }


def materialize_and_measure(rows: DataFrame, copies: str = "1") -> MeasuredTable:
    """Materialize and measure one side of a join. `copies` is SQL for a row's number of join keys.

    The optional `tier` column must have low cardinality, such as the levels of a grid.
    """
    materialized_df, metrics = materialise_with_metrics(
        rows,
        **_sizes(rows, copies),
        tiers=f"concat_ws(',', collect_set(string({'tier' if 'tier' in rows.columns else 0})))",
    )
    tiers = sorted(int(tier) for tier in metrics["tiers"].split(",") if tier)
    return MeasuredTable(
        materialized_df, metrics["n_keys"], metrics["n_bytes"], tiers, copies
    )


def explode_keys(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Explode each row into one row per join key, with the key in the `bucket` column."""
    return rows.withColumn("bucket", F.explode(F.array(*keys).cast("array<bigint>")))


def balanced_join(
    rows: DataFrame,
    probes: DataFrame,
    size: MeasuredTable,
    on: str = "bucket",
    condition: Column | None = None,
    marks: FilterTerms = NO_FILTER_TERMS,
) -> DataFrame:
    """Run a many-to-many inner join on the only shared column, with an optional extra `condition`.

    If their measured `size` fits, the probes are broadcast, which avoids both shuffle and skew.
    Otherwise the row pairs of each hot key are partitioned into a grid of blocks spread across
    tasks (Okcan and Riedewald, 2011), with every pair in exactly one block. Each side is first
    Bloom-filtered by the other's keys; `marks`, filter terms implied by the condition, prune more
    rows before the shuffle.
    """
    key_condition = F.expr(f"{on} = _probe_key")
    join_condition = key_condition if condition is None else key_condition & condition
    if size.fits_broadcast:
        probes = F.broadcast(probes.withColumnRenamed(on, "_probe_key"))
        return rows.join(probes, join_condition).drop("_probe_key")

    rows = build_bloom_filter(probes, [on], marks).sift(rows)
    key_stats = _shared_key_stats(rows, probes, on)
    probes = build_bloom_filter(key_stats, [on]).sift(probes)
    salt_counts = F.broadcast(_compute_salt_counts(key_stats, on))
    rows = _in_blocks(rows, salt_counts, on, own="row", other="probe")
    probes = _in_blocks(
        probes, salt_counts, on, own="probe", other="row"
    ).withColumnsRenamed({on: "_probe_key", "_block": "_probe_block"})
    joined = rows.join(
        probes.hint("merge"), F.expr("_block = _probe_block") & join_condition
    )
    return joined.drop("_probe_key", "_block", "_probe_block")


def measure_and_join(
    rows: DataFrame, probes: DataFrame, on: str, condition: Column | None = None
) -> DataFrame:
    """Materialize and measure `probes`, then run `balanced_join`."""
    measured = materialize_and_measure(probes)
    return balanced_join(rows, measured.rows, measured, on, condition)


def _shared_key_stats(rows: DataFrame, probes: DataFrame, on: str) -> DataFrame:
    """Compute `n_rows`, `n_probes` and the total probe `weight` for each key on both sides.

    A large probe, such as a long response, is weighted as several, so that its copies in the
    output are also spread across tasks.
    """
    weight_sql = f"greatest(1D, {_row_bytes_sql(probes)} / {_TYPICAL_PROBE_BYTES})"
    both_sides = rows.selectExpr(
        on, "1D AS n_rows", "0D AS n_probes", "0D AS weight"
    ).union(probes.selectExpr(on, "0D", "1D", weight_sql))
    return materialise(
        both_sides.groupBy(on)
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "n_probes", "weight")))
        .where("n_rows > 0 AND n_probes > 0")
    )


def _compute_salt_counts(key_stats: DataFrame, on: str) -> DataFrame:
    """Compute the number of salt values per side for the hottest keys. Other keys aren't salted."""
    spark = key_stats.sparkSession
    block_pairs = get_block_size(spark)
    max_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(spark)
    return materialise(
        key_stats.withColumn("pairs", F.expr("n_rows * weight"))
        .where(f"pairs > {block_pairs}")
        .orderBy(F.desc("pairs"))
        .limit(_HOT_KEYS_PER_TASK * get_shuffle_partitions(spark))
        .withColumn(
            "blocks",
            F.expr(f"least(pairs / {block_pairs}, n_rows * n_probes, {max_blocks})"),
        )
        .withColumn(
            "slices", F.expr("ceil(least(blocks, sqrt(blocks * n_rows / n_probes)))")
        )
        .selectExpr(
            on, "slices AS _row_slices", "ceil(blocks / slices) AS _probe_slices"
        )
    )


def _in_blocks(
    side: DataFrame, grids: DataFrame, on: str, own: str, other: str
) -> DataFrame:
    """Add `_block`: hash each row to one salt of its side and replicate it across the other's."""
    return (
        side.join(grids, on, "left")
        .fillna(1, ["_row_slices", "_probe_slices"])
        .withColumn(
            f"_{own}_slice", F.expr(f"pmod({_row_hash_sql(side)}, _{own}_slices)")
        )
        .withColumn(
            f"_{other}_slice", F.expr(f"explode(sequence(0L, _{other}_slices - 1))")
        )
        .selectExpr(
            *side.columns, "_row_slice * _probe_slices + _probe_slice AS _block"
        )
    )
