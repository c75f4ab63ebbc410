"""Size-aware, skew-tolerant joins between a large table and a smaller one.

The smaller side is broadcast only if it is within the size limit. Otherwise both sides are
shuffled, and hot keys (including null) are salted to avoid overloading a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyfence.storage import sizes
from tallyfence.storage.scratch import Snapshot, snapshot, store
from tallyfence.storage.settings import shuffle_partitions

# A hash join avoids sorting the large side but cannot spill, so each task's build side must be small.
MAX_HASHED_BYTES_PER_TASK = 8 * 1024**2

_KEY_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_PARTITION = 4

# Key types for which equal values always have equal hashes.
_HASHABLE_TYPES = {"string", "int", "bigint", "date"}

_JoinConditionBuilder = Callable[[list[Column], list[Column]], list[Column]]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    reused: Sequence[str] = (),
    history: DataFrame | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size; null keys match only if ``null_safe`` is set.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. If the result will be scanned several
    times, list the required columns in ``reused``: only those are returned, and a shuffle join is
    materialised once. If provided, ``history`` is sampled for hot keys as a cheaper proxy for
    ``df``. The lookup table's size is measured unless ``table_bytes`` is given.
    """
    table_bytes = (
        sizes.measure_memory_bytes(lookup_df) if table_bytes is None else table_bytes
    )
    if sizes.may_broadcast(df.sparkSession, table_bytes):
        joined_df = _broadcast_join(df, lookup_df, keys, how, null_safe)
        return joined_df.select(*reused) if reused else joined_df
    joined_df = _shuffled_join(
        df, lookup_df, table_bytes, keys, how, null_safe, history
    )
    return store(joined_df.select(*reused)) if reused else joined_df


def join_group_summary(
    df: DataFrame,
    summary: Snapshot,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = True,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``df`` to a per-group summary, using null-safe equality by default."""
    if may_broadcast and summary.num_bytes <= sizes.broadcast_budget(df.sparkSession):
        return _broadcast_join(df, summary.table, keys, how, null_safe)
    return _shuffled_join(df, summary.table, summary.num_bytes, keys, how, null_safe)


def join_summaries(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two tables with one row per key (and therefore no skew) using null-safe equality."""
    return _join(left, right, keys, how, _equal_null_safe)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that need more than one salt bucket, with their bucket count in ``_slices``.

    The number of hot keys is bounded by the total bucket count, regardless of table size. Keys are
    detected from a sample, which affects only partitioning and never the join result.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample_df = df.select(*keys).sample(_KEY_SAMPLE_FRACTION, seed=0)
    counts_and_total = (
        sample_df.select(struct(*keys).alias("key")).rollup("key").count()
    )
    top_keys = snapshot(
        counts_and_total.orderBy(desc("count")).limit(num_buckets + 1),
        total=F.max("count"),
    )
    row_fraction = col("count") / lit(top_keys.metrics["total"])
    bucket_counts_df = top_keys.table.dropna(subset=["key"]).select(
        "key.*", ceil(row_fraction * num_buckets).cast("int").alias("_slices")
    )
    return bucket_counts_df.filter(col("_slices") > 1)


def _broadcast_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return _join(df, broadcast(lookup_df), keys, how, _equal)
    left_types, right_types = (
        [dict(side.dtypes).get(key) for key in keys] for side in (df, lookup_df)
    )
    build_condition = (
        _equal_by_hash
        if left_types == right_types and set(left_types) <= _HASHABLE_TYPES
        else _equal_null_safe
    )
    return _join(df, broadcast(lookup_df), keys, how, build_condition)


def _shuffled_join(
    df: DataFrame,
    lookup_df: DataFrame,
    table_bytes: int,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    history: DataFrame | None = None,
) -> DataFrame:
    build_condition = _equal_null_safe if null_safe else _equal
    bytes_per_task = table_bytes / shuffle_partitions(df.sparkSession)
    strategy = (
        "shuffle_hash" if bytes_per_task <= MAX_HASHED_BYTES_PER_TASK else "merge"
    )
    sample_source_df = df if history is None else history
    hot_keys_df = find_hot_keys(sample_source_df, keys)
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined_df = _broadcast_join(side, hot_keys_df, keys, "left", null_safe=True)
        return joined_df.withColumn("_salt", salt).drop("_slices")

    # Salt by input partition id: this spreads even exact duplicates, and a task retried after
    # executor loss sends every row to the same shuffle partition as before.
    salted_df = add_salt(df, spark_partition_id() % num_buckets)
    replicated_df = add_salt(
        lookup_df, explode(sequence(lit(0), num_buckets - 1))
    ).hint(strategy)
    return _join(salted_df, replicated_df, [*keys, "_salt"], how, build_condition).drop(
        "_salt"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    build_condition: _JoinConditionBuilder,
) -> DataFrame:
    """Equi-join two tables, preserving the left column order and dropping the right join keys."""
    if not keys:
        raise ValueError("A join needs at least one key column")
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = build_condition(
        [col(key) for key in key_aliases],
        [col(alias) for alias in key_aliases.values()],
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _equal(left: list[Column], right: list[Column]) -> list[Column]:
    return [left_key == right_key for left_key, right_key in zip(left, right)]


def _equal_null_safe(left: list[Column], right: list[Column]) -> list[Column]:
    return [left_key.eqNullSafe(right_key) for left_key, right_key in zip(left, right)]


def _equal_by_hash(left: list[Column], right: list[Column]) -> list[Column]:
    """Build conditions equivalent to :func:`_equal_null_safe` with an integer hash as the join key.

    Probing a shared broadcast table is several times faster with an integer than with a string. The
    original keys use a range predicate because Spark would turn an equality back into a join key.
    """
    key_conditions = [
        left_key.between(right_key, right_key)
        | (left_key.isNull() & right_key.isNull())
        for left_key, right_key in zip(left, right)
    ]
    return [xxhash64(*left) == xxhash64(*right), *key_conditions]
