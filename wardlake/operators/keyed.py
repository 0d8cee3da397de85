"""Per-key operations that are resilient to data skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    octet_length,
    row_number,
    struct,
    substring,
    to_json,
    try_validate_utf8,
)

from wardlake.session import scratch_table

# Maximum size of a broadcast id bitmap, in 64-bit words. Takes about 200 MB on an executor.
MAX_BROADCAST_WORDS = 4_000_000
# Maximum size of any other broadcast table, and the hash table overhead per row.
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 48
# Maximum number and total size of keys pushed down to a scan as an IN filter.
MAX_PUSHED_KEYS = 1000
MAX_PUSHED_BYTES = 256 << 10
# Larger key sets push down prefixes up to this length. Prefixes are tested one by one, so each counts as several keys.
MAX_PREFIX_LENGTH, KEYS_PER_PREFIX = 200, 10
# Lengths at which distinct key prefixes are counted. Shorter prefixes would not be selective enough.
PREFIX_LENGTHS = (4, 7, 10, 13, 16, 20, 24, 32, 48, 64, 128)
# Above this key count, a join is prefiltered with a broadcast Bloom filter. Each key sets a few bits of one word.
MAX_UNHASHED_KEYS = 50_000
KEYS_PER_WORD = 6
BITS_PER_KEY = 4
# A join key that produces more row pairs than this is salted into several buckets.
PAIRS_PER_PIECE = 1_000_000
# Approximate number of rows, or joined row pairs, that fit in a task's memory regardless of compression ratio.
ROWS_PER_TASK = 1_000_000
PAIRS_PER_TASK = 6_000_000
# Maximum number of rows per key to colocate in a single task.
MAX_COLLECTED_ROWS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_for_fanout(
    rows: DataFrame, *keys: str, min_tasks: int = 1
) -> DataFrame:
    """Repartition across all cores, into at least ``min_tasks`` partitions, ahead of an operation that fans out.

    The partition count is explicit, since adaptive execution would coalesce partitions based on the small input size.
    """
    return rows.repartition(
        max(rows.sparkSession.sparkContext.defaultParallelism, min_tasks), *keys
    )


def distinct_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows, clustered by ``key`` except for hot keys.

    Clustering improves compression: files and later shuffles store a long key roughly once instead of once per row.
    """
    hot_keys_df = broadcast_if_small(
        scratch_table(
            rows.groupBy(key)
            .count()
            .filter(f"count > {MAX_COLLECTED_ROWS}")
            .select(key)
        )
    )
    partitioned_df = repartition_for_fanout(
        skew_safe_join(rows, hot_keys_df, [key], "left_anti"),
        key,
        min_tasks=rows.count() // ROWS_PER_TASK,
    )
    return (
        partitioned_df.distinct()
        .sortWithinPartitions(key)
        .unionByName(skew_safe_join(rows, hot_keys_df, [key], "left_semi").distinct())
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Spark also applies a ``row_number`` limit before the shuffle, so each task sends at most ``k`` rows per group,
    regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {k:d}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order. Null is treated as a regular key."""
    return top_per_group(rows, keys, order_by, 1).drop("position")


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of possibly skewed ``rows`` to a lookup ``table`` with one row per key.

    Adaptive execution splits a skewed join partition only if both sides come directly from a shuffle, which is
    not the case for a table just aggregated by the join keys. The null-safe condition forces both sides to be
    repartitioned. That enables skew join optimization and gives Spark accurate size statistics for the table.
    """
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the size limit. Larger tables are shuffled."""
    return (
        broadcast(table)
        if table.select(_size()).first()[0] <= MAX_BROADCAST_BYTES
        else table
    )


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` occurs in ``other_df``. Both sides may be skewed."""
    return skew_safe_join(
        rows, other_df.select(key).dropna().distinct(), [key], "left_semi"
    )


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return stored rows whose non-null string ``key`` is in a materialized batch. See :func:`build_key_filter`."""
    return build_key_filter(batch, key)(stored)


def possible_matches(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of :func:`filter_by_batch_keys`, for a later join with the batch that drops false positives.

    A large batch's keys are neither shuffled nor broadcast; a Bloom filter is used instead. Its false positive rate
    is about 2%, and rises only once the filter reaches the maximum bitmap size.
    """
    keys = batch.select(key).dropna()
    n_keys, n_prefixes = keys.select(
        count("*"), _approx_count_prefixes(key, PREFIX_LENGTHS[0])
    ).first()
    if n_keys <= MAX_UNHASHED_KEYS:
        return filter_by_batch_keys(stored, batch, key)
    if n_prefixes <= MAX_PUSHED_KEYS // KEYS_PER_PREFIX:
        stored = stored.filter(
            _build_prefix_filter(
                keys, key, *keys.select(*_prefix_stats_columns(key)).first()
            )
        )
    word_index = f"pmod(xxhash64({key}), {min(n_keys // KEYS_PER_WORD + 1, MAX_BROADCAST_WORDS)})"
    bit_mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {6 * n}) & 63)"
        for n in range(BITS_PER_KEY)
    )
    bloom_filter_df = keys.groupBy(expr(f"{word_index} AS filter_word")).agg(
        expr(f"bit_or({bit_mask}) AS filter_bits")
    )
    might_contain = expr(
        f"{word_index} = filter_word AND (({bit_mask}) & ~filter_bits) = 0"
    )
    return stored.filter(isnotnull(key)).join(
        broadcast(bloom_filter_df), might_contain, "left_semi"
    )


def build_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters any table to a materialized batch's keys, using the cheapest strategy.

    Small key sets are pushed down as a predicate, so a scan skips most of a table clustered by that key. Larger sets
    are broadcast, so the table is scanned but not shuffled. Above the broadcast limit, the join shuffles. If many keys
    share a few prefixes (e.g. one day's dated names from several sources plus some retries), the scan is still pruned.
    """
    keys = batch.select(key).dropna().distinct()
    n_keys, n_bytes, n_invalid_utf8, *prefix_stats = keys.select(
        count("*"), _size(), *_prefix_stats_columns(key)
    ).first()
    # Parquet filters use Java strings, which would corrupt bytes that are not valid UTF-8.
    if n_keys <= MAX_PUSHED_KEYS and n_bytes <= MAX_PUSHED_BYTES and not n_invalid_utf8:
        in_list = ", ".join(
            f"string(X'{value}')" for (value,) in keys.select(F.hex(key)).collect()
        )
        return lambda stored: stored.filter(
            f"{key} IN ({in_list})" if n_keys else "false"
        )
    prefix_filter = _build_prefix_filter(keys, key, n_invalid_utf8, *prefix_stats)
    keys = broadcast(keys) if n_bytes <= MAX_BROADCAST_BYTES else keys
    return lambda stored: skew_safe_join(
        stored.filter(prefix_filter), keys, [key], "left_semi"
    )


def count_join_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return each ``key``'s left row count as ``n_left`` and its inner join output row count as ``n_pairs``."""
    grouped = union_all(
        [left.selectExpr(key, "1 AS on_left"), right.selectExpr(key, "1 AS on_right")]
    ).groupBy(key)
    return grouped.agg(
        expr("count(on_left) AS n_left"),
        expr("double(count(on_left)) * count(on_right) AS n_pairs"),
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join with salting, for keys that may have many rows on both sides.

    Adaptive execution sees only the small input of such a key, not its large output. Its left rows are therefore
    salted by a hash of the ``spread_by`` column, and its right rows are replicated to each salt bucket. For the same
    reason, the number of tasks scales with the number of output rows.
    """
    key_stats_df = count_join_rows(left, right, key).selectExpr(
        "*", f"least(n_left, ceil(n_pairs / {PAIRS_PER_PIECE})) AS pieces"
    )
    key_stats_df = key_stats_df.withColumn(key, expr(f"if(pieces > 1, {key}, NULL)"))
    key_stats_df = scratch_table(
        key_stats_df.groupBy(key, "pieces").agg(expr("sum(n_pairs) AS n_pairs"))
    )
    n_hot_keys, n_pairs = key_stats_df.selectExpr(
        "count_if(pieces > 1)", "coalesce(sum(n_pairs), 0)"
    ).first()
    n_tasks = int(n_pairs // PAIRS_PER_TASK)
    if not n_hot_keys:
        left, right = (
            repartition_for_fanout(side, key, min_tasks=n_tasks) if n_tasks else side
            for side in (left, right)
        )
        return left.join(right, key)
    hot_keys_df = broadcast_if_small(key_stats_df.filter("pieces > 1").drop("n_pairs"))
    salted_df = skew_safe_join(left, hot_keys_df, [key]).withColumn(
        "piece", expr(f"pmod(xxhash64({spread_by}), coalesce(pieces, 1))")
    )
    replicated_df = skew_safe_join(right, hot_keys_df, [key]).withColumn(
        "piece", expr("explode(sequence(0, coalesce(pieces, 1) - 1))")
    )
    salted_df, replicated_df = (
        repartition_for_fanout(side.drop("pieces"), key, "piece", min_tasks=n_tasks)
        for side in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [key, "piece"]).drop("piece")


def filter_by_id_bitmap(rows: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is in ``ids_df``. Intended for rows too large to shuffle, e.g. whole files.

    The ids are packed into a bitmap, which fits about 250 million consecutive ids within the broadcast limit.
    The rows are shuffled only if the bitmap exceeds that limit.
    """
    word_index = f"shiftright({key}, 6)"
    bit_index = f"int({key} & 63)"
    bitmap_df = scratch_table(
        ids_df.groupBy(expr(f"{word_index} AS word")).agg(
            expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits")
        )
    )
    if bitmap_df.count() <= MAX_BROADCAST_WORDS:
        bitmap_df = broadcast(bitmap_df)
    return rows.join(
        bitmap_df,
        expr(f"{word_index} = word AND getbit(bits, {bit_index}) = 1"),
        "left_semi",
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without moving a whole group to one task."""
    return skew_safe_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def _start(key: str) -> Column:
    """Return the longest key prefix allowed in a filter, or null if the key is not valid UTF-8."""
    return substring(try_validate_utf8(key), 1, MAX_PREFIX_LENGTH)


def _approx_count_prefixes(key: str, length: int) -> Column:
    return expr(f"approx_count_distinct(left({key}, {length}), 0.1)")


def _prefix_stats_columns(key: str) -> list[Column]:
    """Return aggregate expressions for the key statistics that :func:`_build_prefix_filter` requires."""
    prefix = _start(key)
    prefix_counts = array(
        *(_approx_count_prefixes(key, length) for length in PREFIX_LENGTHS)
    )
    return [count_if(prefix.isNull()), prefix_counts, F.min(prefix), F.max(prefix)]


def _build_prefix_filter(
    keys: DataFrame,
    key: str,
    n_invalid_utf8: int,
    prefix_counts: Sequence[int],
    *bounds: str,
) -> str:
    """Build a SQL prefix predicate on ``key`` that matches all of ``keys``."""
    prefixes = (
        []
        if n_invalid_utf8
        else _find_covering_prefixes(keys, _start(key), prefix_counts)
        or [commonprefix(bounds)]
    )
    predicates = (
        f"startswith({key}, string(X'{prefix.encode().hex()}'))" for prefix in prefixes
    )
    return " OR ".join(predicates) if prefixes and all(prefixes) else "true"


def _find_covering_prefixes(
    keys: DataFrame, start: Column, prefix_counts: Sequence[int]
) -> list[str]:
    """Return long prefixes that cover all keys, or an empty list if too many would be needed.

    ``prefix_counts`` estimates the distinct prefixes of ``start`` at each of ``PREFIX_LENGTHS``. The estimates only
    select the length. The prefixes themselves are computed from all keys, so no key is missed.
    """
    max_prefixes = MAX_PUSHED_KEYS // KEYS_PER_PREFIX
    lengths = [
        length
        for length, n in zip(PREFIX_LENGTHS, prefix_counts, strict=True)
        if n <= max_prefixes
    ]
    for length in reversed(lengths):
        bounds_df = keys.groupBy(substring(start, 1, length)).agg(
            F.min(start), F.max(start)
        )
        if len(groups := bounds_df.take(max_prefixes + 1)) <= max_prefixes:
            return [commonprefix(bounds) for _, *bounds in groups]
    return []


def _size() -> Column:
    """Return an aggregate expression that estimates the rows' size in bytes as a hash table."""
    return coalesce(
        F.sum(octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES), lit(0)
    )
