"""Mix sources to target weights by weighted sampling without replacement, using only Spark SQL.

Each source is first repeated for as many full epochs as fit its target. The remainder is sampled following Efraimidis
and Spirakis (2006): each document gets an exponential key divided by its quality, and documents are selected in key
order until their word counts add up to the budget.

To avoid sorting a whole source in one task, the prefix sum runs first over key ranges, and then only within the range
where the budget runs out. For a source of n documents, each step processes O(sqrt(n)) rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardlake.llm.rows import unique_column_name
from wardlake.llm.texts import sanitize_text, word_count
from wardlake.operators.keyed import (
    broadcast_if_small,
    skew_safe_join,
    with_group_aggregates,
)
from wardlake.operators.numbering import sort_and_checkpoint, assign_sequential_ids
from wardlake.session import scratch_table

# Quality is clamped to these bounds, so that a zero-quality document still gets a finite key and sorts last.
MIN_QUALITY, MAX_QUALITY = 1e-12, 1e12


def text_quality(text: Column) -> Column:
    """Return a score from 0 to 1: the fraction of distinct lines times the fraction of letters and whitespace."""
    lines = split(text, "\n")
    symbol_ratio = try_divide(regexp_count(text, lit(r"[^\p{L}\s]")), length(text))
    return size(array_distinct(lines)) / size(lines) * (1 - symbol_ratio)


@dataclass(frozen=True)
class MixConfig:
    """Sampling parameters and input column names for source mixing.

    The mix contains ``share`` times the total input word count, and no source more than ``max_epochs`` times.
    ``quality`` maps the text column to a sampling weight, and may reference other columns instead.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    quality: Callable[[Column], Column] = text_quality
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def draw(self) -> Column:
        """Return the log of a document's sampling key. It is hash-based, so reruns and task retries reproduce it."""
        bits = shiftrightunsigned(
            xxhash64(lit(self.seed), self.id_column, self.text_column), 12
        )
        exponential = -log((bits + 0.5) / float(1 << 52))
        quality = nanvl(
            self.quality(sanitize_text(self.text_column)).cast("double"), lit(0.0)
        )
        return log(
            exponential / least(greatest(quality, lit(MIN_QUALITY)), lit(MAX_QUALITY))
        )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = (
        docs.select(col(source_column).alias("source"))
        .distinct()
        .withColumn("last", isnull("source"))
    )
    numbered = assign_sequential_ids(
        sort_and_checkpoint(sources, "last", "source"), first_id=0
    )
    return numbered.select(
        "source",
        get(lit(list(cycle)), (col("id") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each row the mix contains, given one row of ``weights (source, weight)`` per source.

    Returns the id, ``source``, ``size`` (word count), ``source_size``, ``target`` (the source's target word count),
    ``copies`` and ``taken`` (copies times size). Any shortfall in a source is redistributed to the others by weight.
    A source's sampled word count differs from its target by at most half the size of the document at the cutoff.

    Null is a valid source, and sources without a positive weight are not sampled. Null and blank texts have size 0;
    long texts are not truncated. A null quality counts as the lowest. Rows with the same source, id (including null)
    and text tie; if the cutoff falls among them, the number selected is the one closest to the budget. Other columns
    are ignored. Empty input gives an empty result.
    """
    keyed_docs = _compute_sampling_keys(docs, config)
    with_quotas = _join_quotas(
        keyed_docs,
        _compute_quotas(keyed_docs, weights, config),
        "source",
        col("draw"),
        "quota",
    )
    copies = _num_copies(col("draw"), col("quota"))
    return with_quotas.select(
        col("id").alias(config.id_column),
        "source",
        "size",
        "quota.source_size",
        "quota.target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix described by :func:`plan_mix`, with one row per copy, numbered from 1 in an ``epoch`` column.

    All input columns are preserved, whatever their names; if ``epoch`` exists, the new column gets trailing
    underscores. Each row's sampling key is compared with its source's cutoff, so the texts are not shuffled unless
    there are too many sources to broadcast.
    """
    quota_column = unique_column_name(docs, "quota")
    with_quotas = _join_quotas(
        docs,
        _compute_quotas(_compute_sampling_keys(docs, config), weights, config),
        config.source_column,
        config.draw(),
        quota_column,
    )
    epochs = F.slice(
        sequence(lit(1), lit(config.max_epochs)),
        1,
        _num_copies(config.draw(), col(quota_column)),
    )
    return with_quotas.withColumn(
        unique_column_name(docs, "epoch"), explode(epochs)
    ).drop(quota_column)


def _compute_sampling_keys(docs: DataFrame, config: MixConfig) -> DataFrame:
    return scratch_table(
        docs.select(
            col(config.id_column).alias("id"),
            col(config.source_column).alias("source"),
            word_count(config.text_column).alias("size"),
            config.draw().alias("draw"),
        )
    )


def _join_quotas(
    df: DataFrame,
    quotas: DataFrame,
    source_column: str,
    sampling_key: Column,
    quota_column: str,
) -> DataFrame:
    """Join each row to its source's quota, added as a struct column named ``quota_column``.

    If only some of the rows tied at the cutoff are selected, the tied rows are numbered across all partitions, and
    each row's ``taken_at_cut`` is reduced by the number of tied rows before it in its source.
    """
    quota = col(quota_column)
    source = col(source_column)
    quota_structs = broadcast_if_small(quotas.select(struct("*").alias(quota_column)))
    joined = df.join(quota_structs, source.eqNullSafe(quota["source"]))
    needs_tiebreak = quota["taken_at_cut"].between(1, quota["tied_at_cut"] - 1)
    if quota_structs.filter(needs_tiebreak).isEmpty():
        return joined

    is_tied = (needs_tiebreak & (sampling_key == quota["cut"])).eqNullSafe(True)
    tied = joined.filter(is_tied).select(
        source.alias("source"), struct("*").alias("row")
    )
    tied = tied.selectExpr(
        "*",
        "xxhash64(to_json(row)) AS content",
        "monotonically_increasing_id() AS serial",
    )
    numbered = scratch_table(
        assign_sequential_ids(
            sort_and_checkpoint(scratch_table(tied), "source", "content", "serial"),
            first_id=0,
        )
    )
    with_first_id = with_group_aggregates(
        numbered, ["source"], F.min("id").alias("first")
    )
    remaining = col("row")[quota_column]["taken_at_cut"] - (col("id") - col("first"))
    resolved_ties = with_first_id.select(
        col("row").withField(f"{quota_column}.taken_at_cut", remaining).alias("row")
    ).select("row.*")
    return joined.filter(~is_tied).union(resolved_ties)


def _num_copies(sampling_key: Column, quota: Column) -> Column:
    in_partial_epoch = (sampling_key < quota["cut"]) | (
        (sampling_key == quota["cut"]) & (quota["taken_at_cut"] > 0)
    )
    return (quota["epochs"] + when(in_partial_epoch, 1).otherwise(0)).cast("int")


def _compute_quotas(
    keyed_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, number of full epochs, and the cutoff key (``cut``) of its partial epoch."""
    sources = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), expr("sqrt(count(*)) / 4 AS fineness")
    )
    sources = skew_safe_join(
        sources, weights.selectExpr("source", "double(weight) AS weight"), ["source"]
    )
    targets = _allocate_targets(
        scratch_table(sources.withColumn("weight", greatest("weight", lit(0.0)))),
        config,
    )
    targets = targets.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    budgets = targets.selectExpr(
        "source", "fineness", "target - epochs * source_size AS budget"
    )

    with_ranges = skew_safe_join(
        keyed_docs, broadcast_if_small(budgets), ["source"]
    ).withColumn("key_range", floor(col("draw") * col("fineness")))
    cutoff_ranges = broadcast_if_small(
        scratch_table(
            _find_budget_cutoff(with_ranges, "key_range").drop("size", "rows")
        )
    )
    in_cutoff_range = skew_safe_join(
        with_ranges.drop("budget"), cutoff_ranges, ["source", "key_range"], "inner"
    )
    cutoffs = _find_budget_cutoff(in_cutoff_range, "draw").selectExpr(
        "source",
        "draw AS cut",
        "rows AS tied_at_cut",
        "floor(rows * budget / size + 0.5) AS taken_at_cut",
    )
    return scratch_table(
        skew_safe_join(
            targets.select("source", "source_size", "target", "epochs"),
            cutoffs,
            ["source"],
        )
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by water-filling.

    The words per unit of weight are raised until the sources below capacity cover the shortfall of those at capacity.
    """
    capacity = col("source_size") * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * float(config.share) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                least(capacity.cast("double"), col("weight") * words_per_weight),
            )
        words_per_weight = next_words_per_weight


def _find_budget_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Find, per source, the ``order_column`` value at which the prefix sum of sizes reaches the budget.

    The returned ``budget`` is the amount remaining before the rows with that value are counted.
    """
    totals = df.groupBy("source", "budget", order_column).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_column)
    ) - col("size")
    return totals.withColumn("budget", col("budget") - preceding_size).filter(
        "budget > 0 AND budget <= size"
    )
