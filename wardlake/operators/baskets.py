"""Count text co-occurrences and mine frequent itemsets without a self-join on patient id.

A frequent itemset contains only frequent texts, and their number is bounded regardless of the population size: with
twelve rows per patient, at most 12,000 texts can each occur in 1 in 1,000 patients. Each patient is therefore reduced
to a *basket*, the sorted item ids of their frequent texts. The same bound limits basket length, even for a hot key
with a third of all rows. Each task aggregates its own baskets, so only partial counts are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardlake.operators.keyed import union_all
from wardlake.session import checkpoint, run_concurrently, scratch_table

# Approximate number of items in each block of baskets that a task processes.
ITEMS_PER_BLOCK = 2_000_000

# Maximum number of prefix classes sent to the tasks for extension in one pass.
PREFIX_CLASSES_PER_PASS = 20_000

# (prefix, candidates): among the baskets that contain the whole prefix, count those containing each candidate item.
SupportQuery = tuple[tuple[int, ...], Sequence[int]]

# (prefix, sorted last items): the frequent itemsets that differ only in their last item.
PrefixClass = tuple[Sequence[int], Sequence[int]]


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum support: the greater of ``at_least`` patients and ``1 / one_in`` of the population, rounded up."""

    at_least: int
    one_in: int

    def among(self, n_patients: int) -> int:
        return max(self.at_least, -(-n_patients // self.one_in))


DEFAULT_MIN_SUPPORT = SupportThreshold(at_least=3, one_in=1000)


@dataclass(frozen=True)
class Baskets:
    """Patient baskets, ``rows (patient_id, items)``, and their item vocabulary, ``texts (item, kind, fact_text)``.

    Item ids start at 0 and are ordered by kind, then text. ``ranges`` maps each kind to its range of ids.
    """

    texts: DataFrame
    rows: DataFrame
    ranges: dict[str, range]

    @property
    def n_items(self) -> int:
        return sum(map(len, self.ranges.values()))

    def items_of(self, kind: str) -> range:
        return self.ranges.get(kind, range(0))

    def of_patients(self, patients: DataFrame) -> "Baskets":
        return replace(self, rows=self.rows.join(patients, "patient_id", "left_semi"))

    def cohort_sizes(self) -> DataFrame:
        """Return ``(item, kind, fact_text, n_patients)`` for each item."""
        items = self.rows.selectExpr("explode(items) AS item")
        return self.texts.join(
            items.groupBy("item").agg(expr("count(*) AS n_patients")), "item"
        )

    def count_pairs(self, items_a: range, items_b: range) -> DataFrame:
        """Return ``(item_a, item_b, n_both)`` for the pairs from the two ranges that co-occur in any basket."""
        return _sum_pair_counts(
            self._tally(lambda: (((item,), items_b) for item in items_a))
        )

    def frequent_pairs(self, min_patients: int) -> DataFrame:
        """Return ``(item_a, item_b, n_both)``, with ``item_a < item_b``, for pairs that meet the minimum support."""
        single_items = ((), range(self.n_items))
        return _sum_pair_counts(
            self._tally(partial(_generate_candidates, [single_items]))
        ).filter(f"n_both >= {min_patients}")

    def frequent_sets(self, min_patients: int) -> DataFrame:
        """Return ``(items, n_patients)`` for all itemsets of two or more items that meet the minimum support.

        Uses Apriori candidate generation (Agrawal and Srikant, 1994): each pass extends an itemset by one of the
        last items of its prefix class. The number of frequent itemsets does not grow with the number of patients.
        """

        def extend_itemsets(families: Sequence[PrefixClass]) -> DataFrame:
            partial_counts = self._tally(partial(_generate_candidates, families))
            totals = partial_counts.groupBy("base", "item").agg(
                expr("sum(n) AS n_patients")
            )
            return checkpoint(totals.filter(f"n_patients >= {min_patients}"))

        itemset_dfs = []
        level_dfs = [extend_itemsets([((), range(self.n_items))])]
        while level_dfs:
            itemset_dfs += level_dfs
            grouped = (
                union_all(level_dfs)
                .groupBy("base")
                .agg(expr("sort_array(collect_list(item)) AS items"))
            )
            prefix_classes = map(
                tuple, grouped.filter("size(items) > 1").toLocalIterator()
            )
            level_dfs = [
                extend_itemsets(chunk)
                for chunk in batched(prefix_classes, PREFIX_CLASSES_PER_PASS)
            ]
        return union_all(itemset_dfs).selectExpr(
            "array_append(base, item) AS items", "n_patients"
        )

    def _tally(self, questions: Callable[[], Iterable[SupportQuery]]) -> DataFrame:
        count_partition = partial(_count_support, questions, self.n_items)
        return self.rows.select("items").mapInArrow(
            count_partition, "base ARRAY<INT>, item INT, n BIGINT"
        )


def count_patients(facts: DataFrame) -> int:
    """Count the distinct non-null patient ids."""
    return facts.selectExpr("count(DISTINCT patient_id)").first()[0]


def build_baskets(facts: DataFrame, min_rows: int) -> Baskets:
    """Build baskets from texts with at least ``min_rows`` rows, a superset of those with that many patients."""
    patient_facts = facts.filter("patient_id IS NOT NULL").select(
        "patient_id", "kind", "fact_text"
    )
    frequent_texts = (
        patient_facts.groupBy("kind", "fact_text")
        .count()
        .filter(f"count >= {min_rows}")
    )
    item_id_sql = "row_number() OVER (ORDER BY kind, fact_text) - 1"
    texts = scratch_table(
        frequent_texts.selectExpr(f"{item_id_sql} AS item", "kind", "fact_text")
    )
    baskets = (
        patient_facts.join(texts, ["kind", "fact_text"])
        .groupBy("patient_id")
        .agg(expr("sort_array(collect_set(item)) AS items"))
    )
    bounds_df = texts.groupBy("kind").agg(F.min("item"), F.max("item"))
    rows, bounds = run_concurrently(
        facts.sparkSession, [partial(checkpoint, baskets), bounds_df.collect]
    )
    return Baskets(
        texts, rows, {kind: range(first, last + 1) for kind, first, last in bounds}
    )


class BasketBlock:
    """An in-memory block of baskets, stored as a sparse matrix with a row per basket and a column per item."""

    def __init__(self, baskets: pa.ListArray, n_items: int):
        self.baskets = baskets
        self.n_items = n_items
        self.items = baskets.flatten().to_numpy()
        self.sizes = baskets.value_lengths().to_numpy()

    @cached_property
    def _holders(self) -> list[np.ndarray]:
        """Inverted index from each item to the sorted row indices of the baskets that contain it."""
        rows_by_item = np.repeat(np.arange(len(self.sizes)), self.sizes)[
            np.argsort(self.items, kind="stable")
        ]
        return np.split(
            rows_by_item, np.cumsum(np.bincount(self.items, minlength=self.n_items))
        )

    def having(self, items: Iterable[int]) -> np.ndarray:
        """Return the row indices of the baskets that contain all the given items."""
        rows, *posting_lists = sorted((self._holders[item] for item in items), key=len)
        for postings in posting_lists:
            rows = rows[
                postings.take(np.searchsorted(postings, rows), mode="clip") == rows
            ]
        return rows

    def column_sums(
        self, rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """For each item, count the baskets in ``rows`` that contain it, or sum their ``weights`` if given."""
        item_weights = (
            None if weights is None else np.repeat(weights[rows], self.sizes[rows])
        )
        return np.bincount(
            self.baskets.take(rows).flatten().to_numpy(), item_weights, self.n_items
        )


def blocks(batches: Iterable[pa.RecordBatch], n_items: int) -> Iterator[BasketBlock]:
    """Buffer a partition's ``items`` column into blocks of bounded size."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["items"])
        n_buffered += len(buffer[-1].flatten())
        if n_buffered >= ITEMS_PER_BLOCK:
            yield BasketBlock(pa.concat_arrays(buffer), n_items)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield BasketBlock(pa.concat_arrays(buffer), n_items)


def _sum_pair_counts(partial_counts: DataFrame) -> DataFrame:
    pairs = partial_counts.selectExpr("base[0] AS item_a", "item AS item_b", "n")
    return pairs.groupBy("item_a", "item_b").agg(expr("sum(n) AS n_both"))


def _generate_candidates(families: Iterable[PrefixClass]) -> Iterator[SupportQuery]:
    for prefix, last_items in families:
        for next_index, item in enumerate(last_items[:-1], start=1):
            yield (*prefix, item), last_items[next_index:]


def _count_support(
    questions: Callable[[], Iterable[SupportQuery]],
    n_items: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, n_items):
        for queries in batched(questions(), max(1, ITEMS_PER_BLOCK // n_items)):
            yield _count_block_support(block, queries)


def _count_block_support(
    block: BasketBlock, questions: Sequence[SupportQuery]
) -> pa.RecordBatch:
    """Return ``(base, item, n)`` for each candidate with non-zero support in the block."""
    items, counts = [], []
    for prefix, candidates in questions:
        candidate_ids = np.fromiter(candidates, np.int32)
        support = block.column_sums(block.having(prefix))[candidate_ids]
        items.append(candidate_ids[support > 0])
        counts.append(support[support > 0])
    prefixes = pa.array([prefix for prefix, _ in questions], pa.list_(pa.int32()))
    query_indices = np.repeat(
        np.arange(len(questions)), [len(matches) for matches in items]
    )
    return pa.record_batch(
        {
            "base": prefixes.take(query_indices),
            "item": np.concatenate(items),
            "n": np.concatenate(counts),
        }
    )
