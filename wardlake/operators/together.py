"""Count how many patients each pair of texts co-occurs in, however rare the texts are.

Each patient's left-side texts are joined with their right-side texts, and the pairs are aggregated before the shuffle.
A placeholder id may have nearly every text, and would then produce more pairs than all other ids combined. However, a
pair shared by ``n`` patients must also occur outside the ``n - 1`` largest records. These hot keys are therefore left
out of the join and only probed for the pairs that other patients have. Salting handles any remaining skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from wardlake.operators.keyed import (
    MAX_BROADCAST_WORDS,
    broadcast_if_small,
    count_join_rows,
    salted_join,
    filter_by_id_bitmap,
    union_all,
)
from wardlake.session import scratch_table

# When looking up the patients for a set of pairs, broadcast this many of the most frequent pairs.
MAX_BROADCAST_PAIRS = 400_000


class CooccurrenceCounter:
    """Count the ``(a, b)`` pairs shared by at least ``min_patients`` patients.

    The inputs ``(patient_id, a)`` and ``(patient_id, b)`` must be materialized and free of duplicate rows.
    """

    def __init__(self, left: DataFrame, right: DataFrame, min_patients: int):
        left, right = (side.filter("patient_id IS NOT NULL") for side in (left, right))
        join_sizes = count_join_rows(left, right, "patient_id").orderBy(
            desc("n_pairs"), "patient_id"
        )
        is_hot_key = col("patient_id").isin(
            [row.patient_id for row in join_sizes.take(min_patients - 1)]
        )
        self._min_patients = min_patients
        self._giants = _collect_patients_by_text(
            "a", left.filter(is_hot_key)
        ), _collect_patients_by_text("b", right.filter(is_hot_key))
        self._others = salted_join(
            left.filter(~is_hot_key),
            right.filter(~is_hot_key),
            "patient_id",
            spread_by="a",
        )

    def counts(self) -> DataFrame:
        """Return ``(a, b, n_both)``, where ``n_both`` is the exact number of patients with the pair."""
        partial_counts = self._with_giants(
            self._others.groupBy("a", "b").agg(expr("count(*) AS n_both"))
        )
        totals = partial_counts.selectExpr(
            "a", "b", "n_both + coalesce(array_size(giants), 0) AS n_both"
        )
        return totals.filter(col("n_both") >= self._min_patients)

    def holders(self, pairs: DataFrame) -> DataFrame:
        """Expand a materialized subset of :meth:`counts` to one row per pair and ``patient_id`` that has it.

        There are too many patient-level pairs to shuffle, so the most frequent pairs, which produce most of the
        matches, are broadcast. For the rest, a broadcast bitmap of hashes pre-filters the rows before the shuffle.
        """
        matches = [
            self._with_giants(pairs)
            .withColumn("patient_id", explode("giants"))
            .drop("giants")
        ]
        if (n_pairs := pairs.count()) > MAX_BROADCAST_PAIRS:
            [threshold] = pairs.select(
                percentile_approx("n_both", 1 - MAX_BROADCAST_PAIRS / n_pairs)
            ).first()
            pairs, rare_pairs = pairs.filter(col("n_both") > threshold), pairs.filter(
                col("n_both") <= threshold
            )
            bit_index = pmod(
                xxhash64("a", "b"), lit(64 * min(n_pairs, MAX_BROADCAST_WORDS))
            )
            candidates = filter_by_id_bitmap(
                self._others.withColumn("slot", bit_index),
                rare_pairs.withColumn("slot", bit_index),
                "slot",
            )
            matches.append(candidates.drop("slot").join(rare_pairs, ["a", "b"]))
        return union_all(
            [self._others.join(broadcast_if_small(pairs), ["a", "b"]), *matches]
        )

    def _with_giants(self, pairs: DataFrame) -> DataFrame:
        """Add a ``giants`` column with the hot-key patient ids that have the pair, empty or null if there are none."""
        left, right = self._giants
        shared_ids = array_intersect("holders_of_a", "holders_of_b").alias("giants")
        return (
            pairs.join(left, "a", "left")
            .join(right, "b", "left")
            .select(*pairs.columns, shared_ids)
        )


def _collect_patients_by_text(side: str, df: DataFrame) -> DataFrame:
    """Collect the patient ids for each text. Intended for input with only a few patients."""
    patients_by_text = df.groupBy(side).agg(
        collect_list("patient_id").alias(f"holders_of_{side}")
    )
    return broadcast_if_small(scratch_table(patients_by_text))
