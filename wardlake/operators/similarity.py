"""Find pairs of patients with near-duplicate element sets.

MinHash LSH generates candidate pairs (Broder, 1997), and each candidate is then verified against the full sets. A pair
at the threshold becomes a candidate with a probability of 99.5%, which rises with similarity. Identical sets are
deduplicated first, so only one representative of each takes part in the search.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number, struct, xxhash64

from wardlake.functions.checksums import multiset_checksum
from wardlake.operators.keyed import (
    repartition_for_fanout,
    skew_safe_join,
    salted_join,
    with_group_aggregates,
)
from wardlake.session import checkpoint, scratch_table

MIN_SIMILARITY = Fraction(4, 5)

# Keep the product above 100. With fewer aggregates, Spark generates a single method too long for the JVM to optimise.
LSH_BANDS = 18
HASHES_PER_BAND = 6

# Patients with more rows than this are split into chunks, so that no task has to hold the whole set.
ROWS_PER_CHUNK = 10_000

# Buckets with more patients than this are split further before their members are compared.
MAX_BUCKET_SIZE = 200

# Patients with identical sets are expanded into the result in blocks of about this size.
DUPLICATES_PER_BLOCK = 100


def find_similar_sets(
    members: DataFrame, min_size: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(patient_a, patient_b, similarity)`` for ``members (patient_id, element)``, which may have duplicates.

    ``similarity`` is the exact Jaccard index, at least 0.8. Sets with fewer than ``min_size`` elements are excluded.
    """
    chunks = checkpoint(_build_set_chunks(members))
    sketches = checkpoint(
        _compute_sketches(_explode_elements(chunks)).filter(f"size >= {min_size}")
    )
    duplicate_groups = scratch_table(
        sketches.groupBy("checksum")
        .agg(expr("min(patient_id) AS delegate"), expr("count(*) AS n_copies"))
        .filter("n_copies > 1")
    )
    grouped = skew_safe_join(sketches, duplicate_groups, ["checksum"])
    representatives = grouped.filter("delegate IS NULL OR delegate = patient_id")
    buckets = checkpoint(_find_shared_buckets(representatives, chunks, max_bucket_size))
    verified = _verify_candidate_pairs(
        scratch_table(_generate_candidate_pairs(buckets)), chunks.drop("piece")
    )
    identical = duplicate_groups.selectExpr(
        "delegate AS patient_a", "delegate AS patient_b", "1D AS similarity"
    )
    return _expand_duplicate_pairs(
        verified.unionByName(identical), grouped.filter("delegate IS NOT NULL")
    )


def _build_set_chunks(members: DataFrame) -> DataFrame:
    """Return ``(patient_id, piece, elements)``: one array per set, or several disjoint arrays for a very large set."""
    large_sets = scratch_table(
        members.groupBy("patient_id").count().filter(f"count > {ROWS_PER_CHUNK}")
    )
    return (
        members.join(large_sets, "patient_id", "left")
        .groupBy(
            "patient_id",
            expr(f"pmod(element, count DIV {ROWS_PER_CHUNK} + 1) AS piece"),
        )
        .agg(expr("collect_set(element) AS elements"))
    )


def _explode_elements(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr("* EXCEPT (elements)", "explode(elements) AS element")


def _compute_sketches(elements: DataFrame) -> DataFrame:
    """Compute each set's size, checksum, band hashes and a ``parity`` bitmask in which each element flips one bit."""
    minhashes = [
        f"min(hash(element, {seed}))" for seed in range(LSH_BANDS * HASHES_PER_BAND)
    ]
    bands = ", ".join(
        f"xxhash64({band}, {', '.join(minhashes[band::LSH_BANDS])})"
        for band in range(LSH_BANDS)
    )
    return elements.groupBy("patient_id").agg(
        expr("count(*) AS size"),
        multiset_checksum("element").alias("checksum"),
        expr("bit_xor(shiftleft(1L, int(element & 63))) AS parity"),
        expr(f"array({bands}) AS bands"),
    )


def _find_shared_buckets(
    sketches: DataFrame, chunks: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Return ``(patient_id, size, parity, bucket)`` for each band hash shared by more than one patient."""
    buckets = sketches.selectExpr(
        "patient_id", "size", "parity", "explode(bands) AS bucket"
    )
    shared = scratch_table(buckets.groupBy("bucket").count().filter("count > 1"))
    small = skew_safe_join(
        buckets, shared.filter(f"count <= {max_bucket_size}"), ["bucket"], "left_semi"
    )
    oversized = shared.filter(f"count > {max_bucket_size}")
    if oversized.isEmpty():
        return small
    return small.unionByName(
        _split_oversized_buckets(
            checkpoint(skew_safe_join(buckets, oversized, ["bucket"], "left_semi")),
            chunks,
        )
    )


def _split_oversized_buckets(buckets: DataFrame, chunks: DataFrame) -> DataFrame:
    """Split oversized buckets by prefix filtering on their members' rarest elements, without losing any similar pair.

    Two similar sets must share an element of their prefixes: the rarest fifth of their elements, plus one (Chaudhuri,
    Ganti and Kaushik, 2006). Patients who share only frequent elements are no longer compared. Each chunk of a set is
    ranked separately; the elements up to the highest prefix bound of any chunk include the prefix of the whole set.
    """
    member_chunks = chunks.join(buckets, "patient_id", "left_semi").selectExpr(
        "*", "size(elements) AS size"
    )
    with_frequency = with_group_aggregates(
        _explode_elements(member_chunks), ["element"], expr("count(*) AS n_holders")
    )
    elements = checkpoint(
        with_frequency.withColumn("rarity", struct("n_holders", "element"))
    )
    n_rarer = (
        row_number().over(Window.partitionBy("patient_id", "piece").orderBy("rarity"))
        - 1
    )
    chunk_prefixes = elements.withColumn("n_rarer", n_rarer).filter(
        _similarity_threshold_sql("size - n_rarer", "size")
    )
    prefix_bounds = chunk_prefixes.groupBy("patient_id").agg(
        expr("max(rarity) AS last_rarity")
    )
    prefixes = (
        skew_safe_join(elements, prefix_bounds, ["patient_id"])
        .filter("rarity <= last_rarity")
        .select("patient_id", "element")
    )
    return (
        buckets.join(prefixes, "patient_id")
        .withColumn("bucket", xxhash64("bucket", "element"))
        .drop("element")
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return the pairs that share a bucket, pruning those whose sizes or parity bitmasks rule out a match.

    The self-join is salted, so a bucket that is still oversized is spread over several tasks.
    """
    members = buckets.select("bucket", "patient_id", "size", "parity")
    a, b = (
        members.toDF("bucket", f"patient_{side}", f"size_{side}", f"parity_{side}")
        for side in "ab"
    )
    min_difference = "greatest(abs(size_a - size_b), bit_count(parity_a ^ parity_b))"
    return (
        salted_join(a, b, "bucket", spread_by="patient_a")
        .filter(
            _similarity_threshold_sql(
                f"size_a + size_b - {min_difference}",
                f"size_a + size_b + {min_difference}",
            )
        )
        .filter("patient_a < patient_b")
        .selectExpr("patient_a", "patient_b", "size_a + size_b AS total_size")
        .distinct()
    )


def _verify_candidate_pairs(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    elements_a = _explode_elements(
        chunks.withColumnRenamed("patient_id", "patient_a").join(
            candidates, "patient_a"
        )
    )
    elements_b = _explode_elements(
        chunks.withColumnRenamed("patient_id", "patient_b").join(
            candidates, "patient_b", "left_semi"
        )
    )
    return (
        elements_a.join(elements_b, ["patient_b", "element"])
        .groupBy("patient_a", "patient_b", "total_size")
        .count()
        .filter(_similarity_threshold_sql("count", "total_size - count"))
        .selectExpr(
            "patient_a", "patient_b", "count / (total_size - count) AS similarity"
        )
    )


def _expand_duplicate_pairs(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand each pair of representatives to all patients in their groups. Large groups are partitioned into blocks."""
    n_blocks = f"coalesce(n_copies, 1) DIV {DUPLICATES_PER_BLOCK} + 1"
    duplicates_a = duplicates.selectExpr(
        "delegate AS patient_a", "patient_id AS copy_a"
    )
    duplicates_b = duplicates.selectExpr(
        "delegate AS patient_b",
        "patient_id AS copy_b",
        f"pmod(xxhash64(patient_id), {n_blocks}) AS block",
    )
    with_group_size = skew_safe_join(
        pairs,
        duplicates.selectExpr("delegate AS patient_b", "n_copies").distinct(),
        ["patient_b"],
    )
    blocks = with_group_size.join(duplicates_a, "patient_a", "left").selectExpr(
        "*", f"explode(sequence(0, {n_blocks} - 1)) AS block"
    )
    return (
        repartition_for_fanout(blocks, "patient_b", "block")
        .join(duplicates_b, ["patient_b", "block"], "left")
        .filter("patient_a != patient_b OR copy_a < copy_b")
        .selectExpr(
            "coalesce(copy_a, patient_a) AS a",
            "coalesce(copy_b, patient_b) AS b",
            "similarity",
        )
        .selectExpr(
            "least(a, b) AS patient_a", "greatest(a, b) AS patient_b", "similarity"
        )
    )


def _similarity_threshold_sql(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator / denominator >= MIN_SIMILARITY``, in integers so a pair at the threshold passes."""
    return f"{MIN_SIMILARITY.denominator} * ({numerator}) >= {MIN_SIMILARITY.numerator} * ({denominator})"
