"""Find benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Both sides hash their k-grams and keep the minimum hash of each sliding window. Any sufficiently long shared span
covers a whole window, and so produces the same fingerprint on both sides. The fingerprints are joined, and each
hit is expanded into candidate passages, which are compared word for word. The result is exact.

Words are runs of digits, letters a to z and non-ASCII characters, after lower-casing A to Z. A *passage* is
``passage_words`` consecutive words of a benchmark item; a shorter, non-empty item is a single passage.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from wardlake.functions.checksums import multiset_checksum
from wardlake.llm.rows import drop_rows_by_key, row_key
from wardlake.llm.texts import terms
from wardlake.operators.keyed import (
    broadcast_if_small,
    repartition_for_fanout,
    skew_safe_join,
)
from wardlake.session import scratch_table

PASSAGE_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's overlap with ``benchmark (item_id, text)``.

    Returns the id, ``n_words``, ``n_hit`` (words covered by any matched passage), ``spans`` (contiguous ranges of
    those words, zero-based, end exclusive) and ``item_ids`` (the matched items, as sorted strings).

    Null and empty texts have no words, on either side, and long texts are not truncated. Each input row produces one
    output row, even if its id is null or duplicated. Items sharing an id count as one; an item with a null id counts
    towards hits but is not listed. Other columns are ignored. An empty benchmark matches nothing, and an empty
    ``docs`` returns no rows.
    """
    items = _tokenize_benchmark(benchmark, passage_words)
    passages, item_sets = _build_passage_tables(items)
    annotated = scratch_table(
        _find_passage_matches(
            docs,
            items,
            passages,
            passage_words,
            row_key(id_column, text_column),
            text_column,
        )
    )
    matches = annotated.filter("length IS NOT NULL")
    positions = flatten(
        transform("at", lambda span: sequence(span.start, span.start + span.length - 1))
    )
    hits = matches.groupBy("key").agg(
        collect_set(struct("start", "length")).alias("at")
    )
    hits = hits.select("key", sort_array(array_distinct(positions)).alias("hit"))
    hits = hits.select(
        "key",
        size("hit").alias("n_hit"),
        _merge_consecutive_positions(col("hit")).alias("spans"),
    )
    doc_items = (
        repartition_for_fanout(matches.select("key", "owners"), "key")
        .distinct()
        .join(broadcast_if_small(item_sets), "owners")
    )
    hits = skew_safe_join(
        hits,
        doc_items.groupBy("key").agg(collect_set("item_id").alias("items")),
        ["key"],
    )
    return skew_safe_join(
        annotated.filter("n_words IS NOT NULL").select("key", "n_words"), hits, ["key"]
    ).select(
        col("key.id").alias(id_column),
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce(sort_array("items"), array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark passage, preserving all columns regardless of their names.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    key = row_key(id_column, text_column)
    items = _tokenize_benchmark(benchmark, passage_words)
    annotated = _find_passage_matches(
        docs, items, _build_passage_tables(items)[0], passage_words, key, text_column
    )
    return drop_rows_by_key(docs, key, annotated.filter("length IS NOT NULL"))


def winnow(texts: DataFrame) -> DataFrame:
    """Return one row per fingerprint of ``words``, with the ``start`` of the first window that selects it.

    The columns ``k`` and ``width`` give the words per k-gram and the k-grams per window. The minimum can only
    change when it leaves the window or a new one enters, so about ``2 / (width + 1)`` of the positions are kept.
    """
    hashed = texts.withColumn(
        "grams", expr("transform(words, (word, i) -> xxhash64(slice(words, i + 1, k)))")
    )
    starts = expr("sequence(0, greatest(size(grams) - width - k + 1, 0))")
    windows = hashed.withColumn("start", explode_outer(starts))
    fingerprints = windows.withColumn(
        "fingerprint", expr("array_min(slice(grams, start + 1, width))")
    )
    is_new_minimum = "start = 0 OR least(get(grams, start - 1), get(grams, start + width - 1)) <= fingerprint"
    return fingerprints.filter(is_new_minimum).drop("grams")


def _tokenize_benchmark(benchmark: DataFrame, passage_words: int) -> DataFrame:
    """Return ``(item_id, words, length)`` for each item that has words, where ``length`` is its passage length."""
    if passage_words < 1:
        raise ValueError("A passage needs at least one word.")
    items = scratch_table(
        benchmark.select(col("item_id").cast("string"), terms("text").alias("words"))
    )
    return items.withColumn("length", least(size("words"), lit(passage_words))).filter(
        "length > 0"
    )


def _build_passage_tables(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the distinct ``(passage, length, owners)`` table and the ``(owners, item_id)`` lookup table.

    ``owners`` is a checksum of the set of items containing a passage. All passages of a line shared by many items have
    the same checksum, so a document joins to those items once, regardless of the line's length or frequency.
    """
    ngrams_sql = "transform(sequence(1, size(words) - length + 1), i -> array_join(slice(words, i, length), ' '))"
    item_passages = scratch_table(
        items.selectExpr(
            "item_id", "length", f"explode({ngrams_sql}) AS passage"
        ).distinct()
    )
    passages = scratch_table(
        item_passages.groupBy("passage", "length").agg(
            multiset_checksum("item_id").alias("owners")
        )
    )
    return (
        passages,
        skew_safe_join(item_passages, passages, ["passage", "length"])
        .select("owners", "item_id")
        .distinct(),
    )


def _find_passage_matches(
    docs: DataFrame,
    items: DataFrame,
    passages: DataFrame,
    passage_words: int,
    key: Column,
    text_column: str,
) -> DataFrame:
    """Return ``(key, start, length, owners)`` for every passage match, possibly with duplicates.

    Exactly one row per document, not necessarily a match, also carries ``n_words``. Both lookup tables are unique on
    their join key, so text shared by many items causes no fan-out. Each is broadcast if it is small.
    """
    lengths = [row.length for row in items.select("length").distinct().collect()] or [
        passage_words
    ]
    schemes = inline(_build_winnowing_schemes(lengths, passage_words))
    item_fingerprints = winnow(
        items.select("*", schemes).filter("array_contains(lengths, length)")
    )
    item_fingerprints = scratch_table(
        item_fingerprints.selectExpr("fingerprint", "true AS is_hit").distinct()
    )

    doc_fingerprints = winnow(
        docs.select(key.alias("key"), terms(text_column).alias("words")).select(
            "*", schemes
        )
    )
    context_sql = "slice(words, start + 1, width - 1 + array_max(lengths)) AS context"
    doc_fingerprints = doc_fingerprints.selectExpr(
        "* EXCEPT (words)", "size(words) AS n_words", context_sql
    )
    hits = doc_fingerprints.join(
        broadcast_if_small(item_fingerprints), "fingerprint", "left"
    ).filter("is_hit OR start = 0")
    candidates = _expand_hits_to_passages(hits).withColumn(
        "n_words", expr(f"if(start = 0 AND tried = {lengths[0]:d}, n_words, NULL)")
    )
    annotated = skew_safe_join(
        candidates, broadcast_if_small(passages), ["passage"]
    ).drop("passage", "tried")
    return annotated.filter("length IS NOT NULL OR n_words IS NOT NULL")


def _build_winnowing_schemes(lengths: list[int], passage_words: int) -> Column:
    """Build an array of winnowing schemes, each with the passage lengths it is guaranteed to detect.

    Short items need denser fingerprints. Halving the guarantee threshold lets a few schemes cover all lengths.
    """
    lengths_by_threshold = defaultdict(list)
    for length in sorted(lengths):
        threshold = passage_words
        while threshold > length:
            threshold //= 2
        lengths_by_threshold[threshold].append(length)

    def build_scheme(threshold: int) -> Column:
        k = threshold // 2 + 1
        return struct(
            lit(k).alias("k"),
            lit(threshold - k + 1).alias("width"),
            lit(lengths_by_threshold[threshold]).alias("lengths"),
        )

    return array(*map(build_scheme, lengths_by_threshold))


def _expand_hits_to_passages(hits: DataFrame) -> DataFrame:
    """Generate a candidate ``passage`` at each ``start`` whose window could have selected a hit's fingerprint."""
    shifted = hits.withColumn("shift", expr("explode(sequence(0, width - 1))"))
    return shifted.withColumn("tried", explode("lengths")).selectExpr(
        "key",
        "n_words",
        "tried",
        "start + shift AS start",
        "array_join(slice(context, shift + 1, tried), ' ') AS passage",
    )


def _merge_consecutive_positions(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous ``(start, end)`` ranges, end exclusive."""
    run_starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
