"""Group spelling variants with an asymmetric q-chunk similarity join (Qin et al., 2011), in pure Spark SQL.

For two words at edit distance 1, the shorter is split into two disjoint chunks and the other into all positional
q-grams of the same lengths. The edit affects at most one chunk, so the other chunk matches a q-gram shifted by at most
one position. Joining chunks to q-grams produces candidate pairs, which are verified on their remaining characters.

Thousands of words may share a chunk. The remainders of a matching pair must also be at edit distance 1, so oversized
buckets are split recursively until each q-gram joins only a few words. No pairs are missed, and the cost scales with
the number of words and true matches instead of quadratically with bucket size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    when,
)

from wardlake.llm.texts import ascii_lower, sanitize_text
from wardlake.operators.keyed import (
    broadcast_if_small,
    repartition_for_fanout,
    skew_safe_join,
    union_all,
)
from wardlake.operators.ranking import most_frequent
from wardlake.session import scratch_table

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MAX_BUCKET_WORDS = 32
# Words are split into head, rest and tail. The join key is head, tail and size (the length of the shorter rest).
BUCKET_COLUMNS = ["head", "tail", "size"]


@dataclass(frozen=True)
class VariantConfig:
    """Minimum word length and count, and the frequency ratio a neighbour needs to count as the canonical form."""

    min_length: int = 7
    min_count: int = 2
    min_ratio: int = 10


def extract_word_occurrences(
    docs: DataFrame,
    config: VariantConfig = VariantConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters, with A-Z lowercased.

    Null and empty texts produce no rows, texts are not truncated, and duplicate rows are not removed.
    """
    tokens = regexp_extract_all(
        sanitize_text(text_column),
        lit(f"{LETTER_PATTERN}{{{max(config.min_length, 1):d},}}"),
        0,
    )
    tokens_df = docs.select(col(id_column).alias("id"), explode(tokens).alias("run"))
    # Nearly all tokens are already lowercase, and checking is cheaper than translating.
    word = when(col("run") == lower("run"), col("run")).otherwise(
        ascii_lower(col("run"))
    )
    return tokens_df.select(col("id").alias(id_column), word.alias("word"))


def group_variants(
    occurrences: DataFrame,
    config: VariantConfig = VariantConfig(),
    word_column: str = "word",
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each distinct word meeting the length and count thresholds.

    ``n`` is the word's row count and ``n_near`` is its number of neighbours, the words one code point insertion,
    deletion or substitution away. ``form`` is the most frequent neighbour, with ties broken by code point order,
    provided it is at least ``min_ratio`` times as frequent; otherwise ``form`` and ``form_n`` are null. ``root`` is
    the last word in the chain of ``form`` links.

    Null and empty words are skipped, words are not truncated, and other columns are ignored. Empty input returns no rows.
    """
    if config.min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or following the forms might never end."
        )
    word = col(word_column).alias("word")
    counts = (
        occurrences.filter(length(word) >= max(config.min_length, 1))
        .groupBy(word)
        .agg(count("*").alias("n"))
    )
    words = scratch_table(
        repartition_for_fanout(counts.filter(col("n") >= config.min_count), "word")
    )
    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    neighbours = union_all(
        [find_one_edit_pairs(words).selectExpr(symmetric_pairs_expr), words]
    )
    candidate_form_count = when(
        col("other_n") >= config.min_ratio * col("n"), col("other_n")
    )
    by_word = neighbours.withColumn("form_n", candidate_form_count).groupBy("word", "n")
    form_aggs = most_frequent("other", "form_n").alias("form"), expr(
        "max(form_n) AS form_n"
    )
    with_forms = scratch_table(by_word.agg(expr("count(other) AS n_near"), *form_aggs))
    with_roots = with_forms.join(
        _resolve_roots(with_forms.filter("form IS NOT NULL")), "word", "left"
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once per pair at edit distance 1, from materialized, distinct ``(word, n)``."""

    def build_initial_entries(extra_expr: str) -> DataFrame:
        unsplit = words.selectExpr(
            "n", "'' AS head", "word AS rest", "'' AS tail", f"{extra_expr} AS extra"
        )
        return unsplit.withColumn("size", length("rest") - col("extra")).withColumn(
            "crowded", col("size") > 1
        )

    # Only the q-gram side of the join can hold the longer word of a pair, which has one extra code point.
    chunks = _bucket_by_chunk(build_initial_entries("0"))
    grams = _grams(build_initial_entries("explode(array(0, 1))"))
    while not (oversized := _crowded(chunks)).isEmpty():
        oversized = broadcast_if_small(oversized)
        chunks = _bucket_by_chunk(skew_safe_join(chunks, oversized, BUCKET_COLUMNS))
        grams = _grams(skew_safe_join(grams, oversized, BUCKET_COLUMNS))

    other_grams = grams.withColumnsRenamed({"rest": "other_rest", "n": "other_n"})
    # An insertion into a run of repeated letters matches at several positions; only the last one's bucket emits the pair.
    dedup_condition = "if(extra = 0, rest < other_rest, tail = '' OR NOT startswith(other_rest, rest))"
    candidates = chunks.drop("extra").join(other_grams.hint("merge"), BUCKET_COLUMNS)
    return candidates.filter(
        f"{dedup_condition} AND levenshtein(rest, other_rest, 1) = 1"
    ).selectExpr(
        "concat(head, rest, tail) AS word",
        "n",
        "concat(head, other_rest, tail) AS other",
        "other_n",
    )


def _split_into_halves(entries: DataFrame) -> DataFrame:
    """Explode rows in oversized buckets into two chunks ``(start, q)`` of length ``q``. Others get one empty chunk."""
    format_chunk = "named_struct('start', int({}), 'q', int({}))".format
    halves = f"{format_chunk(0, 'size DIV 2')}, {format_chunk('size DIV 2', 'size - size DIV 2')}"
    return entries.selectExpr(
        "*", f"inline(if(crowded, array({halves}), array({format_chunk(0, 0)})))"
    )


def _bucket_by_chunk(entries: DataFrame) -> DataFrame:
    return _move_chunk_to_bucket_key(_split_into_halves(entries), col("start"))


def _grams(entries: DataFrame) -> DataFrame:
    """Generate the positional q-grams for the join, keeping only those at an offset that can match a chunk.

    An unedited first chunk is never shifted, and an unedited second chunk is shifted by exactly the extra length.
    """
    grams = _split_into_halves(entries).withColumn(
        "position", expr("explode(sequence(0, if(q = 0, 0, size + extra - q)))")
    )
    return _move_chunk_to_bucket_key(
        grams.filter("position - start = if(start = 0, 0, extra)"), col("position")
    )


def _move_chunk_to_bucket_key(pieces: DataFrame, position: Column) -> DataFrame:
    """Move the ``q`` code points at ``position`` from ``rest`` to ``head`` or ``tail``, extending the bucket key."""
    rest = col("rest")
    q = col("q")
    is_first = col("start") == 0
    chunk = substring(rest, position + 1, q)
    return pieces.select(
        when(is_first, concat("head", chunk)).otherwise(col("head")).alias("head"),
        when(is_first, substr(rest, q + 1))
        .otherwise(left(rest, position))
        .alias("rest"),
        when(is_first, col("tail")).otherwise(concat(chunk, "tail")).alias("tail"),
        (col("size") - q).alias("size"),
        "extra",
        "n",
    )


def _crowded(chunks: DataFrame) -> DataFrame:
    """Find oversized buckets to split. With one code point left, all words are neighbours, bounded by the alphabet size."""
    buckets = (
        chunks.filter("size > 1")
        .groupBy(*BUCKET_COLUMNS)
        .agg((count("*") > MAX_BUCKET_WORDS).alias("crowded"))
    )
    return scratch_table(buckets.filter("crowded"))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve ``(word, root)`` by pointer jumping. Chains are short because counts grow geometrically along them."""
    roots = word_forms.selectExpr("word", "form AS root")
    while True:
        with_next_hop = scratch_table(
            skew_safe_join(
                roots, roots.selectExpr("word AS root", "root AS further"), ["root"]
            )
        )
        roots = with_next_hop.selectExpr("word", "coalesce(further, root) AS root")
        if with_next_hop.filter("further IS NOT NULL").isEmpty():
            return roots
