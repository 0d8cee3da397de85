"""Reports on spelling variants and typos that the dashboard counts as separate texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from wardlake.functions.text import normalise_text
from wardlake.operators.components import with_components
from wardlake.operators.edits import find_one_edit_links
from wardlake.operators.keyed import with_group_aggregates
from wardlake.operators.ranking import most_frequent
from wardlake.operators.records import union_facts
from wardlake.session import checkpoint
from wardlake.sources.store import Store
from wardlake.tables import CONDITIONS, FACT_TABLES


def spelling_variants(spark: SparkSession, path: str) -> DataFrame:
    """Map each text to its most frequent variant, ignoring differences in case, whitespace and Unicode form."""
    facts = union_facts(Store(spark, path).read_all(FACT_TABLES))
    counts = facts.groupBy("kind", "fact_text").agg(expr("count(*) AS n_rows"))
    return with_group_aggregates(
        checkpoint(counts.withColumn("normal_text", normalise_text("fact_text"))),
        ["kind", "normal_text"],
        most_frequent("fact_text", "n_rows").alias("preferred_text"),
        expr("sum(n_rows) AS group_rows"),
    )


def typo_groups(spark: SparkSession, path: str) -> DataFrame:
    """Cluster condition texts connected by single-character edits and map each to its cluster's most frequent text."""
    counts = (
        Store(spark, path)
        .read(CONDITIONS)
        .groupBy("condition_text")
        .agg(expr("count(*) AS n_rows"))
    )
    nodes = checkpoint(counts.withColumn("node", monotonically_increasing_id()))
    edges = find_one_edit_links(nodes.selectExpr("node", "condition_text AS text"))
    return with_group_aggregates(
        with_components(nodes, "node", edges),
        ["component"],
        most_frequent("condition_text", "n_rows").alias("preferred_text"),
        expr("count(*) AS group_size"),
        expr("sum(n_rows) AS group_rows"),
    ).drop("node", "component")
