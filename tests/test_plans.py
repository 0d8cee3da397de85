"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import RUN_TIME, assert_same_rows, collect_rows, settings
from wardlake.operators import integrity, keyed
from wardlake.operators.together import CooccurrenceCounter
from wardlake.plans import ingest
from wardlake.reports import audits, dashboard, extraction, files, previews
from wardlake.reports.drilldown import drill_down
from wardlake.session import get_shared_folder
from wardlake.sources.store import Store
from wardlake.tables import CLINICAL_TABLES, CONDITIONS, DELIVERIES

# Make small inputs behave like large ones: many input splits and no automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def large(spark, sample_data):
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield str(sample_data / "sf0.01")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        extraction.extract_patients,
        extraction.extract_conditions,
        extraction.explode_entries,
        audits.misattributed_facts,
        audits.referenced_medications,
    ],
)
def test_extraction_scans_once_and_uses_python_udf_only_for_jvm_parse_failures(
    spark, large, plan_of, query
):
    plan = plan_of(query(spark, large))
    assert (
        re.findall(r"parseJson\(([a-zA-Z]+)", plan) == ["concat"]
        and plan.count("from_json") == 1
    )
    [udf_input] = re.findall(r"ArrowEvalPython \[parse_refused\((.*?)\)#", plan)
    assert re.fullmatch(
        r"refused#\d+|if \(is_json#\d+\) null else content#\d+", udf_input
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        previews.insert_new_patients,
        files.file_backlog,
        files.file_checksums,
        files.changed_files,
    ],
)
def test_file_contents_are_never_shuffled(spark, large, plan_of, query):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput (.*)", plan_of(query(spark, large), "formatted")
    )
    assert exchange_inputs
    assert not re.search("content#|document#", " ".join(exchange_inputs))


def test_ranking_prunes_columns_and_avoids_global_sort(spark, large, plan_of):
    plan = plan_of(dashboard.top_conditions(spark, large))
    assert "ReadSchema: struct<condition_text:string>" in plan
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan


def test_drill_down_pushes_down_text_predicate(spark, large, plan_of):
    assert "EqualTo(condition_text,Gout)" in plan_of(
        drill_down(spark, large, "condition", "Gout")
    )


def test_orphan_split_does_not_shuffle_facts_when_patients_exceed_broadcast_threshold(
    spark, large, plan_of
):
    valid_dfs, _ = integrity.split_valid(Store(spark, large).read_all(CLINICAL_TABLES))
    assert "hashpartitioning" not in plan_of(valid_dfs[CONDITIONS])


def test_orphan_split_joins_once_with_same_result_when_orphans_exceed_broadcast_limit(
    spark, large, plan_of, monkeypatch
):
    table_dfs = Store(spark, large).read_all(CLINICAL_TABLES)
    expected_valid_dfs, expected_rejected_df = integrity.split_valid(table_dfs)
    monkeypatch.setattr(integrity, "MAX_BROADCAST_BYTES", 0)
    valid_dfs, rejected_df = integrity.split_valid(table_dfs)
    assert "Join" not in plan_of(valid_dfs[CONDITIONS])
    assert_same_rows(
        valid_dfs[CONDITIONS], collect_rows(expected_valid_dfs[CONDITIONS])
    )
    assert_same_rows(rejected_df, collect_rows(expected_rejected_df))


def test_first_per_key_applies_group_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") > 5)
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(keyed.first_per_key(df, ["key"], ["id"]))
    )


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(pmod(id, 3) = 0, 0, id) AS key", "xxhash64(id) AS ballast"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        joined_df = keyed.with_group_aggregates(df, ["key"], expr("count(*) AS n"))
        rows = joined_df.withColumn("task", spark_partition_id()).toArrow().to_pylist()
    hot_key_rows = [row for row in rows if row["key"] == 0]
    assert {row["n"] for row in hot_key_rows} == {30_000}
    assert len({row["task"] for row in hot_key_rows}) > 2


def test_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


@pytest.mark.parametrize("max_words", [0, 100])
def test_id_bitmap_filter_avoids_shuffle_within_broadcast_limit(
    spark, plan_of, monkeypatch, max_words
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_WORDS", max_words)
    ids = [-200, -65, -64, -1, 0, 1, 63, 64, 127]
    with settings(spark, LARGE_DATA_CONF):
        df = spark.range(-200, 200)
        filtered_df = keyed.filter_by_id_bitmap(
            df, df.filter(col("id").isin(ids)), "id"
        )
        assert ("hashpartitioning" in plan_of(filtered_df)) == (max_words == 0)
        assert sorted(row.id for row in filtered_df.collect()) == ids


@pytest.mark.parametrize("step", ["skip_loaded", "new_patients"])
def test_load_uses_broadcast_semi_join_when_keys_exceed_pushdown_limit(
    spark, large, plan_of, monkeypatch, step
):
    monkeypatch.setattr(keyed, "MAX_PUSHED_KEYS", 0)
    captured_dfs, run_step = [], getattr(ingest, step)
    monkeypatch.setattr(
        ingest,
        step,
        lambda batch_df, stored_df: captured_dfs.append(stored_df)
        or run_step(batch_df, stored_df),
    )
    original = Store(spark, large)
    ingest.load_deliveries(
        original.read(DELIVERIES).limit(5), original.branch(), RUN_TIME
    )
    [stored_df] = captured_dfs
    assert stored_df.count() <= 5
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n *:- FileScan", plan_of(stored_df)
    )


def test_salted_join_splits_key_skewed_on_both_sides_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(keyed, "PAIRS_PER_PIECE", 100)
    left_df, right_df = (
        spark.range(60).selectExpr("greatest(id, 49) AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_rows = collect_rows(
        keyed.salted_join(left_df, right_df, "key", "a").withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:3] for row in joined_rows], collect_rows(left_df.join(right_df, "key"))
    )
    assert len({row[3] for row in joined_rows if row[0] == 49}) > 1


def test_cooccurrence_counts_are_exact_without_expanding_largest_records_into_pairs(
    spark,
):
    records = {"placeholder": range(100_000), "another": range(3, 90_000)}
    records |= {f"p{n}": range(n, n + 3) for n in range(9)}
    ranges_df = spark.createDataFrame(
        [
            (patient_id, items.start, items.stop - 1)
            for patient_id, items in records.items()
        ]
    )
    left_df, right_df = (
        ranges_df.selectExpr("_1 AS patient_id", f"explode(sequence(_2, _3)) AS {side}")
        for side in "ab"
    )
    pair_counts = Counter(
        (a, b)
        for a in range(12)
        for b in range(12)
        for items in records.values()
        if a in items and b in items
    )
    assert_same_rows(
        CooccurrenceCounter(left_df, right_df, 3).counts(),
        [(*pair, n) for pair, n in pair_counts.items() if n >= 3],
    )
