"""Property-based tests. Each example is a whole table, since Spark job overhead dominates the per-row cost."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.support import assert_same_rows, day, add_row_ids, collect_rows, write_tables
from wardlake.functions.text import sanitize_for_bulk_load, clean_text
from wardlake.operators.bundles import parse_bundles
from wardlake.operators.numbering import assign_sequential_ids
from wardlake.session import checkpoint
from wardlake.sources.store import Store
from wardlake.tables import DELIVERIES, PATIENTS

SPARK_TEST_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

TEXTS = st.text() | st.text("/\\[]\r\n a")
INVALID_VALUES = st.sampled_from([None, 7, "", "x", [], {}, [{}]])


def mostly_valid(valid, invalid=INVALID_VALUES):
    return st.sampled_from([valid] * 9 + [invalid]).flatmap(lambda strategy: strategy)


def json_object_strategy(**fields):
    field_strategies = {
        name: mostly_valid(strategy) for name, strategy in fields.items()
    }
    return mostly_valid(
        st.fixed_dictionaries(field_strategies),
        st.fixed_dictionaries({}, optional=field_strategies),
    )


RESOURCES = json_object_strategy(
    resourceType=st.sampled_from(
        ["Patient", "Condition", "MedicationRequest", "Observation"]
    ),
    id=TEXTS,
    gender=TEXTS,
    code=json_object_strategy(text=TEXTS),
    medicationCodeableConcept=json_object_strategy(text=TEXTS),
)
BUNDLES = json_object_strategy(
    entry=st.lists(
        mostly_valid(json_object_strategy(resource=RESOURCES)), min_size=2, max_size=4
    )
)

# The suffixes that make a file malformed are synthetic test data.
FILES = st.builds(
    lambda root, ensure_ascii, suffix: (
        json.dumps(root, ensure_ascii=ensure_ascii) + suffix
    ).encode(),
    BUNDLES,
    st.booleans(),
    mostly_valid(st.just(""), st.text(' ,]}0"', max_size=3)),
)


def create_table_df(spark, tmp_path_factory, table, rows):
    return Store(
        spark, write_tables(tmp_path_factory.mktemp("example"), {table: rows})
    ).read(table)


@SPARK_TEST_SETTINGS
@given(contents=st.lists(FILES, min_size=15, max_size=25))
def test_bundle_classification_matches_reference_implementation(
    spark, tmp_path_factory, contents
):
    rows = add_row_ids(("a.json", day(0), content) for content in contents)
    for actual in (
        parse_bundles(create_table_df(spark, tmp_path_factory, DELIVERIES, rows))
        .drop("document")
        .collect()
    ):
        expected = by_hand.classify_delivery(
            by_hand.Delivery(*rows[actual.delivery_id - 1])
        )
        assert actual.status == expected.status
        if actual.status == "ok":
            assert (actual.patient_id, actual.gender) == (
                expected.patient_id,
                expected.gender,
            )
            assert actual.facts == expected.facts


@SPARK_TEST_SETTINGS
@given(texts=st.lists(TEXTS, min_size=20))
def test_clean_and_sanitize_change_only_targeted_characters(
    spark, tmp_path_factory, texts
):
    df = create_table_df(
        spark, tmp_path_factory, PATIENTS, [(None, text, day(0)) for text in texts]
    )
    actual_df = df.select(
        clean_text("gender"),
        clean_text(clean_text("gender")),
        sanitize_for_bulk_load("gender"),
    )
    assert_same_rows(
        actual_df,
        [
            (by_hand.clean(t), by_hand.clean(t), re.sub("[\r\n]", " ", t) or None)
            for t in texts
        ],
    )


VALUES = st.sampled_from([None, "", "a"])
PATIENT_ROWS = st.lists(
    st.tuples(
        VALUES, VALUES, st.sampled_from([None, day(0), day(0, hours=1), day(1), day(2)])
    )
)


def test_ids_have_no_gaps_across_uneven_and_empty_partitions(spark):
    df = checkpoint(
        spark.range(0, 100, 1, 10)
        .filter("id BETWEEN 15 AND 31 OR id BETWEEN 60 AND 72")
        .toDF("value")
    )
    assert collect_rows(assign_sequential_ids(df, 2**40)) == [
        (v, 2**40 + n) for n, v in enumerate([*range(15, 32), *range(60, 73)])
    ]
