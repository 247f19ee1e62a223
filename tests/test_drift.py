"""Tests for schema drift detection across runs of a source."""

from collections import Counter

from bronzegate.operators.drift import detect_schema_drift
from bronzegate.operators.nested_inference import collect_path_stats
from bronzegate.queries.crm import find_schema_drift
from tests.helpers import assert_same_rows, bag, frame
from tests.plain import crm


def detect_drift(spark, *rows):
    return detect_schema_drift(
        collect_path_stats(
            frame(spark, rows, "run_id bigint, body string"), "body", ["run_id"]
        )
    )


def test_reports_each_drift_type_in_the_run_that_introduces_it(spark):
    drift_df = detect_drift(
        spark,
        (1, '{"rows":[{"id":1,"price":1.5,"city":"x"}]}'),
        (2, '{"rows":[{"id":"2","price":2},{"id":null,"price":3}]}'),
        (3, "<html>"),
        (3, None),
        (5, '{"rows":[{"id":"3","price":2}]}'),
        (7, '{"rows":[{"id":null,"price":2,"city":"y","a.b":true}]}'),
    )
    assert bag(drift_df, *drift_df.columns) == Counter(
        [
            (2, "$.rows[].id", "retyped", "bigint", "string", 1, 2, 1),
            (2, "$.rows[].id", "first_null", "bigint", "string", 1, 2, 1),
            (2, "$.rows[].city", "gone", "string", None, 1, 0, 0),
            (7, "$.rows[].city", "returned", "string", "string", 1, 1, 0),
            (7, "$.rows[].a\\.b", "new", None, "boolean", None, 1, 0),
        ]
    )


def test_reports_no_drift_with_fewer_than_two_runs(spark):
    assert detect_drift(spark).isEmpty()
    assert detect_drift(spark, (1, '{"a":1}'), (1, '{"a":"x","b":null}')).isEmpty()


def test_sample_drift_matches_reference_implementation(spark, sample):
    expected = list(crm.find_schema_drift(sample))
    assert {"new", "gone", "returned"} <= {row["drift"] for row in expected}
    assert_same_rows(find_schema_drift(spark, sample.folder), expected)
