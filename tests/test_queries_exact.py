"""Check every query with an exact result against its SQL or pure-Python reference implementation."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from bronzegate.queries.catalogue import all_queries, get_reference_sql
from bronzegate.trade import ENTITIES, ENTITIES_BY_SCHEMA
from tests.helpers import assert_same_rows, records
from tests.plain import crm, exports, reports, snapshots
from tests.plain.tables import Tables, group_by

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (reports, crm, snapshots, exports)
    for name in QUERIES
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd, name):
    columns, expected = odd.sql(get_reference_sql(name))
    actual_df = QUERIES[name](spark, odd.folder)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(spark, odd, name):
    assert_same_rows(
        QUERIES[name](spark, odd.folder), list(REFERENCE_IMPLEMENTATIONS[name](odd))
    )


@pytest.mark.parametrize(
    "name",
    [
        "restore_outlets_as_of",
        "outlet_version_intervals",
        "sync_outlets_restart",
        "backfill_outlet_history",
    ],
)
def test_distinguishes_runs_with_identical_lineage(spark, odd, tmp_path, name):
    shutil.copy(f"{odd.folder}/outlet_snapshots.parquet", tmp_path)
    runs = pq.read_table(f"{odd.folder}/load_runs.parquet")
    shared_lineage = {"executor_run_id": "one", "business_datetime": "2025-04-01"}
    pq.write_table(
        runs.from_pylist(
            [run | shared_lineage for run in runs.to_pylist()], runs.schema
        ),
        tmp_path / "load_runs.parquet",
    )
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)),
        list(REFERENCE_IMPLEMENTATIONS[name](Tables(tmp_path))),
    )


def test_schema_sync_separates_same_named_entities_and_nests_stats(spark, odd):
    expected = []
    for source, entity in zip(ENTITIES, ENTITIES_BY_SCHEMA):
        latest_by_tenant = {}
        for run_id, outcomes in sorted(
            group_by(crm.table_rows(odd, source), "run_id").items()
        ):
            latest_by_tenant |= {outcome["tenant_id"]: outcome for outcome in outcomes}
            if record_counts := [
                outcome["records"]
                for outcome in outcomes
                if outcome["status"] == "synced"
            ]:
                row_counts = {
                    name: sum(outcome[name] for outcome in latest_by_tenant.values())
                    for name in ("current_rows", "history_rows")
                }
                identifiers = {
                    "run_id": run_id,
                    "schema_name": entity.schema_name,
                    "entity_name": entity.name,
                }
                expected.append(
                    identifiers | row_counts | {"records_count": sum(record_counts)}
                )
    actual_df = QUERIES["sync_crm_schemas"](spark, odd.folder)
    assert_same_rows(actual_df.drop("stats"), expected)
    for row in records(actual_df):
        (system,) = json.loads(row["stats"])[0]["bySystem"]
        entity_stats = [
            (s["schemaName"], e["entityName"], e["recordsCount"])
            for s in system["bySchema"]
            for e in s["byEntity"]
        ]
        assert entity_stats == [
            (e["schema_name"], e["entity_name"], e["records_count"])
            for e in expected
            if e["run_id"] == row["run_id"]
        ]
