"""Reference implementations of the CRM ingestion and sync jobs."""

import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from pyspark.sql.types import ArrayType, StructType

from bronzegate.trade import CONTACT, ENTITIES, SALES_PLAN
from tests.plain.nested import cast_nested
from tests.plain.reports import delivery_statistics, compute_load_times
from tests.plain.tables import (
    CAST_FAILED,
    INVALID_JSON,
    RawNumber,
    fit,
    group_by,
    parse,
)


def _extract_record_array(body, entity):
    value = parse(body)
    for key in entity.path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, list) else None


@cache
def attempts(tables, entity):
    """Return the failed attempts and the fetched snapshot (or None) for each run and tenant."""
    responses = [row for row in tables["crm_responses"] if row["entity"] == entity.name]
    results = {}
    for key, rows in sorted(group_by(responses, "run_id", "tenant_id").items()):
        failed_attempts, snapshot = [], None
        for row in sorted(rows, key=lambda row: (row["attempt"], row["response_id"])):
            if (
                row["attempt"] <= 3
                and snapshot is None
                and (snapshot := _extract_record_array(row["body"], entity)) is None
            ):
                failed_attempts.append(row)
        results[key] = failed_attempts, snapshot
    return results


def find_contract_violations(record, entity):
    declared_fields = {field.name: field for field in entity.fields}
    yield from ((name, "extra") for name in record if name not in declared_fields)
    for name, field in declared_fields.items():
        if name not in record:
            yield name, "missing"
        elif record[name] is None and not field.nullable:
            yield name, "null"
        elif fit(record[name], field.dataType) is CAST_FAILED:
            yield name, "misfit"


def assess(snapshot, entity):
    """Validate a snapshot and return its status and its typed rows by key (None if invalid)."""
    if snapshot is None:
        return "fetch_failed", None
    if any(
        not isinstance(record, dict)
        or set(record) != {field.name for field in entity.fields}
        for record in snapshot
    ):
        return "structure_mismatch", None
    if any(
        violation
        for record in snapshot
        for violation in find_contract_violations(record, entity)
    ):
        return "bad_value", None
    rows = [
        {
            field.name.lower(): fit(record[field.name], field.dataType)
            for field in entity.fields
        }
        for record in snapshot
    ]
    rows_by_key = {tuple(row[name.lower()] for name in entity.key): row for row in rows}
    return (
        ("synced", rows_by_key)
        if len(rows_by_key) == len(rows)
        else ("duplicate_key", None)
    )


@cache
def synced(tables, entity):
    """Replay an entity's syncs and return the outcomes, final current rows and history rows."""
    outcomes, state, history = [], {}, []
    for (run_id, tenant_id), (_, snapshot) in attempts(tables, entity).items():
        status, incoming = assess(snapshot, entity)
        counts = dict(records=None, inserted=None, updated=None, deleted=None)
        if incoming is not None:
            existing = state.get(tenant_id, {})
            changes = {
                key: "Update" if key in incoming else "Delete"
                for key, (_, row) in existing.items()
                if incoming.get(key) != row
            }
            for key, operation in changes.items():
                change_metadata = dict(
                    run_id=run_id, tenant_id=tenant_id, techoperationtype=operation
                )
                history.append(
                    change_metadata
                    | tables.lineage(run_id)
                    | tables.lineage(existing[key][0], "original")
                    | existing[key][1]
                )
            state[tenant_id] = {
                key: (
                    existing[key]
                    if key in existing and key not in changes
                    else (run_id, row)
                )
                for key, row in incoming.items()
            }
            deleted_count = len(existing.keys() - incoming.keys())
            counts = dict(
                records=len(incoming),
                inserted=len(incoming.keys() - existing.keys()),
                updated=len(changes) - deleted_count,
                deleted=deleted_count,
            )
        outcomes.append(
            dict(run_id=run_id, tenant_id=tenant_id, entity=entity.name, status=status)
            | counts
        )
    current = [
        tables.lineage(run_id) | dict(tenant_id=tenant) | row
        for tenant, rows in state.items()
        for run_id, row in rows.values()
    ]
    return outcomes, current, history


def sync_crm_entities(tables):
    return [outcome for entity in ENTITIES for outcome in synced(tables, entity)[0]]


def table_rows(tables, entity):
    """Yield each sync outcome with the tenant's current and history row counts after that sync."""
    row_counts = {}
    for outcome in synced(tables, entity)[0]:
        current_count, history_count = row_counts.get(outcome["tenant_id"], (0, 0))
        if outcome["status"] == "synced":
            current_count = outcome["records"]
            history_count = history_count + outcome["updated"] + outcome["deleted"]
        row_counts[outcome["tenant_id"]] = current_count, history_count
        yield outcome | dict(current_rows=current_count, history_rows=history_count)


def fetch_and_sync_crm(tables):
    for entity in ENTITIES:
        responses = [
            row for row in tables["crm_responses"] if row["entity"] == entity.name
        ]
        final_responses, causes_by_key = [], {}
        for key, rows in group_by(responses, "run_id", "tenant_id").items():
            causes_by_key[key], response = [], rows[0] | dict(body="")
            for attempt in (1, 2, 3):
                row = min(
                    (r for r in rows if r["attempt"] == attempt),
                    key=lambda r: r["response_id"],
                    default=None,
                )
                if row is None or row["status"] == 0:
                    causes_by_key[key].append("raised")
                elif _extract_record_array(row["body"], entity) is None:
                    causes_by_key[key].append(
                        "not_json" if parse(row["body"]) is INVALID_JSON else "no_array"
                    )
                else:
                    response = row
                    break
            final_responses.append(response)
        for outcome in table_rows(
            tables.replacing("crm_responses", final_responses), entity
        ):
            failure_causes = causes_by_key[outcome["run_id"], outcome["tenant_id"]]
            status = (
                outcome["status"]
                if outcome["status"] in ("fetch_failed", "synced")
                else "invalid"
            )
            yield outcome | dict(
                status=status,
                requests=min(len(failure_causes) + 1, 3),
                causes=",".join(failure_causes),
            )


def sync_crm_contacts(tables):
    return synced(tables, CONTACT)[1]


def sync_crm_plan_history(tables):
    return synced(tables, SALES_PLAN)[2]


def sync_configured_scope(tables):
    versions, current = [], {}
    for (run_id, tenant_id), (_, snapshot) in attempts(tables, SALES_PLAN).items():
        month = tables.lineage(run_id)["techbusinessdatetime"].date().replace(day=1)
        if (incoming := assess(snapshot, SALES_PLAN)[1]) is None:
            continue
        existing = current.setdefault(tenant_id, {})
        for key in [*existing.keys() | incoming.keys()]:
            in_scope = (
                run_id == min(tables.runs) or key[1] == month or key[0] == "C00004"
            )
            if not in_scope or (
                key in existing
                and key in incoming
                and incoming[key].items() <= existing[key].items()
            ):
                continue
            if key in existing:
                existing.pop(key).update(
                    archived_run_id=run_id,
                    techoperationtype="Update" if key in incoming else "Delete",
                )
            if key in incoming:
                version_metadata = dict(
                    written_run_id=run_id, archived_run_id=None, techoperationtype=None
                )
                existing[key] = (
                    incoming[key] | dict(tenant_id=tenant_id) | version_metadata
                )
                versions.append(existing[key])
    return versions


def _infer_json_type(value):
    if isinstance(value, RawNumber):
        return (
            "bigint"
            if re.fullmatch(r"-?\d+", value.text)
            and -(2**63) <= int(value.text) < 2**63
            else "double"
        )
    return {dict: "struct", list: "array", bool: "boolean", str: "string"}[type(value)]


def inferred_paths(path, values):
    non_null_values = [value for value in values if value is not None]
    json_types = set(map(_infer_json_type, non_null_values)) or {"void"}
    inferred_type = (
        json_types.pop()
        if len(json_types) == 1
        else "double" if json_types == {"bigint", "double"} else "string"
    )
    yield dict(
        path=path,
        inferred_type=inferred_type,
        occurrences=len(values),
        nulls=len(values) - len(non_null_values),
    )
    children = defaultdict(list)
    for value in non_null_values:
        for name, member in value.items() if inferred_type == "struct" else []:
            children["." + re.sub(r"([.\[\\])", r"\\\1", name)].append(member)
        for element in value if inferred_type == "array" else []:
            children["[]"].append(element)
    for segment, child_values in children.items():
        yield from inferred_paths(path + segment, child_values)


def infer_nested_schemas(tables):
    for entity, rows in group_by(tables["crm_responses"], "entity").items():
        if bodies := [
            body for row in rows if isinstance(body := parse(row["body"]), dict)
        ]:
            yield from (
                dict(entity=entity) | path_stats
                for path_stats in inferred_paths("$", bodies)
            )


def _iter_path_values(path, value):
    yield path, value
    for name, member in value.items() if isinstance(value, dict) else []:
        yield from _iter_path_values(
            path + "." + re.sub(r"([.\[\\])", r"\\\1", name), member
        )
    for element in value if isinstance(value, list) else []:
        yield from _iter_path_values(path + "[]", element)


def _classify_drift(earlier_types, current_types, in_previous_run):
    if not current_types:
        return ["gone"] if in_previous_run else []
    if not earlier_types:
        return ["new"]
    compatible_types = {
        None,
        *earlier_types,
        *(["bigint"] if "double" in earlier_types else []),
    }
    drift_checks = {
        "returned": not in_previous_run,
        "retyped": not compatible_types.issuperset(current_types),
        "first_null": None in current_types and None not in earlier_types,
    }
    return [drift for drift, detected in drift_checks.items() if detected]


def find_schema_drift(tables):
    def format_types(json_types):
        return ",".join(
            name
            for name in ("bigint", "double", "boolean", "string", "struct", "array")
            if name in json_types
        )

    types_by_feed = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for row in tables["crm_responses"]:
        for path, value in (
            _iter_path_values("$", body)
            if isinstance(body := parse(row["body"]), dict)
            else []
        ):
            json_type = None if value is None else _infer_json_type(value)
            types_by_feed[row["tenant_id"], row["entity"]][row["run_id"]][path].append(
                json_type
            )
    for (tenant_id, entity), runs in types_by_feed.items():
        for previous_run_id, run_id in pairwise(sorted(runs)):
            for path in set().union(*runs.values()):
                seen_run_ids = [
                    other_id
                    for other_id in runs
                    if other_id < run_id and path in runs[other_id]
                ]
                earlier_types, current_types = [
                    json_type
                    for other_id in seen_run_ids
                    for json_type in runs[other_id][path]
                ], runs[run_id].get(path, [])
                path_key = dict(
                    tenant_id=tenant_id, entity=entity, run_id=run_id, path=path
                )
                earlier_stats = dict(
                    earlier_types=format_types(earlier_types) or None,
                    last_seen_run_id=max(seen_run_ids, default=None),
                )
                current_stats = dict(
                    types=format_types(current_types) or None,
                    occurrences=len(current_types),
                    nulls=current_types.count(None),
                )
                yield from (
                    path_key | earlier_stats | current_stats | dict(drift=drift)
                    for drift in _classify_drift(
                        earlier_types, current_types, previous_run_id in seen_run_ids
                    )
                )


def report_crm_fetch_errors(tables):
    for entity in ENTITIES:
        for failed_attempts, snapshot in attempts(tables, entity).values():
            for row in failed_attempts:
                yield row | dict(
                    error=(
                        "not_json" if parse(row["body"]) is INVALID_JSON else "no_array"
                    ),
                    recovered=snapshot is not None,
                )


def check_record_contract(tables):
    violations = [
        dict(
            run_id=run_id,
            tenant_id=tenant_id,
            entity=entity.name,
            field=name,
            problem=problem,
        )
        for entity in ENTITIES
        for (run_id, tenant_id), (_, snapshot) in attempts(tables, entity).items()
        for record in snapshot or []
        if isinstance(record, dict)
        for name, problem in find_contract_violations(record, entity)
    ]
    for rows in group_by(violations, "run_id", "entity", "field", "problem").values():
        yield rows[0] | dict(
            records=len(rows), tenants=len(group_by(rows, "tenant_id"))
        )


def entity_load_stats(tables):
    yield from delivery_statistics(tables)
    responses = group_by(tables["crm_responses"], "run_id", "entity")
    synced_outcomes = [
        outcome
        for outcome in sync_crm_entities(tables)
        if outcome["status"] == "synced"
    ]
    for (run_id, entity), outcomes in group_by(
        synced_outcomes, "run_id", "entity"
    ).items():
        counts = dict(
            records_count=sum(outcome["records"] for outcome in outcomes),
            pages_count=None,
        )
        yield dict(
            run_id=run_id, source_system="crm", entity=entity
        ) | counts | compute_load_times(responses[run_id, entity])


def locate_crm_faults(tables):
    for entity in ENTITIES:
        array_type = ArrayType(StructType(list(entity.fields)), containsNull=False)
        for response in group_by(tables["crm_responses"], "entity").get(
            entity.name, []
        ):
            payload, errors = parse(response["body"]), []
            for key in entity.path:
                payload = payload.get(key) if isinstance(payload, dict) else None
            if isinstance(payload, list):
                cast_nested(
                    payload, array_type, ".".join(["$", *entity.path]), False, errors
                )
            yield from (
                response | dict(zip(("path", "reason", "raw_value"), error))
                for error in errors
            )
