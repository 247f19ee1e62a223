"""Plain Python reference implementations of outlet and owner snapshot syncs, outlet matching and staff hierarchies."""

from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from itertools import pairwise

from tests.plain.tables import date_of, group_by, is_blank, total


@dataclass
class RowVersion:
    row: dict
    written: int
    archived: int | None = None
    operation: str | None = None


def group_snapshots_by_run(rows):
    return {
        run_id: [
            {name: value for name, value in row.items() if name != "run_id"}
            for row in run_rows
        ]
        for run_id, run_rows in sorted(group_by(rows, "run_id").items())
    }


def sync(snapshots, key, has_changed=lambda run_id, old, new: old != new):
    """Apply the snapshots in order and return all row versions in write order, plus per-run change counts."""
    versions, current, run_counts = [], {}, []
    for run_id, rows in snapshots.items():
        rows_by_key = group_by(rows, key)
        counts = Counter(null_key_rows=len(rows_by_key.pop(None, [])))
        for key_value in current.keys() - rows_by_key.keys():
            version = current.pop(key_value)
            version.archived, version.operation = run_id, "Delete"
            counts["deleted"] += 1
        for key_value, (row, *duplicates) in rows_by_key.items():
            if any(duplicate != row for duplicate in duplicates):
                counts["conflict_keys"] += 1
            elif key_value in current and not has_changed(
                run_id, current[key_value].row, row
            ):
                counts["unchanged"] += 1
            else:
                counts["updated" if key_value in current else "inserted"] += 1
                if key_value in current:
                    current[key_value].archived, current[key_value].operation = (
                        run_id,
                        "Update",
                    )
                current[key_value] = RowVersion(row, run_id)
                versions.append(current[key_value])
        metric_names = (
            "null_key_rows",
            "conflict_keys",
            "inserted",
            "updated",
            "unchanged",
            "deleted",
        )
        run_counts.append(
            dict(run_id=run_id, staged_rows=len(rows), current_rows=len(current))
            | {name: counts[name] for name in metric_names}
        )
    return versions, run_counts


@cache
def outlet_snapshots(tables):
    return group_snapshots_by_run(tables["outlet_snapshots"])


@cache
def outlet_versions(tables):
    return sync(outlet_snapshots(tables), "outletref")[0]


def get_versions_as_of(versions, run_id):
    return [
        v
        for v in versions
        if v.written <= run_id and (v.archived is None or v.archived > run_id)
    ]


def clean_last_outlets(tables):
    return [
        version.row
        for version in sync(dict([max(outlet_snapshots(tables).items())]), "outletref")[
            0
        ]
    ]


def _get_business_time(tables, run_id):
    return None if run_id is None else tables.lineage(run_id)["techbusinessdatetime"]


def sync_outlets_current(tables):
    return [
        tables.lineage(v.written) | v.row
        for v in outlet_versions(tables)
        if v.archived is None
    ]


def stream_sync_outlets(tables):
    archived_counts = Counter(
        v.row["outletref"] for v in outlet_versions(tables) if v.archived is not None
    )
    return [
        row | dict(archived_versions=archived_counts[row["outletref"]])
        for row in sync_outlets_current(tables)
    ]


def sync_outlets_history(tables):
    for v in outlet_versions(tables):
        if v.archived is not None:
            lineage = tables.lineage(v.archived) | tables.lineage(v.written, "original")
            yield dict(
                run_id=v.archived, techoperationtype=v.operation
            ) | lineage | v.row


def sync_outlets_restart(tables):
    for v in outlet_versions(tables):
        location = "current" if v.archived is None else "history"
        yield v.row | dict(
            location=location,
            written_run_id=v.written,
            archived_run_id=v.archived,
            techoperationtype=v.operation,
        )


def backfill_outlet_history(tables):
    for v in outlet_versions(tables):
        row = v.row | dict(
            written_run_id=v.written,
            archived_run_id=v.archived,
            techoperationtype=v.operation,
        )
        original_lineage = tables.lineage(v.written, "original")
        if v.archived is None:
            yield row | dict(location="current") | tables.lineage(
                v.written
            ) | dict.fromkeys(original_lineage)
        else:
            yield row | dict(location="history") | tables.lineage(
                v.archived
            ) | original_lineage


def sync_owners_by_tracking(tables):
    versions, _ = sync(
        group_snapshots_by_run(tables["owner_snapshots"]),
        "id",
        lambda _, old, new: old["systemmodstamp"] != new["systemmodstamp"],
    )
    return [tables.lineage(v.written) | v.row for v in versions if v.archived is None]


def count_sync_changes(tables):
    return sync(outlet_snapshots(tables), "outletref")[1]


def restore_outlets_as_of(tables):
    earlier_run_ids = [
        run_id
        for run_id in tables.runs
        if _get_business_time(tables, run_id) < datetime(2025, 4, 4, tzinfo=UTC)
    ]
    return (
        [
            tables.lineage(v.written) | v.row
            for v in get_versions_as_of(outlet_versions(tables), max(earlier_run_ids))
        ]
        if earlier_run_ids
        else []
    )


def outlet_version_intervals(tables):
    version_numbers = Counter()
    for v in outlet_versions(tables):
        version_numbers[v.row["outletref"]] += 1
        validity = dict(
            valid_from=_get_business_time(tables, v.written),
            valid_to=_get_business_time(tables, v.archived),
        )
        yield v.row | validity | dict(
            version_no=version_numbers[v.row["outletref"]], ended_by=v.operation
        )


def sales_with_outlet_version(tables):
    outlets_by_run = {
        run_id: {
            v.row["outletref"]: v.row
            for v in get_versions_as_of(outlet_versions(tables), run_id)
        }
        for run_id in outlet_snapshots(tables)
    }
    run_dates = {
        run_id: _get_business_time(tables, run_id).date() for run_id in outlets_by_run
    }
    enriched_sales = []
    for sale in tables["source_sales"]:
        if day := date_of(sale["day"]):
            outlet = outlets_by_run[
                max(
                    (run_id for run_id in outlets_by_run if run_dates[run_id] <= day),
                    default=min(outlets_by_run),
                )
            ].get(sale["outletref"], {})
            enriched_sales.append(
                sale
                | dict(
                    sale_date=day,
                    matched=bool(outlet),
                    region=outlet.get("region"),
                    chainname=outlet.get("chainname"),
                )
            )
    for rows in group_by(
        enriched_sales, "sale_date", "matched", "region", "chainname"
    ).values():
        yield rows[0] | dict(row_count=len(rows), amount=total(rows, "sum"))


def guard_mass_deletes(tables):
    baseline_run_id, baseline_keys = None, set()
    for run_id in tables.runs:
        keys = {
            row["outletref"] for row in outlet_snapshots(tables).get(run_id, [])
        } - {None}
        accepted = bool(keys) and 10 * len(baseline_keys - keys) <= len(baseline_keys)
        counts = dict(
            key_count=len(keys),
            absent_keys=len(baseline_keys - keys),
            new_keys=len(keys - baseline_keys),
        )
        yield dict(
            run_id=run_id, baseline_run_id=baseline_run_id, accepted=accepted
        ) | counts
        if accepted:
            baseline_run_id, baseline_keys = run_id, keys


def _get_exclusive_keys_by_identity(left, right):
    """Group the keys found only in ``left`` by (outletuniqueref, buyerid), skipping keys without exactly one such pair."""
    keys_by_identity = {}
    for ref in left.keys() - right.keys() - {None}:
        identified_rows = [
            row
            for row in left[ref]
            if not is_blank(row["outletuniqueref"]) and row["buyerid"] is not None
        ]
        if (
            len(identities := group_by(identified_rows, "outletuniqueref", "buyerid"))
            == 1
        ):
            keys_by_identity.setdefault(next(iter(identities)), []).append(ref)
    return keys_by_identity


def rekeyed_outlet_chains(tables):
    key_changes = []
    for (_, before), (run_id, after) in pairwise(
        (run_id, group_by(rows, "outletref"))
        for run_id, rows in outlet_snapshots(tables).items()
    ):
        added_refs = _get_exclusive_keys_by_identity(after, before)
        for identity, removed_refs in _get_exclusive_keys_by_identity(
            before, after
        ).items():
            if len(removed_refs) == len(added_refs.get(identity, [])) == 1:
                key_changes.append(
                    dict(
                        run_id=run_id,
                        old_ref=removed_refs[0],
                        new_ref=added_refs[identity][0],
                    )
                )
    for change in key_changes:
        last_change, hops = change, 1
        for candidate in key_changes:
            if (
                candidate["run_id"] > last_change["run_id"]
                and candidate["old_ref"] == last_change["new_ref"]
            ):
                last_change, hops = candidate, hops + 1
        yield change | dict(final_ref=last_change["new_ref"], hops=hops)


def outlet_identity_groups(tables):
    rows = [
        row
        for row in max(outlet_snapshots(tables).items())[1]
        if row["outletref"] is not None
    ]
    groups = {row["outletref"]: {row["outletref"]} for row in rows}
    for column in ("outletuniqueref", "edrpou"):
        for value, linked_rows in group_by(rows, column).items():
            if not is_blank(value):
                merged = set().union(*(groups[row["outletref"]] for row in linked_rows))
                groups.update(dict.fromkeys(merged, merged))
    return [
        dict(outletref=ref, group_ref=min(members), group_size=len(members))
        for ref, members in groups.items()
    ]


def supervisor_chains(tables):
    supervisor_names, refs_by_name = {}, {}
    for ref, rows in group_by(tables["stored_emp"], "empref").items():
        supervisor_names[ref] = min(
            (
                row["supervisorname"]
                for row in rows
                if not is_blank(row["supervisorname"])
            ),
            default=None,
        )
        refs_by_name.setdefault(min(row["salerepname"] for row in rows), []).append(ref)
    for ref in supervisor_names:
        path = [ref]
        while (
            len(matches := refs_by_name.get(supervisor_names[path[-1]], [])) == 1
            and matches[0] not in path
        ):
            path.append(matches[0])
        if len(matches) == 1:
            yield dict(empref=ref, outcome="cycle", last_empref=None, depth=None)
        else:
            outcome = (
                "top"
                if supervisor_names[path[-1]] is None
                else "ambiguous" if matches else "unknown"
            )
            yield dict(
                empref=ref, outcome=outcome, last_empref=path[-1], depth=len(path) - 1
            )
