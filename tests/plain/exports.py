"""Reference implementations of CSV export parsing, validation and reconciliation."""

import csv
import re
from fractions import Fraction
from functools import cache

from bronzegate.trade import EXPORT_KEYS, STOCKS
from tests.plain.tables import CAST_FAILED, NUMBER_PATTERN, fit, group_by, strip

TECHNICAL_COLUMNS = {
    "TechExecutorRunID",
    "TechProcessorRunID",
    "TechProcessingDateTime",
    "TechBusinessDateTime",
    "_",
}


def split(line, separator):
    try:
        return next(csv.reader([line], delimiter=separator, strict=True)) or [""]
    except csv.Error:
        return None


@cache
def read_sides(tables):
    """Return the header and parsed data rows for each entity and side. ``values`` is None for malformed lines."""
    sides = {}
    for lines in group_by(
        [row for row in tables["export_lines"] if row["entity"] in EXPORT_KEYS],
        "file_id",
    ).values():
        header_row, *data_rows = sorted(lines, key=lambda row: row["line_no"])
        header = split(header_row["line"], header_row["sep"])
        _, rows = sides.setdefault(
            (header_row["entity"], header_row["side"]), (header, [])
        )
        for row in data_rows:
            fields = split(row["line"], row["sep"])
            is_well_formed = fields is not None and len(fields) == len(header)
            rows.append(
                row
                | dict(
                    values=(
                        {name: text or None for name, text in zip(header, fields)}
                        if is_well_formed
                        else None
                    )
                )
            )
    return sides


def _side(tables, entity, side):
    header, rows = read_sides(tables).get((entity, side), ([], []))
    keyed_rows = [
        row | dict(key=tuple(row["values"].get(name) for name in EXPORT_KEYS[entity]))
        for row in rows
        if row["values"]
    ]
    return (
        [name for name in header if name not in TECHNICAL_COLUMNS],
        group_by(keyed_rows, "key"),
        len(rows) - len(keyed_rows),
    )


def recon_export_columns(tables):
    for entity in EXPORT_KEYS:
        source_columns, target_columns = (
            _side(tables, entity, side)[0] for side in ("source", "target")
        )
        for name in {*source_columns, *target_columns}:
            source_position, target_position = (
                columns.index(name) + 1 if name in columns else None
                for columns in (source_columns, target_columns)
            )
            presence = (
                "both"
                if source_position and target_position
                else "source_only" if source_position else "target_only"
            )
            yield dict(
                entity=entity,
                column_name=name,
                presence=presence,
                source_position=source_position,
                target_position=target_position,
            )


def recon_export_cells(tables):
    def normalize_value(text):
        return Fraction(text) if text and NUMBER_PATTERN.fullmatch(text) else text

    for entity, key_columns in EXPORT_KEYS.items():
        (source_columns, source, _), (target_columns, target, _) = (
            _side(tables, entity, side) for side in ("source", "target")
        )
        for key, source_rows in source.items():
            if len(source_rows) == len(target.get(key, [])) == 1:
                location = dict(
                    entity=entity,
                    source_file_id=source_rows[0]["file_id"],
                    source_line_no=source_rows[0]["line_no"],
                )
                for name in set(source_columns) & set(target_columns) - set(
                    key_columns
                ):
                    source_value, target_value = (
                        strip(rows[0]["values"][name]) or None
                        for rows in (source_rows, target[key])
                    )
                    if normalize_value(source_value) != normalize_value(target_value):
                        key_text = "+".join(part or "" for part in key)
                        yield location | dict(
                            key_text=key_text,
                            column_name=name,
                            source_value=source_value,
                            target_value=target_value,
                        )


def reconcile_exports(tables):
    cell_diffs = group_by(recon_export_cells(tables), "entity")
    for entity in {entity for entity, _ in read_sides(tables)}:
        (source_columns, source, source_malformed_count), (
            target_columns,
            target,
            target_malformed_count,
        ) = (_side(tables, entity, side) for side in ("source", "target"))
        discrepancies = dict(
            broken_lines=source_malformed_count + target_malformed_count,
            missing_columns=len(set(source_columns) - set(target_columns)),
            extra_columns=len(set(target_columns) - set(source_columns)),
            source_only_keys=len(source.keys() - target.keys()),
            target_only_keys=len(target.keys() - source.keys()),
            duplicate_keys=len(
                {
                    key
                    for side in (source, target)
                    for key, rows in side.items()
                    if len(rows) > 1
                }
            ),
            differing_cells=len(cell_diffs.get(entity, [])),
        )
        row_counts = dict(
            source_rows=sum(map(len, source.values())),
            target_rows=sum(map(len, target.values())),
        )
        yield dict(
            entity=entity, matches=not any(discrepancies.values())
        ) | row_counts | discrepancies


def read_csv_exports(tables):
    for side in ("source", "target"):
        for row in read_sides(tables).get(("stocks", side), ([], []))[1]:
            raw_values = row["values"] or {}
            typed_values = {
                field.name: (
                    raw_values.get("day")
                    if field.name == "day"
                    else fit(strip(raw_values.get(field.name)) or None, field.dataType)
                )
                for field in STOCKS.fields
            }
            status = (
                "broken"
                if not raw_values
                else "misfit" if CAST_FAILED in typed_values.values() else "ok"
            )
            yield row | dict(status=status) | {
                name: None if value is CAST_FAILED else value
                for name, value in typed_values.items()
            }


def infer_csv_types(tables):
    for (entity, side), (header, rows) in read_sides(tables).items():
        for position, name in enumerate(header, start=1):
            values = [strip(row["values"][name]) for row in rows if row["values"]]
            non_empty_values = [text for text in values if text]
            type_matches = {
                "void": not non_empty_values,
                "bigint": all(
                    re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
                    for text in non_empty_values
                ),
                "double": all(
                    NUMBER_PATTERN.fullmatch(text) for text in non_empty_values
                ),
                "boolean": all(
                    text.lower() in ("true", "false") for text in non_empty_values
                ),
            }
            inferred_type = next(
                (type_name for type_name, matches in type_matches.items() if matches),
                "string",
            )
            counts = dict(
                filled=len(non_empty_values), nulls=len(values) - len(non_empty_values)
            )
            yield dict(
                entity=entity,
                side=side,
                column_name=name,
                position=position,
                inferred_type=inferred_type,
            ) | counts
