"""Recursive reference implementation of casting and validation for nested values."""

from pyspark.sql.types import ArrayType, AtomicType, MapType, StructType

from tests.plain.tables import CAST_FAILED, to_raw_text, fit


def _to_named_fields(value):
    if isinstance(value, dict):
        return {name: _to_named_fields(value[name]) for name in sorted(value)}
    return list(map(_to_named_fields, value)) if isinstance(value, list) else value


def cast_nested(value, data_type, path, nullable, errors):
    """Cast a parsed JSON value to ``data_type``, appending each error's path, reason and raw text to ``errors``."""

    def record_error(error_path, reason, raw_value):
        errors.append((error_path, reason, to_raw_text(_to_named_fields(raw_value))))

    def cast_child(child, child_type, segment, child_nullable):
        return cast_nested(child, child_type, path + segment, child_nullable, errors)

    match data_type, value:
        case _, None:
            return None if nullable else record_error(path, "required_null", None)
        case StructType(), dict():
            typed_value = {
                field.name: cast_child(
                    value.get(field.name),
                    field.dataType,
                    f".{field.name}",
                    field.nullable,
                )
                for field in data_type
            }
            for name in sorted(value.keys() - typed_value.keys()):
                record_error(f"{path}.{name}", "undeclared", value[name])
            return typed_value
        case ArrayType(elementType=element_type, containsNull=contains_null), list():
            return [
                cast_child(element, element_type, f"[{index}]", contains_null)
                for index, element in enumerate(value)
            ]
        case MapType(valueType=value_type, valueContainsNull=contains_null), dict():
            return {
                name: cast_child(value[name], value_type, f".{name}", contains_null)
                for name in sorted(value)
            }
        case AtomicType(), _ if (
            typed_value := fit(value, data_type)
        ) is not CAST_FAILED:
            return typed_value
    return record_error(path, "misfit", value)
