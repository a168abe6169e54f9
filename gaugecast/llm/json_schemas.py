"""JSON Schema validation as a column expression."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any]

_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
}
_STRUCTURAL_KEYWORDS = {"items", "properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
}


def find_schema_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's JSON Schema violations as an array of `keyword:path` strings, such as `required:$.city`.

    SQL null is treated as a missing value and has no violations. Unsupported keywords raise ValueError, so that no
    part of a schema is silently ignored.
    """
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")
    properties = schema.get("properties", {})
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    conditions = {
        f"{keyword}:{path}": _violates_keyword(value, keyword, constraint)
        for keyword, constraint in schema.items()
        if keyword in _VALIDATION_KEYWORDS
    }
    conditions |= {
        f"required:{path}.{name}": ~F.map_contains_key(fields, name)
        for name in schema.get("required", ())
    }
    if not schema.get("additionalProperties", True):
        conditions[f"additionalProperties:{path}"] = F.exists(
            F.map_keys(fields), lambda key: ~key.isin(*properties)
        )

    violations = [
        collect_flags(conditions),
        *(
            find_schema_violations(fields[name], subschema, f"{path}.{name}")
            for name, subschema in properties.items()
        ),
    ]
    if "items" in schema:
        items = F.try_variant_get(value, "$", "array<variant>")
        item_violations = F.transform(
            items,
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        violations.append(
            F.coalesce(F.array_distinct(F.flatten(item_violations)), collect_flags({}))
        )
    return F.concat(*violations)


def collect_flags(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in conditions.items())
        ).cast("array<string>")
    )


def _violates_keyword(value: Column, keyword: str, constraint: Any) -> Column:
    """Check for a violation of one keyword. Numeric and string keywords return null (no violation) for other types."""
    json_text = F.to_json(value)
    json_type = _infer_json_type(json_text)
    numeric_value = json_text.try_cast("double")
    string_value = F.when(
        json_type == "string", F.try_variant_get(value, "$", "string")
    )
    match keyword:
        case "type":
            allowed_types = [constraint] if isinstance(constraint, str) else constraint
            return ~(
                json_type.isin(*allowed_types)
                | (
                    F.lit("integer" in allowed_types)
                    & (numeric_value % 1).eqNullSafe(0)
                )
            )
        case "enum":
            return ~json_text.isin(
                *(
                    F.to_json(F.parse_json(F.lit(json.dumps(option))))
                    for option in constraint
                )
            )
        case "minimum":
            return numeric_value < constraint
        case "maximum":
            return numeric_value > constraint
        case "minLength":
            return F.length(string_value) < constraint
        case "maxLength":
            return F.length(string_value) > constraint
        case "pattern":
            return ~string_value.rlike(constraint)


def _infer_json_type(json_text: Column) -> Column:
    """Infer the type of a serialized JSON value from its first character."""
    type_by_prefix = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = F.create_map(
        *(F.lit(part) for pair in type_by_prefix.items() for part in pair)
    )
    return F.when(
        json_text.isNotNull(),
        F.coalesce(type_map[F.left(json_text, F.lit(1))], F.lit("number")),
    )
