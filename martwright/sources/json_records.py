"""Validate JSON documents against a schema in which every field is required.

``from_json`` cannot do this: it coerces numbers to strings, rejects quoted numbers, and does not distinguish a missing
field from a type mismatch. Each document is therefore parsed once into a variant, which preserves JSON types.

The schema is a ``StructType`` of strings, bigints, doubles, structs and arrays of structs. A string must be a JSON
string. A double is any JSON number or a quoted plain number, and a bigint is such a number with a 64-bit integer value.
Keys are case-sensitive, unknown keys are ignored, and the last value of a duplicate key is used.

The expressions grow with the schema, so they are passed and returned as SQL strings: building them from ``Column``
objects would cost one JVM call per expression node.
"""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from martwright.functions.numbers import PLAIN_NUMBER
from martwright.operators.sizing import with_columns_once

_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"
# Patterns that match parts of the ``schema_of_variant`` output.
_FLAT_OBJECT_PATTERN = r"OBJECT<[\w :,()]*+>"
_FLAT_FIELD_PATTERN = rf"\w++: (?:{_FLAT_OBJECT_PATTERN}|DECIMAL\(\d++,\d++\)|[A-Z]++)"
_SCALAR_TYPE_PATTERNS = {
    StringType(): "STRING",
    LongType(): "BIGINT",
    DoubleType(): r"(?:DECIMAL\(\d++,\d++\)|BIGINT|DOUBLE)",
}


def _variant_get(variant: str, path: str = "", as_type: str = "variant") -> str:
    return f"try_variant_get({variant}, '{_join_path('$', path)}', '{as_type}')"


def _join_path(*names: str) -> str:
    return ".".join(filter(None, names))


def _array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _get_array(variant: str, path: str = "") -> str:
    return _variant_get(variant, path, "array<variant>")


def _get_string(variant: str, path: str = "") -> str:
    return _variant_get(variant, path, "string")


def _get_integer_part(variant: str, path: str = "") -> str:
    return f"coalesce({_variant_get(variant, path, 'bigint')}, try_cast(substring_index({_get_string(variant, path)}, '.', 1) AS bigint))"


def _is_object(value: str) -> str:
    return f"{_variant_get(value, as_type='struct<any_field: variant>')} IS NOT NULL"


def _is_string(value: str) -> str:
    return f"schema_of_variant({value}) = 'STRING'"


def _is_number(value: str) -> str:
    is_unquoted = f"substring_index(schema_of_variant({value}), '(', 1) IN ('DECIMAL', 'BIGINT', 'DOUBLE')"
    return f"({is_unquoted} OR {_get_string(value)} RLIKE r'{PLAIN_NUMBER}')"


def _is_integer(value: str) -> str:
    is_integral_double = f"{_variant_get(value, as_type='double')} = {_variant_get(value, as_type='bigint')}"
    is_integral_string = rf"{_get_string(value)} NOT RLIKE r'\.0*[1-9]' AND {_get_integer_part(value)} IS NOT NULL"
    return f"""(CASE schema_of_variant({value}) WHEN 'BIGINT' THEN true WHEN 'DOUBLE' THEN {is_integral_double}
                ELSE {_is_number(value)} AND {is_integral_string} END)"""


_SCALAR_CHECKS = {
    StringType(): _is_string,
    LongType(): _is_integer,
    DoubleType(): _is_number,
}


def parse_json_document(df: DataFrame, json_column: str) -> DataFrame:
    """Parse a string column into a variant column ``document``, which is null unless it is exactly one JSON object.

    Enables duplicate keys for the whole session, because Spark exposes this only as a session config.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content after the first value. To detect it, wrap the text in an array with its hash as a
    # sentinel: the sentinel is the second element only if the text is exactly one value.
    sentinel = f"xxhash64({json_column})"
    wrapped = f"if({json_column} RLIKE r'{_OBJECT_START_PATTERN}', try_parse_json(concat('[', {json_column}, ',', {sentinel}, ']')), NULL)"
    document = f"if(try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}, try_variant_get(_sealed, '$[0]'), NULL)"
    return with_columns_once(
        with_columns_once(df, _sealed=wrapped), document=document
    ).drop("_sealed")


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every scalar and array field, recursing into nested structs."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, _join_path(prefix, field.name))
        else:
            yield _join_path(prefix, field.name), field.dataType


def _expected_type_pattern(data_type: DataType) -> str:
    """Build a regex for the variant schema of a value of this type with no quoted numbers. Spark sorts the keys."""
    if isinstance(data_type, StructType):
        fields = (
            f"(?:(?!{name}: ){_FLAT_FIELD_PATTERN}, )*+{name}: {_expected_type_pattern(data_type[name].dataType)}"
            for name in sorted(data_type.names)
        )
        return f"OBJECT<{', '.join(fields)}(?:, {_FLAT_FIELD_PATTERN})*+>"
    return (
        f"ARRAY<(?:VOID|{_FLAT_OBJECT_PATTERN})>"
        if isinstance(data_type, ArrayType)
        else _SCALAR_TYPE_PATTERNS[data_type]
    )


def conforms_to_schema(variant: str, schema: StructType) -> str:
    """Build a predicate that checks every schema field is present, non-null and correctly typed. It is never null.

    The fast path matches the document's variant schema once; only documents that fail it are checked field by field.
    """
    leaf_fields = list(_iter_leaf_fields(schema))
    fallback_checks = [
        f"forall({_array(values)}, scalar -> {check('scalar')})"
        for scalar_type, check in _SCALAR_CHECKS.items()
        if (
            values := [
                _variant_get(variant, path)
                for path, data_type in leaf_fields
                if data_type == scalar_type
            ]
        )
    ]
    fast_path_check = (
        rf"schema_of_variant({variant}) RLIKE r'\A{_expected_type_pattern(schema)}\z'"
    )
    scalar_check = f"({fast_path_check} OR {' AND '.join(fallback_checks) or 'true'})"
    array_checks = [
        f"forall({_get_array(variant, path)}, element -> {conforms_to_schema('element', data_type.elementType)})"
        for path, data_type in leaf_fields
        if isinstance(data_type, ArrayType)
    ]
    return f"coalesce({' AND '.join([scalar_check, *array_checks])}, false)"


def _field_descriptor(path: str, expected_type: str, value: str) -> str:
    return f"named_struct('path', '{path}', 'expected', '{expected_type}', 'value', {value})"


def _field_descriptors(variant: str, schema: StructType, prefix: str = "") -> str:
    """Build an array of the path, expected type and value of each field of an object, including nested fields."""
    arrays = [
        _array(
            _field_descriptor(
                prefix + field.name,
                field.dataType.typeName(),
                _variant_get(variant, field.name),
            )
            for field in schema
        )
    ]
    for field in schema:
        path = prefix + field.name
        value = _variant_get(variant, field.name)
        data_type = field.dataType
        if isinstance(data_type, StructType):
            arrays.append(
                f"if({_is_object(value)}, {_field_descriptors(value, data_type, path + '.')}, array())"
            )
        elif isinstance(data_type, ArrayType):
            nested_fields = _field_descriptors(
                "element", data_type.elementType, path + "."
            )
            invalid_element = _field_descriptor(path, "element", "element")
            per_element = f"element -> if({_is_object('element')}, {nested_fields}, array({invalid_element}))"
            arrays.append(
                f"coalesce(flatten(transform({_get_array(value)}, {per_element})), array())"
            )
    return f"concat({', '.join(arrays)})"


def find_schema_violations(variant: str, schema: StructType) -> str:
    """Build an array with each invalid field's ``path`` and an ``is_missing`` flag (false for a type mismatch).

    An invalid object or array is reported without its nested fields. A non-object element is reported at its array's path.
    """
    checks = {
        scalar_type.typeName(): check("slot.value")
        for scalar_type, check in _SCALAR_CHECKS.items()
    }
    checks |= {
        "struct": _is_object("slot.value"),
        "array": f"{_get_array('slot.value')} IS NOT NULL",
    }
    when_clauses = " ".join(
        f"WHEN '{expected_type}' THEN {check}"
        for expected_type, check in checks.items()
    )
    invalid_fields = f"filter({_field_descriptors(variant, schema)}, slot -> (CASE slot.expected {when_clauses} END) IS NOT TRUE)"
    is_missing = "slot.expected != 'element' AND (slot.value IS NULL OR is_variant_null(slot.value))"
    return f"transform({invalid_fields}, slot -> named_struct('path', slot.path, 'is_missing', {is_missing}))"


def cast_variant(
    variant: str,
    data_type: DataType,
    renames: Mapping[str, str] | None = None,
    path: str = "",
) -> str:
    """Cast the validated value at ``path`` to ``data_type``, applying ``renames`` to keys at every nesting level."""
    renames = renames or {}
    if isinstance(data_type, StructType):
        fields = (
            f"'{renames.get(name, name)}', {cast_variant(variant, data_type[name].dataType, renames, _join_path(path, name))}"
            for name in data_type.names
        )
        return f"named_struct({', '.join(fields)})"
    if isinstance(data_type, ArrayType):
        return f"transform({_get_array(variant, path)}, element -> {cast_variant('element', data_type.elementType, renames)})"
    return (
        _get_integer_part(variant, path)
        if data_type == LongType()
        else _variant_get(variant, path, data_type.simpleString())
    )


def get_typed_field(variant: str, schema: StructType, path: str) -> str:
    """Extract a typed field from a validated document by dotted path. A path through an array returns an array."""
    for leaf_path, data_type in _iter_leaf_fields(schema):
        if leaf_path == path:
            return cast_variant(variant, data_type, path=path)
        if path.startswith(f"{leaf_path}."):
            element_expr = get_typed_field(
                "element", data_type.elementType, path.removeprefix(f"{leaf_path}.")
            )
            return f"transform({_get_array(variant, leaf_path)}, element -> {element_expr})"
    raise KeyError(f"The schema has no field {path}.")
