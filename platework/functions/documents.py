"""Strict parsing and value-preserving updates for files containing a single JSON document.

``from_json`` is too permissive for validation: it ignores content after the first document, coerces
numbers to strings, and cannot distinguish a null from a missing key. Variants preserve this information.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from platework.jvm import call_java


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(content: Column, schema: StructType) -> Column:
    """Parse bytes into a variant, returning null unless they are exactly one JSON value in plain UTF-8.

    Spark's parser rejects very long strings, numbers and keys, as well as very deep nesting. Rejected
    objects go to a fallback parser without those limits, which drops keys that are not in ``schema``.
    """
    # The parser stops after one value, so detect trailing content by wrapping the text in an array with its
    # own hash as a sentinel. The sentinel is the second element only if the text is exactly one value.
    sentinel = F.xxhash64(content).cast("string")
    text = F.try_validate_utf8(content.cast("string"))
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda values: F.try_variant_get(values, "$[1]", "string") == sentinel,
    )
    fallback = call_java(
        "Json.KnownValues", "variant", text, F.lit(list(_iter_field_paths(schema)))
    )
    return F.coalesce(F.variant_get(F.get(validated, 0), "$[0]", "variant"), fallback)


def matches_schema(value: Column, data_type: DataType) -> Column:
    """Return whether a variant is missing, is null or matches ``data_type`` without type coercion.

    Keys that are not in a struct's schema are ignored.
    """
    match data_type:
        case StructType():
            variant_schema = StructType(
                [StructField(field.name, VariantType()) for field in data_type]
            )
            type_matches = F.exists(
                F.array(value.try_cast(variant_schema)),
                lambda struct_col: _fields_match_schema(struct_col, data_type),
            )
        case ArrayType(elementType=element_type):
            elements = value.try_cast(ArrayType(VariantType()))
            type_matches = F.forall(
                elements, lambda element: matches_schema(element, element_type)
            )
        case StringType():
            type_matches = F.schema_of_variant(value) == "STRING"
        case IntegralType():
            type_matches = (F.schema_of_variant(value) == "BIGINT") & value.try_cast(
                data_type
            ).isNotNull()
        case _:
            raise TypeError(f"no strict JSON form of {data_type.simpleString()}")
    return (
        value.isNull()
        | F.is_variant_null(value)
        | F.coalesce(type_matches, F.lit(False))
    )


def set_json_key(content: Column, key: str, value: Column) -> Column:
    """Set ``key`` to an array or struct and return the JSON text with four-space indentation.

    All other keys keep their position and value. ``content`` must contain a JSON object.
    """
    return call_java(
        "Json.SetKey", "string", content.cast("string"), F.lit(key), F.to_json(value)
    )


def _iter_field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    yield path
    match data_type:
        case StructType():
            for field in data_type:
                yield from _iter_field_paths(field.dataType, f"{path}/{field.name}")
        case ArrayType(elementType=element_type):
            yield from _iter_field_paths(element_type, f"{path}/[]")


def _fields_match_schema(struct_col: Column, schema: StructType) -> Column:
    checks = (
        matches_schema(struct_col[field.name], field.dataType) for field in schema
    )
    return reduce(and_, checks, struct_col.isNotNull())
