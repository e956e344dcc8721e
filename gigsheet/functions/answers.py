"""Strict parsing of JSON response bodies from the artist and ticket APIs.

Spark's JSON parser stops after the first value and ignores trailing content. To detect this, each
body is wrapped in an array with a trailing sentinel, which is only reached if the body is exactly
one value. The array and sentinel names are random, so a body cannot inject JSON that closes and
reopens the array.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_RANDOM_SUFFIX = f"_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a lambda, so ``value`` is evaluated once even if referenced repeatedly."""
    return transform(array(value), func)[0]


def _type_mismatch_patterns(
    dtype: DataType, any_type: Collection[str], name: str = ""
) -> Iterator[str]:
    """Yield regexes for non-string values in string fields, which ``from_json`` would accept."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _type_mismatch_patterns(field.dataType, any_type, field.name)
    elif dtype == ArrayType(StringType()):
        yield rf'{name}"\s*+:\s*+\[(?:[\s,]|null|"{_STRING_CONTENT}")*+[^\]]'
    elif isinstance(dtype, ArrayType):
        yield from _type_mismatch_patterns(dtype.elementType, any_type)
    elif dtype == StringType() and name not in any_type:
        yield rf'{name}"\s*+:\s*+[^"n]'


def _parse_typed_value(
    value: Column, dtype: DataType, any_type: Collection[str]
) -> Column:
    """Parse a JSON value with tilde-prefixed strings as ``dtype``, or null on a type mismatch."""
    if isinstance(dtype, StructType):

        def parse_fields(parsed: Column) -> Column:
            def parse_field(name: str) -> Column:
                raw = parsed[f"~{name}"]
                typed = _parse_typed_value(raw, dtype[name].dataType, any_type)
                return coalesce(typed, raw) if name in any_type else typed

            return struct(*(parse_field(name).alias(name) for name in dtype.names))

        raw_schema = ", ".join(f"`~{name}` string" for name in dtype.names)
        return when(
            value.startswith("{"),
            _evaluate_once(from_json(value, raw_schema), parse_fields),
        )
    if isinstance(dtype, ArrayType):
        items = from_json(value, "array<string>")
        return transform(
            items, lambda item: _parse_typed_value(item, dtype.elementType, any_type)
        )
    if dtype == StringType():
        return when(value.startswith("~"), substr(value, lit(2)))
    return value.try_cast(dtype)


def _parse_json_by_level(
    body: Column, dtype: DataType, any_type: Collection[str]
) -> Column:
    prefixed_body = regexp_replace(body, f'"({_STRING_CONTENT}"?)', '"~$1')
    envelope = concat(lit("["), prefixed_body, lit(f',"{_RANDOM_SUFFIX}"]'))

    def unwrap(values: Column) -> Column:
        return when(
            get(values, 1) == _RANDOM_SUFFIX,
            _parse_typed_value(values[0], dtype, any_type),
        )

    return _evaluate_once(
        from_json(envelope, "array<string>", _STRICT_JSON_OPTIONS), unwrap
    )


@cache
def read_body(schema: str, any_type: tuple[str, ...] = ()) -> Column:
    """Parse the ``body`` column with ``schema``; null unless it is exactly one valid JSON object.

    A missing or mistyped field is null without affecting other fields. For duplicate keys, the last
    value is used. String fields listed in ``any_type`` return non-string values as raw JSON.
    ``from_json`` would drop an entire array over one mistyped field, so the few bodies that do not
    match the schema fall back to parsing one nesting level at a time.
    """
    body = col("body")
    dtype = DataType.fromDDL(schema)
    mismatch_pattern = (
        rf'"(?:{"|".join(sorted(set(_type_mismatch_patterns(dtype, any_type))))})'
    )
    # A Unicode-escaped letter in a field name could bypass the mismatch patterns.
    has_escaped_letter = body.contains(r"\u00") & body.rlike(r"\\u00[3-7]")
    use_fast_path = ~body.rlike(mismatch_pattern) & ~has_escaped_letter
    schema_with_sentinel = (
        StructType(list(dtype)).add(_RANDOM_SUFFIX, "boolean").simpleString()
    )
    envelope = from_json(
        concat(
            lit(f'{{"{_RANDOM_SUFFIX}":['),
            body,
            lit(f',{{"{_RANDOM_SUFFIX}":true}}]}}'),
        ),
        f"{_RANDOM_SUFFIX} array<{schema_with_sentinel}>, misfit string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            get(parsed[_RANDOM_SUFFIX], 1)[_RANDOM_SUFFIX] & parsed["misfit"].isNull()
        )
        return when(is_valid, parsed[_RANDOM_SUFFIX][0].dropFields(_RANDOM_SUFFIX))

    fast_path_result = when(use_fast_path, _evaluate_once(envelope, unwrap))
    return coalesce(fast_path_result, _parse_json_by_level(body, dtype, any_type))
