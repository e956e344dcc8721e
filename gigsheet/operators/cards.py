"""Column functions that extract repeated cards, their fields and individual text values from HTML.

Spark's XML functions reject real-world pages, so parsing runs in Python on Arrow batches. Each
page is parsed once, and only the extracted strings are returned to the JVM.
"""

import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gigsheet.operators import markup
from gigsheet.operators.markup import DOCUMENT, Page, Selector, make_tag_parser

# Pickle these modules by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_MAX_RESULT_ROWS = 128
_MAX_RESULT_BYTES = 1 << 20


class Field(NamedTuple):
    """Text or an attribute to extract from a card, using the first match at each ``path`` step."""

    path: tuple[Selector, ...] = ()
    attribute: str | None = None


class CardSpec(NamedTuple):
    """The cards and fields to extract, optionally restricted to the first match of ``scope``."""

    card: Selector
    fields: Mapping[str, Field]
    scope: Selector | None = None


def text_field(tags: str, classes: str | None = None) -> Field:
    """Build a field that extracts the text of the card's first matching descendant."""
    return Field((Selector(tags, classes),))


def collect_selectors(*specs: CardSpec) -> set[Selector]:
    """Return all selectors used by the given specs."""
    field_selectors = {
        step for spec in specs for field in spec.fields.values() for step in field.path
    }
    return field_selectors | {
        selector for spec in specs for selector in (spec.card, spec.scope) if selector
    }


def _extract_field_value(page: Page, element: int, field: Field) -> str | None:
    for selector in field.path:
        element = page.find(selector, element)
        if element is None:
            return None
    if field.attribute:
        return page.tags[element].attributes.get(field.attribute.lower())
    return page.text(element)


def read_cards(page: Page, spec: CardSpec) -> list[dict[str, str | None]] | None:
    """Return the fields of every card on a page, or None if the scope is not found."""
    scope = page.find(spec.scope, DOCUMENT) if spec.scope else DOCUMENT
    if scope is None:
        return None
    return [
        {
            name: _extract_field_value(page, card, field)
            for name, field in spec.fields.items()
        }
        for card in page.find_all(spec.card, scope)
    ]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    HTML pages fill Spark's default 64 MB batches, and a worker holds one batch in memory while
    receiving the next. The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, _BATCH_BYTES)


def _size(value: Any) -> int:
    """Estimate the in-memory size of a result in bytes, including nested objects."""
    if isinstance(value, dict):
        return sys.getsizeof(value) + sum(map(_size, value.values()))
    if isinstance(value, (list, tuple)):
        return sys.getsizeof(value) + sum(map(_size, value))
    return sys.getsizeof(value)


def _chunk_results(results: Iterable[Any]) -> Iterator[list]:
    """Yield results in chunks, flushing at the row limit or byte limit, whichever comes first.

    Small pages can produce large results, because each unclosed field includes all text after it.
    """
    chunk, n_bytes = [], 0
    for result in results:
        chunk.append(result)
        n_bytes += _size(result)
        if len(chunk) == _MAX_RESULT_ROWS or n_bytes >= _MAX_RESULT_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def apply_row_udf(
    func: Callable[..., Any], result_type: DataType, *cols: Column
) -> Column:
    """Apply ``func(*cols)`` to each row in an Arrow UDF, with plain Python inputs and outputs.

    Converting a whole batch of pages to Python objects would multiply its memory footprint, so
    rows are decoded one at a time and results are returned in small chunks. A small Arrow batch
    size is set on the active session if none is configured. A column does not know which session
    will execute it, so transforms call :func:`limit_arrow_batch_size` with their input's session.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(result_type)

    def read_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else [batch]
            results = (func(*(value.as_py() for value in row)) for row in zip(*arrays))
            for chunk in _chunk_results(results):
                yield pa.array(chunk, arrow_type)

    return arrow_udf(read_batches, result_type)(*cols)


def apply_page_udf(
    func: Callable[..., Any],
    selectors: Collection[Selector],
    result_type: DataType,
    html: Column,
    *cols: Column,
) -> Column:
    """Parse each row's HTML and apply ``func(page, *cols)``.

    Null HTML is treated as an empty page, and invalid UTF-8 is replaced with U+FFFD.
    """
    parse_tag = None

    def process_html(text: str | None, *values: Any) -> Any:
        nonlocal parse_tag
        parse_tag = parse_tag or make_tag_parser(selectors)
        return func(Page(text or "", parse_tag), *values)

    return apply_row_udf(process_html, result_type, make_valid_utf8(html), *cols)


def build_cards_schema(field_names: Iterable[str]) -> ArrayType:
    """Build the schema for an array of card structs with the given string fields."""
    return ArrayType(
        StructType([StructField(name, StringType()) for name in field_names])
    )


def extract_cards(html: Column, spec: CardSpec) -> Column:
    """Extract the page's cards as an array of structs, or null if the scope is not found."""
    return apply_page_udf(
        lambda page: read_cards(page, spec),
        collect_selectors(spec),
        build_cards_schema(spec.fields),
        html,
    )


def extract_cards_by_spec(
    html: Column, specs: Mapping[str, CardSpec], only: Collection[str] | None = None
) -> Column:
    """Return a map from each spec name to its :func:`extract_cards` result, in a single pass.

    The struct schema is the union of all specs' fields, with nulls for fields a spec does not
    define. ``only`` selects the specs to extract; the rest are omitted from the map without
    changing its schema.
    """
    selected_specs = specs if only is None else {name: specs[name] for name in only}

    def extract(page: Page) -> list[tuple]:
        return [(name, read_cards(page, spec)) for name, spec in selected_specs.items()]

    field_names = dict.fromkeys(name for spec in specs.values() for name in spec.fields)
    result_type = MapType(StringType(), build_cards_schema(field_names))
    return apply_page_udf(
        extract, collect_selectors(*selected_specs.values()), result_type, html
    )


def extract_text_at_path(html: Column, path: str) -> Column:
    """Extract the text of the first element at a direct-child path like ``/html/body/div[2]``."""
    steps = []
    for step in path.lower().strip("/").split("/"):
        tag, _, nth = step.rstrip("]").partition("[")
        steps.append((tag, slice(int(nth) - 1, int(nth)) if nth else slice(None)))

    def extract(page: Page) -> str | None:
        matches = [DOCUMENT]
        for tag, child_slice in steps:
            matches = [
                child
                for parent in matches
                for child in page.children(parent, tag)[child_slice]
            ]
        return page.text(matches[0]) if matches else None

    return apply_page_udf(extract, (), StringType(), html)
