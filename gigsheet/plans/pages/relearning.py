"""Infers new selectors for sites where a redesign has broken show extraction.

Shows stay listed for weeks, so the first pages after a redesign still contain names, dates and
prices extracted from earlier pages. A field whose selector no longer matches is assigned the
selector that matches the most known values. The card selector is then the one that best encloses
exactly one name together with the other fields. A site may have had several designs, which are
identified by the selector path of the known names.
"""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    element_at,
    explode,
    format_string,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import DataType

from gigsheet.operators.cards import (
    CardSpec,
    Field,
    build_cards_schema,
    limit_arrow_batch_size,
    apply_page_udf,
    apply_row_udf,
    read_cards,
    collect_selectors,
)
from gigsheet.operators.grouping import latest_per_key
from gigsheet.operators.joins import lookup
from gigsheet.operators.markup import Page, Selector, make_tag_parser
from gigsheet.operators.sieve import prefiltered_lookup
from gigsheet.plans.pages.layouts import FIELD_NAMES, SPECS
from gigsheet.plans.pages.shows import (
    extract_complete_shows,
    explode_cards,
    is_complete,
    read_parsed_pages,
    split_show_text,
)
from gigsheet.plans.pages.ticket_prices import ticket_page_prices, with_ticket_prices
from gigsheet.sources.commits import publish_table
from gigsheet.sources.scratch import materialize, resolve_output_folder, scratch_tables
from gigsheet.sources.tables import read_table

MIN_KNOWN_TEXTS = 2

_DESIGN_KEY = ["venue_id", "design"]
_SELECTOR_SCHEMA = "struct<tags: string, classes: string>"
_ELEMENTS_SCHEMA = f"""
    array<struct<
        element: int, last_inside: int, depth: int, path: array<{_SELECTOR_SCHEMA}>,
        text: string, href: string, old_field: string>>
"""


def find_broken_pages(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the pages of supported layouts that produced no shows, including their HTML."""
    show_counts = cards.groupBy("page_id", "venue_id", "venue", "layout").agg(
        count_if(is_complete()).alias("n_shows")
    )
    broken = materialize(show_counts.filter("n_shows = 0").drop("n_shows"))
    with_html = prefiltered_lookup(
        pages.select("page_id", "html"), broken, "page_id", "inner"
    )
    return with_html.dropDuplicates(["page_id"])


def extract_page_elements(
    pages: DataFrame, shows: DataFrame | None = None
) -> DataFrame:
    """Return one row per element, with its selector ``path`` and its field under the old selectors.

    An element without classes is selected through its nearest ancestor with classes. ``text`` is
    null if it is longer than every value in the venue's known ``shows``, since it cannot match any.
    """
    limit_arrow_batch_size(pages.sparkSession)
    max_length = lit(0)
    if shows is not None:
        longest = F.max(greatest(*map(length, FIELD_NAMES))).alias("max_length")
        pages = lookup(pages, shows.groupBy("venue_id").agg(longest), "venue_id")
        max_length = zeroifnull("max_length")

    def build_element_rows(page: Page, layout: str, max_length: int) -> list[tuple]:
        fields = SPECS[layout].fields
        old_fields = {
            e: name
            for name, field in fields.items()
            for e in page.find_all(field.path[0])
        }
        elements = page.find_all(Selector())
        rows = []
        ancestors = []
        for element, text in zip(elements, page.short_texts(elements, max_length)):
            tag = page.tags[element]
            end = max(page.end(element), element + 1)
            while ancestors and ancestors[-1][0] <= element:
                ancestors.pop()
            selector = (tag.name, " ".join(tag.attributes.get("class", "").split()))
            prefix = ancestors[-1][1] if ancestors and not selector[1] else []
            position = (
                element,
                elements[bisect_left(elements, end) - 1],
                len(ancestors),
            )
            values = (text, tag.attributes.get("href"), old_fields.get(element))
            rows.append((*position, [*prefix, selector], *values))
            ancestors.append((end, [selector] if selector[1] else prefix))
        return rows

    selectors = {Selector(), *collect_selectors(*SPECS.values())}
    result_type = DataType.fromDDL(_ELEMENTS_SCHEMA)
    elements = apply_page_udf(
        build_element_rows,
        selectors,
        result_type,
        col("html"),
        col("layout"),
        max_length,
    )
    return pages.select("venue_id", "layout", "page_id", inline(elements))


def with_designs(elements: DataFrame, shows: DataFrame) -> DataFrame:
    """Add ``design``, a hash of the selector path matching the most known names on each page."""
    names = (
        shows.select("venue_id", col("name").alias("text"))
        .filter("text != ''")
        .distinct()
    )
    paths = (
        lookup(elements.filter(isnotnull("text")), names, ["venue_id", "text"], "semi")
        .groupBy("page_id", "path")
        .agg(count("*").alias("n_known"), F.max(-col("depth")).alias("height"))
    )
    best_paths = latest_per_key(paths, ["page_id"], "n_known", "height", "path")
    designs = best_paths.select("page_id", xxhash64("path").alias("design"))
    return elements.join(designs, "page_id", "left").fillna({"design": 0})


def learn_fields(elements: DataFrame, shows: DataFrame) -> DataFrame:
    """Infer a ``path`` and ``attribute`` per design for fields whose old selector has no match."""
    known_values = shows.unpivot("venue_id", list(FIELD_NAMES), "field", "value")
    attribute_map = create_map(lit(""), "text", lit("href"), "href")
    element_values = (
        elements.select("*", explode(attribute_map).alias("attribute", "value"))
        .filter(col("value") != "")
        .groupBy(*_DESIGN_KEY, "path", "attribute", "value")
        .agg(F.max("depth").alias("depth"))
    )
    # Break ties by preferring a selector with its own classes, then the most deeply nested.
    candidates = (
        lookup(known_values.distinct(), element_values, ["venue_id", "value"], "inner")
        .groupBy(*_DESIGN_KEY, "path", "attribute", "field")
        .agg(count("*").alias("n_known"), F.max("depth").alias("depth"))
        .withColumn("is_direct", size("path") == 1)
        .filter(col("n_known") >= MIN_KNOWN_TEXTS)
    )
    best_per_selector = latest_per_key(
        candidates, [*_DESIGN_KEY, "path", "attribute"], "n_known", "field"
    )
    best_per_field = latest_per_key(
        best_per_selector,
        [*_DESIGN_KEY, "field"],
        "n_known",
        "is_direct",
        "depth",
        "path",
    )
    unchanged_fields = elements.select(
        *_DESIGN_KEY, col("old_field").alias("field")
    ).distinct()
    return best_per_field.join(
        unchanged_fields, [*_DESIGN_KEY, "field"], "anti"
    ).select(*_DESIGN_KEY, "field", "path", "attribute")


def _is_old_card_variant(card: Column) -> Column:
    """Check whether a selector only reorders or extends the old one, e.g. with a sold-out class."""
    old_class_attr = coalesce(
        *(
            when(col("layout") == name, spec.card.classes)
            for name, spec in SPECS.items()
        )
    )
    classes = split(card["classes"], " ")
    old_classes = split(old_class_attr, " ")
    is_similar = size(array_except(classes, old_classes)) <= 1
    return (
        (card["classes"] != old_class_attr)
        & array_contains(classes, old_classes[0])
        & is_similar
    )


def learn_cards(elements: DataFrame, fields: DataFrame) -> DataFrame:
    """Infer, per design, the ``card`` selector enclosing the most fields and exactly one name."""
    field = coalesce("field", "old_field")
    window = Window.partitionBy("page_id").orderBy("element")
    running_counts = array(
        *(count_if(field == name).over(window) for name in FIELD_NAMES)
    )
    with_counts = lookup(elements, fields, [*_DESIGN_KEY, "path"]).withColumn(
        "before", running_counts
    )
    with_counts = with_counts.dropDuplicates(["page_id", "element"])
    end_counts = with_counts.selectExpr(
        "page_id", "element AS last_inside", "before AS after"
    )
    # Count the fields among an element's descendants by subtracting two running counts.
    descendant_counts = zip_with(
        "after", "before", lambda after, before: after - before
    )
    scores = (
        with_counts.join(end_counts, ["page_id", "last_inside"])
        .withColumn("n_fields", size(array_remove(descendant_counts, 0)))
        .filter(
            (descendant_counts[FIELD_NAMES.index("name")] == 1) & (col("n_fields") > 1)
        )
        .groupBy(*_DESIGN_KEY, "layout", element_at("path", -1).alias("card"))
        .agg(F.sum("n_fields").alias("score"), F.max("depth").alias("depth"))
    )
    best_cards = latest_per_key(scores, _DESIGN_KEY, "score", "depth", "card")
    return best_cards.filter(~_is_old_card_variant(col("card"))).select(
        *_DESIGN_KEY, "card"
    )


def learn_selectors(elements: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the ``card`` selector and the relearned ``fields`` for each venue and design."""
    relearned_fields = fields.groupBy(*_DESIGN_KEY).agg(
        sort_array(collect_list(struct("field", "path", "attribute"))).alias("fields")
    )
    selectors = learn_cards(elements, fields).join(
        relearned_fields, _DESIGN_KEY, "left"
    )
    return selectors.withColumn("fields", coalesce("fields", array()))


def reextract_shows(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Re-extract shows by trying each of the venue's learned designs with the layout's rules."""
    limit_arrow_batch_size(pages.sparkSession)

    def parse_cards(
        html: str, layout: str, card: dict, relearned_fields: list[dict]
    ) -> list:
        fields = dict(SPECS[layout].fields)
        for override in relearned_fields:
            path = tuple(Selector(**step) for step in override["path"])
            fields[override["field"]] = Field(path, override["attribute"])
        spec = CardSpec(Selector(**card), fields, SPECS[layout].scope)
        page = Page(html, make_tag_parser(collect_selectors(spec)))
        scoped_cards = read_cards(page, spec)
        return (
            read_cards(page, spec._replace(scope=None))
            if scoped_cards is None
            else scoped_cards
        )

    udf_args = [make_valid_utf8("html"), *map(col, ("layout", "card", "fields"))]
    parsed = lookup(pages, selectors, "venue_id", "inner").select(
        *("page_id", "venue_id", "venue", "layout", "design"),
        format_string("%s[%s]", "card.tags", "card.classes").alias("card_selector"),
        col("fields.field").alias("relearned_fields"),
        apply_row_udf(parse_cards, build_cards_schema(FIELD_NAMES), *udf_args).alias(
            "cards"
        ),
    )
    n_values = sum(size(array_compact(col("cards")[name])) for name in FIELD_NAMES)
    most_complete = latest_per_key(
        parsed.withColumn("n_values", n_values), ["page_id"], "n_values", "design"
    )
    return extract_complete_shows(split_show_text(explode_cards(most_complete))).select(
        *(
            "page_id",
            "card_pos",
            "venue_id",
            "layout",
            "card_selector",
            "relearned_fields",
        ),
        *("name", "openers", "date", "doors", "cost", "location", "ticket_url"),
    )


def selector_relearn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover shows from redesigned sites and add prices from their ticket pages.

    Writes ``learned_selectors``, and ``unreadable_pages`` for pages that still produce no shows.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    with scratch_tables() as materialize_temp:
        cards = materialize_temp(
            explode_cards(read_parsed_pages(spark, data_dir).filter("status = 'ok'"))
        )
        pages = materialize_temp(
            find_broken_pages(read_table(spark, data_dir, "listing_pages"), cards)
        )
        venues = pages.select("venue_id").distinct()
        known_shows = lookup(cards.filter(is_complete()), venues, "venue_id", "semi")
        elements = materialize_temp(
            with_designs(
                materialize_temp(extract_page_elements(pages, known_shows)), known_shows
            )
        )
        learned = learn_selectors(
            elements, materialize_temp(learn_fields(elements, known_shows))
        )
        selectors = publish_table(learned, f"{output_dir}/learned_selectors")
        shows = materialize(reextract_shows(pages, selectors))
        unreadable = pages.drop("html").join(shows, "page_id", "anti")
        publish_table(unreadable, f"{output_dir}/unreadable_pages")
    return with_ticket_prices(shows, ticket_page_prices(spark, data_dir))
