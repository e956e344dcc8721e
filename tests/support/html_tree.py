"""A simple, unoptimized reference parser that builds an element tree with ``html.parser``."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

from gigsheet.plans.pages.layouts import LAYOUTS, TICKET_PRICE_PATH

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass
class Element:
    tag: str
    attributes: dict
    content: list = field(default_factory=list)

    def children(self):
        return [child for child in self.content if isinstance(child, Element)]

    def descendants(self):
        for child in self.children():
            yield child
            yield from child.descendants()

    def raw_text(self):
        text = ""
        for child in self.content:
            if isinstance(child, Element):
                text += child.raw_text()
            elif child.strip(" \t\n\r\f"):
                text += child
            else:
                text += "\n" if "\n" in child else " "
        return text

    def matches(self, selector):
        if selector.tags and self.tag not in selector.tags.split():
            return False
        if selector.id and self.attributes.get("id") != selector.id:
            return False
        classes = self.attributes.get("class", "").split()
        return selector.classes in (None, " ".join(classes), *classes)

    def select(self, selector):
        return [element for element in self.descendants() if element.matches(selector)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        if tag not in ("script", "style"):
            self.path[-1].content.append(element)
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].content.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def _value(element, field_spec):
    for selector in field_spec.path:
        if not (matches := element.select(selector)):
            return None
        element = matches[0]
    if field_spec.attribute:
        return element.attributes.get(field_spec.attribute.lower())
    return element.raw_text().strip()


def cards(html, spec):
    """Extract the fields of each card, or return None if the scope element is missing."""
    scopes = parse(html).select(spec.scope) if spec.scope else [parse(html)]
    if not scopes:
        return None
    return [
        {name: _value(card, field_spec) for name, field_spec in spec.fields.items()}
        for card in scopes[0].select(spec.card)
    ]


def ticket_price(html):
    elements = [parse(html)]
    for step in TICKET_PRICE_PATH.split("/")[1:]:
        elements = [
            child
            for parent in elements
            for position, child in enumerate(
                (
                    child
                    for child in parent.children()
                    if child.tag == step.split("[")[0]
                ),
                1,
            )
            if step in (child.tag, f"{child.tag}[{position}]")
        ]
    return elements[0].raw_text().strip() if elements else None


def parse_listing(html, layout):
    """Yield ``(card_pos, fields, missing)`` for each card on a listing page, skipping teasers."""
    parsed_cards = cards(html, LAYOUTS[layout].spec)
    if parsed_cards is None and html:
        yield -1, {}, ["scope"]
    last_show_text = None
    for position, card in enumerate(parsed_cards or []):
        last_show_text = (
            last_show_text if card.get("show_text") is None else card["show_text"]
        )
        parts = [] if last_show_text is None else last_show_text.split("/")
        if len(parts) in (1, 2, 3):
            card |= {"doors": parts[-1], "cost": parts[0] if len(parts) > 1 else None}
        if position > 0 or layout != "listview":
            yield position, card, [
                name for name in LAYOUTS[layout].required if card[name] is None
            ]
