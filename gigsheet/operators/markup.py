"""Lenient HTML parser that :mod:`gigsheet.operators.cards` uses to find elements in each page.

Real-world HTML is often malformed, so parsing is permissive. Tag and attribute names are
case-insensitive. An end tag closes every element opened since its start tag, unmatched end tags
are ignored, and remaining elements are closed at the end of the page. A tag truncated by the end
of the page is treated as text. Comments, scripts and styles contribute neither elements nor text.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from html import unescape
from itertools import accumulate
from typing import Any, NamedTuple

from gigsheet.functions.text import WHITE_SPACE

# The HTML elements that never have children.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_TAG_REST = f"{_ATTRIBUTES}>?"
_TRUNCATED_TAG = re.compile(f"</[^>]*+|<[a-zA-Z]{_ATTRIBUTES}")
_MARKUP = re.compile(
    rf"""(<(?:
        /[^>]*+>?
      | (?i:script)(?=[\s/>]){_TAG_REST}(?:[^<]++|<(?!/(?i:script)[\s/>]))*+
      | (?i:style)(?=[\s/>]){_TAG_REST}(?:[^<]++|<(?!/(?i:style)[\s/>]))*+
      | [a-zA-Z]{_TAG_REST}
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])/>\Z""")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TAG_CACHE_SIZE = 4096
_MAX_CACHED_LENGTH = 512

DOCUMENT = -1


class Selector(NamedTuple):
    """Matches elements with one of the space-separated ``tags``, or any tag if ``tags`` is empty.

    A single name in ``classes`` must be among the element's classes. Multiple names must equal its
    full class list, in order. An empty string requires no classes, and None disables the check.
    """

    tags: str = ""
    classes: str | None = None
    id: str | None = None

    def accepts(self, attributes: dict[str, str]) -> bool:
        """Return whether the id and classes match. The tag name is checked by the caller."""
        if self.id is not None and attributes.get("id") != self.id:
            return False
        if self.classes is None:
            return True
        expected = self.classes.split()
        actual = attributes.get("class", "").split()
        return expected[0] in actual if len(expected) == 1 else expected == actual


class Tag(NamedTuple):
    """A parsed markup token. ``attributes`` is None unless it is a start tag."""

    name: str = ""
    opens: bool = False
    closes: bool = False
    attributes: dict[str, str] | None = None
    matches: Sequence[Selector] = ()


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating numeric ones to eight digits.

    Eight digits already exceed the Unicode range, and thousands of digits would raise an error.
    """
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text


class _Cache(dict):
    """Caches ``read`` results for short strings. Scripts and inline images are too large to cache."""

    def __init__(self, read: Callable[[str], Any]):
        self._read = read

    def __missing__(self, text: str) -> Any:
        value = self._read(text)
        if len(text) <= _MAX_CACHED_LENGTH:
            if len(self) == _TAG_CACHE_SIZE:
                self.clear()
            self[text] = value
        return value


def _memoize(read: Callable[[str], Any]) -> Callable[[str], Any]:
    return _Cache(read).__getitem__


def make_tag_parser(selectors: Collection[Selector]) -> Callable[[str], Tag]:
    """Build a tag parser. Results are cached because a site's pages repeat the same few tags."""

    @_memoize
    def get_selectors(name: str) -> set[Selector]:
        return {s for s in selectors if not s.tags or name in s.tags.lower().split()}

    @_memoize
    def parse_tag(markup: str) -> Tag:
        match = _TAG_NAME.match(markup)
        name = match[2].lower() if match else ""
        if name in ("", "script", "style") or not markup.endswith(">"):
            return Tag()
        if match[1]:
            return Tag(name, closes=True)
        rest = markup[match.end() :]
        attributes = {
            k.lower(): _decode_entities(a or b or c)
            for k, a, b, c in _ATTRIBUTE.findall(rest)
        }
        opens = name not in _VOID_TAGS and not _SELF_CLOSING.search(rest[-3:])
        matches = [
            selector for selector in get_selectors(name) if selector.accepts(attributes)
        ]
        return Tag(name, opens, False, attributes, matches)

    return parse_tag


def _render_text(raw: str) -> str:
    decoded = _decode_entities(raw)
    if not raw or decoded.strip(" \t\n\r\f"):
        return decoded
    return "\n" if "\n" in decoded else " "


class Page:
    """An HTML page as a flat list of tags. Elements are identified by their start tag's index.

    Searches only support the selectors that ``parse_tag`` was built with.
    """

    def __init__(self, html: str, parse_tag: Callable[[str], Tag]):
        tokens = _MARKUP.split(html)
        if len(tokens) > 1 and _TRUNCATED_TAG.fullmatch(tokens[-2]):
            tokens[-3:] = ["".join(tokens[-3:])]
        self.tags = list(map(parse_tag, tokens[1::2]))
        self._text_after = tokens[2::2]
        self._found = elements_by_selector = defaultdict(list)
        self._ends = end_positions = {}
        open_stack, open_counts = [], defaultdict(int)
        for position, (name, opens, closes, _, matches) in enumerate(self.tags):
            if opens:
                open_stack.append((position, name))
                open_counts[name] += 1
            elif closes and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    element, closed_name = open_stack.pop()
                    end_positions[element] = position
                    open_counts[closed_name] -= 1
            else:
                end_positions[position] = position
            for selector in matches:
                elements_by_selector[selector].append(position)

    def end(self, element: int) -> int:
        """Return the exclusive upper bound on the positions of the element's descendants."""
        return self._ends.get(element, len(self.tags))

    def find_all(self, selector: Selector, root: int = DOCUMENT) -> list[int]:
        """Return the matching descendants of ``root``, in document order."""
        matches = self._found[selector]
        return matches[
            bisect_right(matches, root) : bisect_left(matches, self.end(root))
        ]

    def find(self, selector: Selector, root: int) -> int | None:
        """Return the first matching descendant of ``root``, or None."""
        matches = self._found[selector]
        index = bisect_right(matches, root)
        return (
            matches[index]
            if index < len(matches) and matches[index] < self.end(root)
            else None
        )

    def children(self, element: int, name: str) -> list[int]:
        """Return the element's direct children with the given tag name, in document order."""
        children = []
        position = element + 1
        end = self.end(element)
        while position < end:
            tag = self.tags[position]
            if tag.name == name and not tag.closes:
                children.append(position)
            position = (self.end(position) if tag.opens else position) + 1
        return children

    def text(self, element: int) -> str:
        """Return the element's trimmed text, collapsing whitespace-only nodes to one character."""
        fragments = map(
            _render_text, filter(None, self._text_after[element : self.end(element)])
        )
        return "".join(fragments).strip(WHITE_SPACE)

    def short_texts(self, elements: list[int], max_length: int) -> list[str | None]:
        """Return each element's :meth:`text`, or None if it exceeds ``max_length``.

        The cost does not depend on nesting depth.
        """
        fragments = [_render_text(fragment or "") for fragment in self._text_after]
        full_text = "".join(fragments)
        offsets = [0, *accumulate(map(len, fragments))]
        non_blank = [
            i for i, fragment in enumerate(fragments) if fragment.strip(WHITE_SPACE)
        ]
        starts = [
            offsets[i + 1] - len(fragments[i].lstrip(WHITE_SPACE)) for i in non_blank
        ]
        stops = [offsets[i] + len(fragments[i].rstrip(WHITE_SPACE)) for i in non_blank]

        def get_short_text(element: int) -> str | None:
            first = bisect_left(non_blank, element)
            last = bisect_left(non_blank, self.end(element)) - 1
            start, stop = (starts[first], stops[last]) if first <= last else (0, 0)
            return full_text[start:stop] if stop - start <= max_length else None

        return list(map(get_short_text, elements))
