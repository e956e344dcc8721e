"""Show selectors for each venue site layout. Class lists are matched verbatim, so order matters."""

from typing import NamedTuple

from gigsheet.operators.cards import CardSpec, Field, text_field
from gigsheet.operators.markup import Selector


class Layout(NamedTuple):
    """A site's card spec, required show fields and number of leading teaser cards."""

    spec: CardSpec
    required: tuple[str, ...]
    teasers: int = 0


FEED = Layout(
    CardSpec(
        card=Selector(
            "article",
            "wfea-venue__event status-live city-washington region-dc country-us event__available",
        ),
        fields={
            "name": text_field(
                "h2", "wfea-venue__title wfea-header__title entry-title"
            ),
            "openers": text_field("div", "wfea-venue__excerpt excerpt"),
            "date": text_field("time", "eaw-time published"),
            "doors": text_field("div", "wfea-venue__door-time door-time"),
            "cost": text_field("div", "wfea-venue__prices price"),
        },
    ),
    required=("name", "date", "doors"),
)

LISTVIEW = Layout(
    CardSpec(
        card=Selector("article", "list-view-item card event-status-live"),
        fields={
            "name": text_field("h3", "h1 event-name headliners"),
            "openers": text_field("h2", "supports"),
            "date": text_field("span", "dates"),
            "doors": text_field("span", "doors"),
            "cost": text_field("span", "price-range"),
        },
    ),
    required=("name", "date", "doors"),
    teasers=1,
)

SCHEDULE = Layout(
    CardSpec(
        card=Selector("div", "show-details"),
        fields={
            "name": text_field("h1", "headline"),
            "openers": text_field("h2", "support"),
            "date": text_field("h2", "date"),
            "show_text": text_field("p", "show-text"),
        },
    ),
    required=("name",),
)

GRID = Layout(
    CardSpec(
        scope=Selector(id="event-listing-view"),
        card=Selector(
            "div", "wpem-event-box-col wpem-col wpem-col-12 wpem-col-md-6 wpem-col-lg-4"
        ),
        fields={
            "name": text_field("div", "wpem-event-title"),
            "openers": text_field("div", "wpem-event-supporting-acts"),
            "date": text_field("div", "wpem-from-date"),
            "doors": text_field("span", "wpem-event-date-time-text"),
            "ticket_url": Field(
                (Selector("div", "wpem-event-ticket-type"), Selector("a")), "href"
            ),
        },
    ),
    required=("name", "date", "ticket_url"),
)

_TIERED_NAME_CLASSES = (
    "font1by25 font1By5remMD marginBottom3PX lineHeight12 font1By75RemSM font1By5RemXS"
    " mt-md-0 mb-md-2"
)
_TIERED_COST_CLASSES = (
    "col-12 d-inline-block eventsColor eventCost pt-md-0 mt-md-0 mb-md-2"
)
_TIERED_ROOM_CLASSES = "d-inline-block eventVenue"

TIERED = Layout(
    CardSpec(
        card=Selector("div", "col-12 eventWrapper rhpSingleEvent py-4 px-0"),
        fields={
            "name": text_field("h2", _TIERED_NAME_CLASSES),
            "date": text_field("div", "mb-0 eventMonth singleEventDate text-uppercase"),
            "cost": Field(
                (Selector("div", _TIERED_COST_CLASSES), Selector("span", ""))
            ),
            "location": Field(
                (Selector("div", _TIERED_ROOM_CLASSES), Selector("a", "venueLink"))
            ),
        },
    ),
    required=("name", "date", "location"),
)

LAYOUTS = {
    "feed": FEED,
    "listview": LISTVIEW,
    "schedule": SCHEDULE,
    "grid": GRID,
    "tiered": TIERED,
}
SPECS = {name: layout.spec for name, layout in LAYOUTS.items()}
FIELD_NAMES = tuple(
    dict.fromkeys(name for spec in SPECS.values() for name in spec.fields)
)

# Grid cards link to a ticket page. URLs containing this marker have a price at this XPath.
PRICED_LINK_MARKER = "dice"
TICKET_PRICE_PATH = "/html/body/div[1]/div/div/div[2]/div[1]/div[2]/div[3]/div/div/span"
