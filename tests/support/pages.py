"""Handwritten synthetic HTML pages. Each listing has one populated card and one empty card."""

_FEED_CARD = "wfea-venue__event status-live city-washington region-dc country-us event__available"
FEED_PAGE = f"""
<article class="{_FEED_CARD}">
  <h2 class="wfea-venue__title wfea-header__title entry-title">Owls</h2>
  <div class="wfea-venue__excerpt excerpt">Fox</div>
  <time class="eaw-time published">Fri Jan 6</time>
  <div class="wfea-venue__door-time door-time">7 pm</div>
  <div class="wfea-venue__prices price">$15</div>
</article>
<article class="{_FEED_CARD}"></article>"""

LISTVIEW_PAGE = """
<article class="list-view-item card event-status-live">Coming soon</article>
<article class="list-view-item card event-status-live">
  <h3 class="h1 event-name headliners">Wren</h3><h2 class="supports">Fox</h2>
  <span class="dates">Fri 06 Jan</span><span class="doors">8 pm</span>
  <span class="price-range">$25.00</span>
</article>
<article class="list-view-item card event-status-live"></article>"""

TIERED_PAGE = """
<div class="col-12 eventWrapper rhpSingleEvent py-4 px-0">
  <h2 class="font1by25 font1By5remMD marginBottom3PX lineHeight12 font1By75RemSM font1By5RemXS
    mt-md-0 mb-md-2">Owls</h2>
  <div class="mb-0 eventMonth singleEventDate text-uppercase">Fri, Jan 06</div>
  <div class="col-12 d-inline-block eventsColor eventCost pt-md-0 mt-md-0 mb-md-2">
    <span class="icon">Tickets</span><span>$20 adv / $23 day of</span>
  </div>
  <div class="d-inline-block eventVenue"><a class="venueLink">Back Room</a></div>
</div>
<div class="col-12 eventWrapper rhpSingleEvent py-4 px-0"></div>"""

TICKET_PAGE = (
    "<html><body><div><div><div><div></div><div><div><div></div><div>"
    "<div></div><div></div><div><div><div><span>$18"
)

_GRID_CARD = (
    '<div class="wpem-event-box-col wpem-col wpem-col-12 wpem-col-md-6 wpem-col-lg-4">'
)


def make_grid_page(*names):
    """Build a grid listing with a populated card for each name, followed by one empty card."""
    cards = (f"""{_GRID_CARD}
          <div class="wpem-event-title">{name}</div>
          <div class="wpem-event-supporting-acts">Friends of {name}</div>
          <div class="wpem-from-date">Fri\n{day}\nJan</div>
          <span class="wpem-event-date-time-text">{day} pm</span>
          <div class="wpem-event-ticket-type"><a href="https://dice.example/{name}">Buy</a></div>
        </div>""" for day, name in enumerate(names, 6))
    return f'<div id="event-listing-view">{"".join(cards)}{_GRID_CARD}</div></div>'
