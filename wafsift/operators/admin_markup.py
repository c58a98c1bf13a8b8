"""HTML parsing for downloaded admin pages, called once per page within Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape
from xml.etree.ElementTree import Element, TreeBuilder

# Markup that identifies an active site and its link buttons on the admin page.
ACTIVE_ICON_CLASS = "fa fa-circle blink"
STATE_CLASS = "hidden"
ACTIVE_STATE = "1"
BUTTON_CLASS = "btn btn-default btn-xs"
LINK_OPENING, LINK_CLOSING = "window.open('", "')"
MEMBER_AREA, CRM = "MA", "CRM"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_VALUE = r""" "[^"]*+" | '[^']*+' | [^\s>]*+ """
_ATTRIBUTE = re.compile(rf"([^\s/=]++) (?: \s*=\s* ({_VALUE}) )?", re.VERBOSE)
_TEXT_THEN_TAG = re.compile(
    rf"""
    ( (?: [^<]++ | <(?![a-z/!?]) )*+ )                          # text
    (?: <!--.*?(?:-->|\Z)                                       # a comment,
      | <(script|style)(?=[\s>]).*?(?:</\2\s*>|\Z)              # code,
      | <(/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*(?:{_VALUE}) )*+) >?    # a tag
      | <[^>]*+>? | \Z )                                        # or a declaration
    """,
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)


def _parse_html(html: str) -> Element:
    """Parse HTML into an element tree, closing any unclosed tags. Attributes stay unparsed."""
    builder, open_tags = TreeBuilder(), []
    root = builder.start("page", {})
    for text, _, slash, tag, attributes in _TEXT_THEN_TAG.findall(html):
        if text:
            builder.data(text)
        tag = tag.lower()
        if tag == "tr" and not slash:
            # A new <tr> implicitly closes the previous row, unless it is in a nested table.
            should_close = (
                next((t for t in reversed(open_tags) if t in ("tr", "table")), None)
                == "tr"
            )
        else:
            should_close = slash and tag in open_tags
        while should_close:
            should_close = builder.end(open_tags.pop()).tag != tag
        if tag and not slash and tag not in _VOID_TAGS:
            builder.start(tag, {"attributes": attributes})
            open_tags.append(tag)
    builder.end("page")
    return root


def _get_attribute(element: Element, name: str) -> str:
    for attr_name, value in _ATTRIBUTE.findall(element.get("attributes", "")):
        if attr_name.lower() == name:
            return unescape(value[1:-1] if value.startswith(("'", '"')) else value)
    return ""


def _get_classes(element: Element) -> list[str]:
    return _get_attribute(element, "class").split()


def _get_text(element: Element) -> str:
    return unescape("".join(element.itertext())).strip()


def _find_first(
    parent: Element, tag: str, predicate: Callable[[Element], bool]
) -> Element:
    """Return the first matching `tag` in `parent`, or an empty placeholder so lookups can chain."""
    return next(filter(predicate, parent.iter(tag)), Element("absent"))


def _is_active(row: Element) -> bool:
    icon = _find_first(
        row, "i", lambda icon: _get_classes(icon) == ACTIVE_ICON_CLASS.split()
    )
    return (
        _get_text(
            _find_first(icon, "span", lambda span: STATE_CLASS in _get_classes(span))
        )
        == ACTIVE_STATE
    )


def _extract_link(row: Element, link_type: str) -> str | None:
    def is_link_button(button: Element) -> bool:
        return (
            _get_text(button) == link_type
            and _get_classes(button) == BUTTON_CLASS.split()
        )

    onclick = _get_attribute(_find_first(row, "button", is_link_button), "onclick")
    _, separator, rest = onclick.partition(LINK_OPENING)
    return rest.partition(LINK_CLOSING)[0] if separator else None


def extract_active_links(html: str | None) -> list[tuple[str, str]]:
    """Return the distinct (link type, link) pairs from the page's active rows, sorted."""
    active_rows = filter(_is_active, _parse_html(html or "").iter("tr"))
    links = {
        (link_type, _extract_link(row, link_type))
        for row in active_rows
        for link_type in (MEMBER_AREA, CRM)
    }
    return sorted((link_type, link) for link_type, link in links if link is not None)
