"""DOM-based XML helpers used to independently verify the library's XML parsing."""

import re
from datetime import datetime
from xml.dom.minidom import Element, parseString
from xml.parsers.expat import ExpatError


def parse(xml: str | None) -> Element | None:
    try:
        return parseString(xml or "").documentElement
    except ExpatError:
        return None


def children(parent: Element | None, *path: str) -> list[Element]:
    """Return the elements matching a path of local names, where ``*`` matches any name."""
    matches = [] if parent is None else [parent]
    for name in path:
        elements = (
            child for node in matches for child in node.childNodes if child.localName
        )
        matches = [element for element in elements if name in ("*", element.localName)]
    return matches


def descendants(parent: Element | None, name: str) -> list[Element]:
    return [] if parent is None else list(parent.getElementsByTagNameNS("*", name))


def first(elements: list[Element]) -> Element | None:
    return elements[0] if elements else None


def attribute(element: Element | None, name: str) -> str | None:
    has_attribute = element is not None and element.hasAttribute(name)
    return element.getAttribute(name) if has_attribute else None


def content(element: Element | None) -> str | None:
    nodes = [] if element is None else element.childNodes
    text_node_types = (Element.TEXT_NODE, Element.CDATA_SECTION_NODE)
    return (
        "".join(node.data for node in nodes if node.nodeType in text_node_types) or None
    )


def parse_integer(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text or "") else None


class Event:
    """Wrapper for reading the fields of an ``<event>`` element."""

    def __init__(self, element: Element):
        self.element = element
        self.name = attribute(element, "name")
        timestamp = attribute(element, "timestamp")
        self.time = (
            datetime.fromisoformat(timestamp).replace(tzinfo=None)
            if timestamp
            else None
        )

    def part(self, kind: str, name: str, child_tag: str = "value") -> Element | None:
        fields = [
            f for f in children(self.element, kind) if attribute(f, "name") == name
        ]
        return first(children(first(fields), child_tag))

    def text(self, kind: str, name: str, child_tag: str = "value") -> str | None:
        return content(self.part(kind, name, child_tag))

    def number(self, kind: str, name: str) -> int | None:
        return parse_integer(self.text(kind, name))

    def activity(self) -> str | None:
        text = self.text("action", "attach_activity_id") or ""
        return text[:36] if len(text) >= 36 else None
