"""Strict parsing of XML documents stored in a column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_xml,
    get,
    lit,
    regexp_replace,
    when,
)

from fleetlens.functions.columns import ColumnLike, as_column, bind_once

_PROLOG_PATTERN = r"\A\x{FEFF}?(?:<\?xml\s[^>]*\?>)?(?:\s*<!DOCTYPE\s[^>\[]*>)?"
_NON_CHARACTER_PATTERN = r"[\x{FFFE}-\x{FFFF}]"
_MARKUP_PATTERN = (
    r"""(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|<(?:[^>"']++|"[^"]*"|'[^']*')*+>"""
)


def parse_document(xml: ColumnLike, root: str, fields: str) -> Column:
    """Parse a document into ``struct<fields>``, preserving whitespace in its values.

    Returns null unless the XML is well-formed and its single root element is ``root``.
    ``from_xml`` alone stops at the root's end tag and ignores its name, so the document is wrapped
    in an envelope element to detect any content outside the root.
    """
    schema = (
        f"{root} array<struct<{fields}>>, "
        "xs_any array<string>, _VALUE array<string>, malformed string"
    )
    options = {
        "ignoreSurroundingSpaces": "false",
        "columnNameOfCorruptRecord": "malformed",
    }
    wrapped_xml = concat(
        regexp_replace(xml, _PROLOG_PATTERN, "<envelope>"), lit("</envelope>")
    )

    def extract_root(envelope: Column) -> Column:
        has_single_root = (array_size(envelope[root]) == 1) & envelope[
            "xs_any"
        ].isNull()
        parsed_cleanly = envelope["malformed"].isNull() & envelope["_VALUE"].isNull()
        is_well_formed = (
            has_single_root & parsed_cleanly & ~_has_forbidden_text(as_column(xml))
        )
        return when(is_well_formed, get(envelope[root], 0))

    return bind_once(from_xml(wrapped_xml, schema, options), extract_root)


def _has_forbidden_text(xml: Column) -> Column:
    """Detect the two errors ``from_xml`` misses: noncharacters and an unmatched ``]]>``."""
    has_unmatched_cdata_end = xml.contains("]]>") & regexp_replace(
        xml, _MARKUP_PATTERN, " "
    ).contains("]]>")
    return xml.rlike(_NON_CHARACTER_PATTERN) | has_unmatched_cdata_end


def build_text_pattern(special_chars: str, unless: str) -> str:
    """Build a regex matching valid XML text that a parser would leave unchanged.

    ``special_chars`` are allowed only where the ``unless`` pattern matches. Other common characters
    are listed individually so that Java compiles them to a lookup table; a character class with
    several ranges is ten times slower on a busy executor.
    """
    code_points = (
        code
        for code in (*b"\t\n", *range(0x20, 0x100))
        if chr(code) not in special_chars
    )
    common_pattern = "[" + "".join(rf"\x{code:02x}" for code in code_points) + "]*"
    rare_pattern = r"[\x{100}-\x{FFFD}]|[\x{10000}-\x{10FFFF}]"
    return f"{common_pattern}(?:(?:{unless}|{rare_pattern}){common_pattern})*+"
