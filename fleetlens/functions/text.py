"""String expressions for statement extraction, number parsing, concatenation and escaping."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    concat,
    greatest,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
)

from fleetlens.functions.columns import ColumnLike, as_column

PLAIN_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_SUPPLEMENTARY_CHAR_PATTERN = r"([\x{10000}-\x{10FFFF}])"

# Reserved XML/HTML characters and their entities. The ampersand is first to avoid double escaping.
_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))


def statement_text(
    batch: ColumnLike = "sql_text",
    start_offset: ColumnLike = "start_offset",
    end_offset: ColumnLike = "end_offset",
) -> Column:
    """Extract a statement from a batch by the byte offsets of its first and last UTF-16 code units.

    An end offset of -1 means the end of the batch. Spark indexes by code point, so supplementary
    characters (two code units each) are duplicated before slicing and collapsed afterwards.
    """
    start_index = shiftright(start_offset, 1)
    end_index = shiftright(end_offset, 1)
    expanded_text = regexp_replace(batch, _SUPPLEMENTARY_CHAR_PATTERN, "$1$1")
    length = when(end_index < 0, 2**31 - 1).otherwise(
        greatest(end_index - start_index + 1, lit(0))
    )
    statement = when(
        end_index.isNotNull(), F.substring(expanded_text, start_index + 1, length)
    )
    return regexp_replace(statement, _SUPPLEMENTARY_CHAR_PATTERN + r"\1", "$1")


def regexp_extract_or_null(text: ColumnLike, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, returning null instead of an empty string.

    ``try_cast`` propagates nulls cheaply but builds an exception for every empty string.
    """
    return nullif(regexp_extract(text, pattern, group), lit(""))


def plain_number(text: ColumnLike) -> Column:
    """Parse a plain decimal such as `` -1.5``; null for anything else, like ``1,5`` or ``1e3``."""
    return regexp_extract_or_null(text, rf"\A *({PLAIN_NUMBER_PATTERN}) *\z").try_cast(
        "double"
    )


def leading_percentage(text: ColumnLike) -> Column:
    """Parse the leading percentage of a string such as ``41% of all cores``; null if absent."""
    return regexp_extract_or_null(text, rf"\A *({PLAIN_NUMBER_PATTERN}) *%").try_cast(
        "double"
    )


def contains_ignore_case(text: ColumnLike, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring`` (no wildcards), ignoring case."""
    return lower(text).contains(substring.lower())


def count_occurrences(text: ColumnLike, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring`` in ``text``, ignoring case."""
    return regexp_count(lower(text), lit(re.escape(substring.lower())))


def contains_in_order(text: ColumnLike, substrings: Sequence[str]) -> Column:
    """Check whether ``text`` contains all ``substrings`` in order, ignoring case.

    Atomic groups prevent backtracking, so long strings are scanned only once.
    """
    pattern = "".join(
        f"(?>.*?{re.escape(substring.lower())})" for substring in substrings
    )
    return lower(text).rlike(rf"(?s)\A{pattern}")


def isin_ignore_case(text: ColumnLike, names: Sequence[str]) -> Column:
    """Check whether ``text`` equals one of ``names``, ignoring case."""
    return lower(text).isin([name.lower() for name in names])


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns; null if any column is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def qualified_name(
    schema: ColumnLike = "schema_name", name: ColumnLike = "object_name"
) -> Column:
    """Build an unquoted ``schema.name`` string."""
    return concat(schema, lit("."), name)


def quote_name(name: ColumnLike) -> Column:
    """Quote an identifier with square brackets for safe use in T-SQL."""
    return concat_text("[", replace(name, lit("]"), lit("]]")), "]")


def identifier(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats it literally."""
    return f"`{name.replace('`', '``')}`"


def to_lossless_string(*values: ColumnLike) -> Column:
    """Serialize values of any type to JSON so that distinct values yield distinct strings."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = {
        "timestampFormat": f"{timestamp_format}XXX",
        "timestampNTZFormat": timestamp_format,
    }
    return to_json(struct(*values), options)


def path_basename(path: ColumnLike) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def concat_sorted_distinct(values: ColumnLike, separator: str) -> Column:
    """Aggregate a group's distinct values in code point order, joined by ``separator``."""
    return array_join(sort_array(collect_set(values)), separator)


def escape_markup(text: ColumnLike) -> Column:
    """Escape text for use in an XML or HTML element or a double-quoted attribute."""
    text = as_column(text)
    for character, entity in _ENTITIES:
        text = replace(text, lit(character), lit(entity))
    return text


def unescape_markup(text: ColumnLike) -> Column:
    """Reverse the escaping applied by :func:`escape_markup`."""
    text = as_column(text)
    for character, entity in reversed(_ENTITIES):
        text = replace(text, lit(entity), lit(character))
    return text
