"""HTML reports: one page per file name, with one table per section."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    struct,
)

from fleetlens.functions.columns import ColumnLike, as_column
from fleetlens.functions.text import escape_markup
from fleetlens.sinks.files import write_files

_PAGE_HEADER_TEMPLATE = (
    '<!DOCTYPE html>\n<html><head><meta charset="utf-8"/><title>%1$s</title></head>\n'
    "<body><h1>%1$s</h1>\n"
)


@dataclass(frozen=True)
class Section:
    """A table on a report page. The ``file_name`` column of ``rows`` assigns each row to a page."""

    heading: str
    rows: DataFrame
    rank: str
    cells: Mapping[str, ColumnLike]

    def opening(self) -> str:
        header_cells = "".join(f"<th>{escape(title)}</th>" for title in self.cells)
        return f'<h2>{escape(self.heading)}</h2>\n<table border="1">\n<tr>{header_cells}</tr>\n'


def render_table_row(*cells: ColumnLike) -> Column:
    """Render a ``<tr>`` of HTML-escaped cells. Nulls become empty cells."""
    escaped_cells = (
        coalesce(escape_markup(as_column(cell).cast("string")), lit(""))
        for cell in cells
    )
    return concat(
        lit("<tr><td>"), concat_ws("</td><td>", *escaped_cells), lit("</td></tr>\n")
    )


def write_pages(
    pages_df: DataFrame, sections: Sequence[Section], folder: str
) -> DataFrame:
    """Write a page for each ``file_name`` and ``title`` in ``pages_df`` and return the manifest."""

    def build_chunk(
        section_index: int, rank: Column | int, content: Column | str
    ) -> Column:
        return struct(
            lit(section_index).alias("section"),
            lit(rank).cast("bigint").alias("rank"),
            lit(content).alias("content"),
        )

    layout_chunks = [
        build_chunk(
            -1, 0, format_string(_PAGE_HEADER_TEMPLATE, escape_markup("title"))
        ),
        build_chunk(len(sections), 0, "</body></html>\n"),
    ]
    for index, section in enumerate(sections):
        layout_chunks += [
            build_chunk(index, 0, section.opening()),
            build_chunk(index, 2**63 - 1, "</table>\n"),
        ]
    chunks_df = pages_df.select("file_name", inline(array(*layout_chunks)))
    for index, section in enumerate(sections):
        row_chunk = build_chunk(
            index, col(section.rank), render_table_row(*section.cells.values())
        )
        chunks_df = chunks_df.union(
            section.rows.select("file_name", inline(array(row_chunk)))
        )
    return write_files(chunks_df, folder, "section", "rank")
