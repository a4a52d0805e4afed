"""Shred arbitrarily nested XML documents into rows.

``from_xml`` requires a fixed-depth schema, and the ``xpath`` functions reparse the document for
every value and fail the job on truncated XML. This module parses each document once, in Arrow
batches on the executors, without a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.session import register_pickle_by_value

register_pickle_by_value(__name__)


def parse_tree(xml: str | None) -> Element | None:
    """Return the root element with namespaces stripped from all tags, or None for malformed XML."""
    try:
        root = ElementTree.fromstring(xml or "")
    except ElementTree.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def find_first_error_offset(xml: bytes) -> int | None:
    """Return the byte offset of the first parse error in UTF-8 XML, or None if it is well-formed."""
    parser = expat.ParserCreate("utf-8")
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return max(parser.ErrorByteIndex, 0)
    return None


def is_well_formed(xml: Column) -> Column:
    """Check whether each value is a single well-formed document with any root; false for nulls."""

    @arrow_udf("boolean")
    def check(texts: pa.Array) -> pa.Array:
        return pa.array(
            (find_first_error_offset(text.as_py() or b"") is None for text in texts),
            pa.bool_(),
        )

    return check(xml.cast("binary"))


def shred_xml(
    df: DataFrame,
    xml_col: str,
    extract_rows: Callable[[str | None], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Explode ``xml_col`` into the ``schema_ddl`` columns, one row per ``extract_rows`` record."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def shred_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows = [], []
            for index, document in enumerate(batch[xml_col]):
                for row in extract_rows(document.as_py()):
                    source_indices.append(index)
                    rows.append(row)
            passthrough = batch.drop_columns(xml_col).take(
                pa.array(source_indices, pa.int64())
            )
            extracted = pa.RecordBatch.from_pylist(rows, arrow_schema)
            yield pa.record_batch(
                passthrough.columns + extracted.columns,
                passthrough.schema.names + schema.names,
            )

    return df.mapInArrow(shred_batches, StructType([*df.drop(xml_col).schema, *schema]))
