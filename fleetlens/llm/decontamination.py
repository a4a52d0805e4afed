"""Detect documents that contain benchmark items, using a positional index of the corpus."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from fleetlens.llm.frames import nest_rows, document_key, lookup, unnest_rows
from fleetlens.llm.postings import PositionalIndex, build_index
from fleetlens.session import materialize


def measure_contamination(
    index: PositionalIndex,
    items: DataFrame,
    *,
    window: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed row's overlap with the benchmark ``items`` (``item_id``, ``text``).

    A word matches if it is part of an n-gram of ``window`` words from an item, or of a complete
    occurrence of a shorter item. Returns ``document``, ``n_words``, ``n_hit`` (matched words), the
    matched ``items``, the word ``spans`` they cover, and ``contaminated``, which is true when any
    word matches and the matched fraction is at least ``min_share``.

    Texts of any length are searched in full, and null text has no words. Each row is scored on its
    own text, whether its id is unique, duplicated or null. An item with a null id still matches
    words but is not listed.
    """
    matches_df = (
        index.search(items, window=window, slop=slop)
        .groupBy("document")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
        )
    )
    docs_df = index.documents().join(materialize(matches_df), "document", "left")
    docs_df = docs_df.withColumns(
        {name: coalesce(name, array()) for name in ("items", "spans")}
    )
    numerator, denominator = Fraction(min_share).limit_denominator().as_integer_ratio()
    hit_count = col("n_hit")
    return docs_df.withColumn("n_hit", _span_union_length(col("spans"))).withColumn(
        "contaminated",
        (hit_count > 0) & (denominator * hit_count >= numerator * col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    min_share: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns."""
    index = build_index(docs, id_column=id_column, text_column=text_column)
    scored_df = measure_contamination(index, items, window=window, min_share=min_share)
    contaminated_keys = lookup(
        scored_df.filter("contaminated").select("document").distinct()
    )
    keyed_df = nest_rows(docs, document=document_key(id_column, text_column))
    return unnest_rows(keyed_df.join(contaminated_keys, "document", "left_anti"))


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("words"), zero.alias("reach")), merge_span
    )["words"]
