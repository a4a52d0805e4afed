"""Document frequencies of the terms in a full-text column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lower,
    regexp_replace,
    split,
)

from fleetlens.sources.tables import Source, read_table, repartition_small_scan

STOPLIST = ("a", "and", "de", "der", "die", "el", "la", "le", "of", "the")


def fulltext_term_counts(
    spark: SparkSession,
    source: Source,
    table: str = "documents",
    column: str = "text",
    stoplist: Sequence[str] = STOPLIST,
) -> DataFrame:
    """Count the documents containing each term; the most frequent terms are stoplist candidates.

    A term is a lowercased sequence of ASCII letters and digits.
    """
    normalized_text = lower(regexp_replace(column, r"\P{Alnum}+", " "))
    return (
        repartition_small_scan(read_table(spark, source, table).select(column))
        .select(explode(array_distinct(split(normalized_text, " "))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("document_count"))
        .filter(~col("term").isin("", *stoplist))
    )
