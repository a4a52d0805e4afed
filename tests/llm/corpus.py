"""Helpers for building small synthetic corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names the operators use for intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMN_NAMES = """row id key size part rank count document removed number length draw ids piece place
    component score shard slot salt a.b""".split()


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (lit(name).alias(name) for name in CLASHING_COLUMN_NAMES)
    return df.select(
        "*", *extra_columns, lit(None).cast("map<string,int>").alias("unhashable")
    )


def random_text(seed, num_words: int, words_per_line: int = 10**9) -> str:
    """Generate a text of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def ascii_lowercase_text(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase_text(text))


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


# Covers null and duplicate IDs; null, empty, blank and very long texts; a very long word; and ties.
EDGE_CASE_ROWS = [
    (1, random_text(1, 70, 10)),
    (1, random_text(1, 70, 10)),
    (2, random_text(1, 70, 10)),
    (3, random_text(2, 30)),
    (3, random_text(3, 30)),
    (None, random_text(1, 70, 10)),
    (None, None),
    (4, None),
    (5, ""),
    (6, " \t\r\n\n"),
    (-7, "İstanbul ÉCOLE 📦 \x00 <|endoftext|> it's"),
    (8, random_text(4, 30_000, 12)),
    (2**63 - 1, "x" * 20_000),
]
