"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.text import identifier
from fleetlens.llm.arrays import Batches, iter_key_groups
from fleetlens.session import materialize, get_shuffle_partition_count

# Broadcast limit: this many rows of a few numbers or digests fit in a hash table under 50 MB.
MAX_LOOKUP_ROWS = 200_000
# Target rows per salt. Only the most frequent join keys are salted, to bound their broadcast size.
ROWS_PER_SALT, MAX_HOT_KEYS = 5_000, 10_000
# Approximate rows a task receives from each side when a join key is skewed on both sides.
ROWS_PER_BLOCK = 2_000

_DRAWS_PER_SALT, _SALTS_PER_TASK = 50, 4


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and coalesce it to one partition per core.

    Iterative steps would otherwise launch a task for every shuffle partition, even when few rows
    remain.
    """
    return materialize(df).coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, 2)
    )


def lookup(df: DataFrame) -> DataFrame:
    """Checkpoint fixed-width rows for a join on a non-skewed key, and broadcast them if small."""
    df = stored(df)
    return broadcast(df) if df.count() <= MAX_LOOKUP_ROWS else df


def join_groups(
    df: DataFrame, groups_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's fixed-width row, using a broadcast or salting to handle skew."""
    groups_df = stored(groups_df)
    if groups_df.count() <= MAX_LOOKUP_ROWS:
        return df.join(broadcast(groups_df), list(key), how)
    return salted_join(df, groups_df, *key, how=how)


def join_sparse_details(df: DataFrame, details_df: DataFrame, key: str) -> DataFrame:
    """Left join detail rows of any size. If there are few, only the matching rows are shuffled.

    The join key must be fixed-width.
    """
    details_df = stored(details_df)
    if details_df.count() > MAX_LOOKUP_ROWS:
        return df.join(details_df, key, "left")
    keys_df = broadcast(details_df.select(key))
    matched_df = df.join(keys_df, key, "left_semi").join(details_df, key, "left")
    return matched_df.unionByName(
        df.join(keys_df, key, "left_anti"), allowMissingColumns=True
    )


def salted_join(
    df: DataFrame, groups_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or any left join, salting the hot keys of ``df`` to spread them across tasks.

    Hot keys are detected by sampling, which affects partitioning but never the result. The join
    key must be fixed-width, and neither side may have a ``salt`` or ``salts`` column.
    """
    join_keys = list(key)
    max_salts = _SALTS_PER_TASK * get_shuffle_partition_count(df.sparkSession)
    sampled_keys = df.select(join_keys).sample(
        min(_DRAWS_PER_SALT / ROWS_PER_SALT, 1.0), seed=0
    )
    hot_keys = (
        sampled_keys.groupBy(join_keys).count().filter(col("count") > _DRAWS_PER_SALT)
    )
    salts_per_key = least(ceil(col("count") / _DRAWS_PER_SALT), lit(max_salts)).alias(
        "salts"
    )
    top_hot_keys = broadcast(
        materialize(
            hot_keys.orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .select(*join_keys, salts_per_key)
        )
    )
    n_salts = coalesce("salts", lit(1))
    # The hash spreads rows of one partition; the partition id spreads identical rows across salts.
    row_hash = F.hash(*df.columns).cast("long") + spark_partition_id()
    row_salt = when(n_salts > 1, pmod(row_hash, n_salts)).otherwise(0)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_df = (
        df.join(top_hot_keys, join_keys, "left")
        .withColumn("salt", row_salt)
        .drop("salts")
    )
    replicated_df = (
        groups_df.join(top_hot_keys, join_keys, "left")
        .withColumn("salt", all_salts)
        .drop("salts")
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run an inner join that splits both sides of a hot key across tasks.

    Each side of a hot key is hashed into blocks, and every left/right block pair is joined once.
    The join key must be fixed-width. Filter the result so Spark pushes the predicate into the join.
    """
    sides = {"left": left, "right": right}
    key_dfs = [df.select(key, lit(name).alias("side")) for name, df in sides.items()]
    block_count_exprs = (
        ceil(count_if(col("side") == name) / ROWS_PER_BLOCK).alias(f"{name}_block")
        for name in sides
    )
    block_counts = DataFrame.union(*key_dfs).groupBy(key).agg(*block_count_exprs)
    hot_keys = stored(block_counts.filter("left_block > 1 OR right_block > 1"))
    can_broadcast = hot_keys.count() <= MAX_LOOKUP_ROWS

    def assign_blocks(side: str) -> DataFrame:
        df = sides[side]
        row_hash = xxhash64(*sides[side].columns)
        if can_broadcast:
            df = df.join(broadcast(hot_keys), key, "left")
        else:
            df = salted_join(df, hot_keys, key, how="left")
        for name in sides:
            n_blocks = greatest(f"{name}_block", lit(1))
            block_ids = (
                array(pmod(row_hash, n_blocks))
                if name == side
                else sequence(lit(0), n_blocks - 1)
            )
            df = df.withColumn(f"{name}_block", explode(block_ids))
        # Block pairs are compute-heavy for their size, so partitions must not be coalesced.
        return df.repartition(
            get_shuffle_partition_count(df.sparkSession), key, *block_columns
        )

    block_columns = ["left_block", "right_block"]
    return (
        assign_blocks("left")
        .join(assign_blocks("right").hint("merge"), [key, *block_columns])
        .drop(*block_columns)
    )


def named(name: str) -> Column:
    """Return the column with exactly this name, treating dots literally."""
    return col(identifier(name))


def as_text(text_column: str) -> Column:
    return named(text_column).cast("string").alias("text")


def id_and_text_columns(id_column: str, text_column: str) -> tuple[Column, Column]:
    return named(id_column).cast("long").alias("id"), as_text(text_column)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes duplicate or null ids by text hash. Null ids sort last."""
    doc_id, text = id_and_text_columns(id_column, text_column)
    return struct(
        doc_id.isNull().alias("anonymous"), doc_id, xxhash64(text).alias("digest")
    )


def nest_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add extra columns, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in extra_columns.items())
    )


def nest_rows_with_separate_text(docs: DataFrame, text_column: str) -> DataFrame:
    """Nest each row with its text in a separate column, so tasks need not return the text."""
    fields = (
        lit(0).alias(name) if name == text_column else named(name)
        for name in docs.columns
    )
    return docs.select(struct(*fields).alias("row"), as_text(text_column))


def unnest_rows(df: DataFrame, added: dict[str, Column] | None = None) -> DataFrame:
    """Flatten rows nested by :func:`nest_rows`, adding or replacing the columns in ``added``."""
    row = col("row")
    for name, value in (added or {}).items():
        row = row.withField(identifier(name), value)
    return df.select(row.alias("row")).select("row.*")


def apply_per_tile(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure group sizes are bounded."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, *keys):
            yield from func(tile)

    # Tiles are compute-heavy for their size, so small partitions must not be coalesced.
    partitioned_df = df.repartition(get_shuffle_partition_count(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(
        process_partition, schema
    )


def bounded_sample(
    df: DataFrame, size: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a hash-based sample of distinct rows within ``max_rows`` and ``max_bytes``.

    The sample does not depend on partitioning.
    """
    hashed_df = nest_rows(df, draw=xxhash64("*"), size=coalesce(size, lit(0)))
    eligible_df = hashed_df.select("draw", "size").filter(col("size") <= max_bytes)
    candidates = eligible_df.distinct().orderBy("draw").limit(max_rows).toArrow()
    hashes, sizes = (column.to_numpy() for column in candidates)
    max_hash = max(hashes[np.cumsum(sizes) <= max_bytes].tolist(), default=None)
    sample = (
        hashed_df.filter(col("draw") <= lit(max_hash))
        .distinct()
        .select("draw", "row.*")
        .toArrow()
    )
    return sample.remove_column(0).take(np.argsort(sample[0]))
