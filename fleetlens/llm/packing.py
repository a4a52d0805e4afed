"""Pack document pieces into as few training sequences as possible.

Spark computes a histogram of piece lengths, from which :mod:`fleetlens.llm.packing_plan` builds a
plan. The n-th piece of a given length is then assigned the plan's n-th slot for that length. This
packs the whole corpus globally while each task processes only its own pieces.
"""

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetlens.llm.arrays import lengths_to_offsets
from fleetlens.llm.frames import nest_rows, lookup, named, unnest_rows
from fleetlens.llm.packing_plan import PackingPattern, plan_sequences
from fleetlens.session import materialize, get_shuffle_partition_count

# Pieces of the same length are ranked in salted groups, with these approximate limits on pieces
# and tokens per group. Each task gets many groups to balance the load.
PIECES_PER_GROUP = 100_000
_TOKENS_PER_GROUP = 1 << 24
_GROUPS_PER_TASK = 32


def pack_pieces(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, contiguous from 0.

    Every row is placed exactly once, including duplicates; pieces of equal length are assigned
    slots in hash order. A piece whose length is null, zero or greater than ``capacity`` cannot be
    packed and gets nulls.
    """
    raw_length = named(length_column).cast("long")
    length = when(raw_length.between(1, capacity), raw_length).otherwise(0)
    row_hash = xxhash64(struct("*").cast("string"))
    row_id = monotonically_increasing_id()
    rows = materialize(nest_rows(pieces, length=length, draw=row_hash, serial=row_id))
    histogram = rows.groupBy("length").count().toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy()] = histogram["count"].to_numpy()
    runs = _placement_runs(plan_sequences(np.append(0, counts[1:])), unfit=counts[0])
    run_starts = lengths_to_offsets(runs[:, 1])
    length_starts = lengths_to_offsets(counts)

    @pandas_udf("sequence_id long, offset long")
    def assign_slots(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        global_rank = length_starts[lengths] + ranks.to_numpy()
        run = np.searchsorted(run_starts, global_rank, "right") - 1
        length, _, per_sequence, first_sequence, first_offset = runs[run].T
        sequence, slot = np.divmod(global_rank - run_starts[run], per_sequence)
        return pd.DataFrame(
            {
                "sequence_id": first_sequence + sequence,
                "offset": first_offset + slot * length,
            }
        )

    assigned = _rank_within_length(rows, counts).withColumn(
        "place", assign_slots("length", "rank")
    )
    placement = when(col("length") > 0, col("place"))
    return unnest_rows(
        assigned,
        {"sequence_id": placement["sequence_id"], "offset": placement["offset"]},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def _placement_runs(plan: list[PackingPattern], unfit: int) -> np.ndarray:
    """Return sorted slot runs as (length, count, count per sequence, first sequence, offset)."""
    runs, first_sequence = [(0, unfit, 1, 0, 0)], 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            runs.append(
                (
                    length,
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    return np.array(sorted(runs))


def _rank_within_length(rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    tokens = counts * np.arange(len(counts))
    n_tasks = get_shuffle_partition_count(rows.sparkSession)
    tokens_per_group = min(
        _TOKENS_PER_GROUP, tokens.sum() // (_GROUPS_PER_TASK * n_tasks) + 1
    )
    groups_per_length = (
        np.maximum(counts // PIECES_PER_GROUP, tokens // tokens_per_group) + 1
    )
    n_groups = lit(groups_per_length)[col("length").cast("int")]
    # Salt by content hash, falling back to the row id only if many identical pieces cause skew.
    for salt_key in (col("draw"), xxhash64("serial")):
        salted = rows.withColumn("salt", pmod(salt_key, n_groups))
        group_sizes = materialize(salted.groupBy("length", "salt").count())
        if not group_sizes.where(col("count") > 2 * PIECES_PER_GROUP).count():
            break
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    group_offsets = lookup(
        group_sizes.select("length", "salt", preceding_count.alias("first"))
    )
    local_rank = row_number().over(Window.partitionBy("length", "salt").orderBy("draw"))
    return salted.join(group_offsets, ["length", "salt"]).withColumn(
        "rank", col("first") + local_rank - 1
    )
