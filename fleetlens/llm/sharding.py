"""Split documents into shards of near-equal byte size using histogram sort.

Repeated passes over a narrow table of keys and sizes count the exact bytes below each candidate
boundary and refine the boundaries that miss their target. Full rows are shuffled once, at the end.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pandas_udf,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from fleetlens.llm.arrays import lengths_to_offsets
from fleetlens.llm.frames import nest_rows, id_and_text_columns, unnest_rows
from fleetlens.session import materialize

# Each shard is sorted in partitions, one per task. This caps their total, and so the histogram size.
MAX_PARTS = 100_000

_TEXT_BITS, _ID_BITS = 38, 24
_PROBES_PER_SHARD, _PROBES_PER_PART = 64, 4
_PART_TOLERANCE = 0.25


class Histogram(NamedTuple):
    """Key ranges of the non-empty intervals between probes, with cumulative byte and row counts.

    The counts give the amount below each interval, followed by the total.
    """

    lowest: np.ndarray
    highest: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray


class SplitPlan(NamedTuple):
    """The partition boundary keys, each partition's row offset, and the partitions per shard.

    A splitter is the first key of a partition; the first partition has none. ``is_crowded`` is set
    if a boundary misses its tolerance because several rows share a key.
    """

    splitters: np.ndarray
    rows_below: np.ndarray
    per_shard: int
    is_crowded: bool


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_overhead: int = 16,
    tolerance: float = 0.001,
    group_tolerance: float = 0.01,
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """Add the columns ``size``, ``shard`` and ``slot`` (a gapless, 0-based index within the shard).

    A row's size is the UTF-8 byte length of its text (0 if null) plus ``row_overhead``. Rows are
    ordered by text hash and then by id hash. This gives a reproducible pseudorandom order, keeps
    identical texts adjacent, and still allows a very large group of them to be split.

    Each boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position. If
    a very long text prevents that, it moves to the nearer end of that text. To keep identical texts
    together, it may also move by up to ``group_tolerance`` or half the longest text; a group is
    split only if it is too large for that. Duplicate rows each get a slot, and null ids are treated
    like any other id. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    doc_id, text = id_and_text_columns(id_column, text_column)
    size = coalesce(octet_length(text), lit(0)).cast("long") + row_overhead
    keyed = nest_rows(docs, id=doc_id, key=_sort_key(doc_id, text), size=size)
    plan = _compute_split_plan(keyed, shards, tolerance, group_tolerance, part_bytes)
    if plan.is_crowded:
        # Identical rows can only be told apart by a generated id; checkpoint to keep it stable.
        salted_key = _sort_key(monotonically_increasing_id(), text)
        keyed = materialize(nest_rows(docs, id=doc_id, key=salted_key, size=size))
        plan = _compute_split_plan(
            keyed, shards, tolerance, group_tolerance, part_bytes
        )
    splitters, rows_below, parts_per_shard, _ = plan
    first_slots = rows_below - np.repeat(rows_below[::parts_per_shard], parts_per_shard)

    @pandas_udf("part int, first_slot long")
    def assign_partition(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(splitters, key, "right")
        return pd.DataFrame(
            {"part": part.astype(np.int32), "first_slot": first_slots[part]}
        )

    assigned = keyed.withColumn("place", assign_partition("key")).select(
        *keyed.columns, "place.*"
    )
    rank = row_number().over(Window.partitionBy("part").orderBy("key", "id"))
    ranked = assigned.repartitionById(shards * parts_per_shard, "part").withColumn(
        "rank", rank
    )
    new_columns = {
        "size": col("size"),
        "shard": floor(col("part") / parts_per_shard).cast("int"),
        "slot": col("first_slot") + col("rank") - 1,
    }
    return unnest_rows(ranked, new_columns)


def _sort_key(doc_id: Column, text: Column) -> Column:
    text_hash = shiftrightunsigned(xxhash64(text), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64(doc_id), 64 - _ID_BITS
    )


def _build_histogram(keys: DataFrame, probes: np.ndarray) -> Histogram:
    @pandas_udf("long")
    def find_interval(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(probes, key, "right"))

    stats = keys.groupBy(find_interval("key").alias("interval")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    _, min_keys, max_keys, sizes, row_counts = (
        c.to_numpy() for c in stats.toArrow().sort_by("interval")
    )
    return Histogram(
        min_keys, max_keys, lengths_to_offsets(sizes), lengths_to_offsets(row_counts)
    )


def _compute_split_plan(
    keyed: DataFrame,
    shards: int,
    tolerance: float,
    group_tolerance: float,
    part_bytes: int,
) -> SplitPlan:
    keys = materialize(keyed.select("key", "size"))
    max_row_size = keys.agg(F.max("size")).first()[0] or 0
    histogram = _build_histogram(keys, np.empty(0, np.int64))
    total_bytes = int(histogram.bytes_below[-1])
    parts_per_shard = max(
        1, min(math.ceil(total_bytes / shards / part_bytes), MAX_PARTS // shards)
    )
    boundary_ids = np.arange(1, shards * parts_per_shard)
    part_size = total_bytes / (shards * parts_per_shard)
    targets = boundary_ids * part_size
    is_shard_boundary = boundary_ids % parts_per_shard == 0
    max_distance = part_size * np.where(
        is_shard_boundary, tolerance * parts_per_shard, _PART_TOLERANCE
    )
    probe_budget = np.where(is_shard_boundary, _PROBES_PER_SHARD, _PROBES_PER_PART)
    max_group_distance = max(group_tolerance * total_bytes / shards, max_row_size / 2)
    while True:
        min_keys, max_keys, bytes_below, rows_below = histogram
        upper = np.searchsorted(bytes_below, targets)
        lower = np.maximum(upper - 1, 0)
        nearest = np.where(
            targets - bytes_below[lower] <= bytes_below[upper] - targets, lower, upper
        )
        distance = np.abs(bytes_below[nearest] - targets)
        keeps_group = np.isin(lower, _single_text_intervals(histogram)) & (
            distance <= max_group_distance
        )
        off_target = (distance > max_distance) & ~keeps_group
        probe_counts = np.bincount(
            lower[off_target], probe_budget[off_target], len(min_keys)
        ).astype(int)
        boundaries = np.append(min_keys, 1 << (_TEXT_BITS + _ID_BITS))
        new_probes = [
            _probes_between(min_keys[i], max_keys[i], probe_counts[i])
            for i in np.flatnonzero((probe_counts > 0) & (min_keys < max_keys))
        ]
        if not new_probes:
            has_key_skew = bool(np.any((probe_counts > 0) & (np.diff(rows_below) > 1)))
            return SplitPlan(
                boundaries[nearest],
                np.append(0, rows_below[nearest]),
                parts_per_shard,
                has_key_skew,
            )
        probes = np.concatenate([boundaries[lower], boundaries[upper], *new_probes])
        histogram = _build_histogram(keys, np.unique(probes))


def _single_text_intervals(histogram: Histogram) -> np.ndarray:
    """Return the indices of intervals that contain all rows of one text and no other rows."""
    first_hash = histogram.lowest >> _ID_BITS
    last_hash = histogram.highest >> _ID_BITS
    is_text_boundary = np.append(-1, last_hash) != np.append(first_hash, -1)
    return np.flatnonzero(
        (first_hash == last_hash) & is_text_boundary[:-1] & is_text_boundary[1:]
    )


def _probes_between(min_key: int, max_key: int, count: int) -> np.ndarray:
    """Return evenly spaced probes in an interval, on text boundaries if it spans several texts."""
    shift = _ID_BITS if min_key >> _ID_BITS < max_key >> _ID_BITS else 0
    min_key = min_key >> shift
    max_key = max_key >> shift
    return np.arange(max_key, min_key, (min_key - max_key) // count) << shift
