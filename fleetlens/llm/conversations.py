"""Repair the structure of conversations so that they can be used for chat training.

Rows are grouped into *runs* of bounded length; nearly every conversation fits in a single run. The
runs of a longer conversation are searched in parallel for every pair of entry and exit states.
The resulting paths are merged in a tree reduction, and a top-down pass then assigns each run its
entry and exit states on the optimal path. This equals a single search over the whole conversation.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    right,
    row_number,
    rpad,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fleetlens.functions.numbers import safe_int_divide
from fleetlens.llm import edit_lattice as lattice
from fleetlens.llm.arrays import Batches, slice_batches
from fleetlens.llm.edit_lattice import (
    BLANK,
    DELETE,
    DUPLICATE,
    END,
    NO_FAULT,
    START,
    TRUNCATED,
)
from fleetlens.llm.frames import join_groups, named, stored
from fleetlens.operators.slices import with_row_number
from fleetlens.session import materialize

# Allowed pairs of consecutive roles, by their initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_RUN_KEY = ["conversation", "run"]
_TURN_SORT_COLUMNS = ["turn", "role", "text", "occurrence"]
_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "cost": pa.int64(),
            "row": pa.int32(),
            "role": pa.string(),
        }
    )
)
_SEGMENT_PATHS_TYPE = pa.list_(pa.list_(pa.int64()))
_COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def repair_conversations(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    run_length: int = 256,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation valid, one row per edit.

    The columns are the conversation id, ``step`` (increasing within a conversation), ``edit``,
    ``cost``, ``fault``, ``turn``, ``old_role``, and the resulting ``role`` and ``text``. An edit is
    K (keep the row), R (change its role), D (delete it) or I (insert an empty row); the repaired
    conversation consists of all rows except D. ``fault`` is the first that applies of ``blank``,
    ``duplicate`` (same role and text as an earlier row) and ``truncated`` (text not ending in one
    of ``.!?``). Blank and duplicate rows are always deleted. Roles are compared by their initials.
    See :mod:`.edit_lattice` for the costs.

    Rows are ordered by turn, nulls first, then by role and text. A null role or text becomes a
    single space, a repeated row is a duplicate, and rows with a null id form one conversation.
    Texts and conversations may have any length. Other columns are ignored.
    """
    if run_length < 2:
        raise ValueError("A run must hold at least two rows.")
    normalised_df = turns.select(
        struct(named(id_column).cast("long").alias("id")).alias("conversation"),
        named(turn_column).cast("long").alias("turn"),
        coalesce(named(role_column).cast("string"), lit(" ")).alias("role"),
        coalesce(named(text_column).cast("string"), lit(" ")).alias("text"),
    )
    sizes = normalised_df.groupBy("conversation").agg(count("*").alias("size"))
    long_conversations = stored(sizes.where(col("size") > run_length))
    if long_conversations.count():
        joined_df = join_groups(
            normalised_df, long_conversations, "conversation", how="left"
        )
        is_short = isnull("size")
        runs = _build_short_conversation_runs(joined_df.where(is_short).drop("size"))
        runs = runs.unionByName(
            _build_long_conversation_runs(joined_df.where(~is_short), run_length)
        )
    else:
        runs = _build_short_conversation_runs(normalised_df)
    edits = _apply_udf(
        lattice.cheapest_edits, _EDITS_TYPE, _role_signature(), "entry", "exit"
    )
    source_row = get("rows", col("edit.row"))
    return runs.select("*", posexplode(edits).alias("number", "edit")).select(
        col("conversation.id").alias(id_column),
        # An optimal path never has two consecutive inserts, except at the end.
        (col("run") * 2 * run_length + col("number")).alias("step"),
        "edit.edit",
        "edit.cost",
        source_row["fault"].alias("fault"),
        source_row["turn"].alias("turn"),
        source_row["role"].alias("old_role"),
        coalesce("edit.role", source_row["role"]).alias("role"),
        coalesce(source_row["text"], lit("")).alias("text"),
    )


def summarise_repairs(edits: DataFrame, *, id_column: str = "conv_id") -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` to one row per conversation.

    Counts missing turn numbers (``gaps``), rows with each fault, and invalid role transitions
    (``illegal``). Also returns the total ``cost``, the ``audit`` string of all edits, and
    ``repaired_sha256``, the hash of the repaired ``role:text`` lines. The hash must be computed
    sequentially, so each conversation streams through a single task, one batch at a time.
    """
    int_fields = dict.fromkeys((id_column, *_COUNT_COLUMNS), pa.int64())
    schema = pa.schema(
        int_fields | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
    )

    def summarise_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        steps = (
            step
            for batch in slice_batches(batches, "text")
            for step in batch.to_pylist()
        )
        summaries = (
            {id_column: key, **_summarise_steps(group)}
            for key, group in groupby(steps, itemgetter(id_column))
        )
        while chunk := list(islice(summaries, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sorted_df = edits.repartition(named(id_column)).sortWithinPartitions(
        named(id_column), "step"
    )
    return sorted_df.mapInArrow(summarise_partition, from_arrow_schema(schema))


def _summarise_steps(steps: Iterable[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audit = io.StringIO()
    digest = hashlib.sha256()
    previous, separator = None, ""
    for step in steps:
        audit.write(step["edit"])
        counts["cost"] += step["cost"]
        if step["fault"]:
            counts[step["fault"]] += 1
        if step["edit"] != DELETE:
            digest.update(f"{separator}{step['role']}:{step['text']}".encode())
            separator = "\n"
        if step["old_role"] is None:
            continue
        if previous:
            transition = previous["old_role"][:1] + step["old_role"][:1]
            counts["illegal"] += transition not in VALID_ROLE_TRANSITIONS
            if previous["turn"] is not None:
                counts["gaps"] += max(step["turn"] - previous["turn"] - 1, 0)
        previous = step
    return counts | {"audit": audit.getvalue(), "repaired_sha256": digest.hexdigest()}


def _build_short_conversation_runs(df: DataFrame) -> DataFrame:
    """Build one run per short conversation, using a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    return (
        df.repartition("conversation")
        .withColumn("occurrence", row_number().over(duplicate_window))
        .groupBy("conversation")
        .agg(_collect_sorted_turns())
        .withColumns(
            {"run": lit(0).cast("long"), "entry": lit(START), "exit": lit(END)}
        )
    )


def _build_long_conversation_runs(df: DataFrame, run_length: int) -> DataFrame:
    """Split long conversations into runs, with their entry and exit states on the optimal path."""
    hashed_df = df.withColumn("said", sha2(concat(sha2("role", 256), "text"), 256))
    occurrences_df = with_row_number(
        hashed_df, ["conversation", "said"], ["turn"], "occurrence"
    ).drop("said")
    numbered_df = with_row_number(
        occurrences_df, ["conversation"], _TURN_SORT_COLUMNS, "place"
    )
    run_index = safe_int_divide(col("place") - 1, run_length).alias("run")
    is_last = F.max(col("place") == col("size")).alias("is_last")
    runs = materialize(
        numbered_df.groupBy("conversation", run_index).agg(
            _collect_sorted_turns(), is_last
        )
    )
    segment_paths = _apply_udf(
        lattice.passages, _SEGMENT_PATHS_TYPE, _role_signature(), "is_last"
    ).alias("passages")
    max_runs = runs.agg(F.max("run")).first()[0] + 1
    states = _resolve_run_states(
        runs.select(*_RUN_KEY, segment_paths), max_runs, run_length
    )
    return runs.drop("is_last").join(states, _RUN_KEY)


def _resolve_run_states(runs: DataFrame, max_runs: int, fan_in: int) -> DataFrame:
    """Resolve each run's ``entry`` and ``exit`` states from the segment paths in ``passages``."""

    def to_segment_paths(segments: list) -> list[list[lattice.SegmentPath]]:
        return [
            [lattice.SegmentPath(*path) for path in segment] for segment in segments
        ]

    def merge_paths(segments: list) -> list[lattice.SegmentPath]:
        return lattice.merge_segment_paths(to_segment_paths(segments))

    def trace_states(segments: list, entry_state: int, exit_state: int) -> list[int]:
        return lattice.find_boundary_states(
            to_segment_paths(segments), entry_state, exit_state
        )

    child_paths = sort_array(collect_list(struct("run", "passages")))["passages"]
    parents = runs.groupBy(
        "conversation", safe_int_divide("run", fan_in).alias("parent")
    )
    parents = parents.agg(child_paths.alias("parts")).withColumnRenamed("parent", "run")
    if max_runs > fan_in:
        parents = materialize(parents)
        merged_df = parents.select(
            *_RUN_KEY,
            _apply_udf(merge_paths, _SEGMENT_PATHS_TYPE, "parts").alias("passages"),
        )
        parents = parents.join(
            _resolve_run_states(merged_df, -(-max_runs // fan_in), fan_in), _RUN_KEY
        )
    else:
        parents = parents.withColumns({"entry": lit(START), "exit": lit(END)})
    states = _apply_udf(trace_states, pa.list_(pa.int32()), "parts", "entry", "exit")
    child_index = col("part")
    return (
        parents.select(*_RUN_KEY, states.alias("states"))
        .withColumn("part", explode(sequence(lit(0), size("states") - 2)))
        .select(
            "conversation",
            (col("run") * fan_in + child_index).alias("run"),
            get("states", child_index).alias("entry"),
            get("states", child_index + 1).alias("exit"),
        )
    )


def _collect_sorted_turns() -> Column:
    last_character = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_character == "", BLANK)
        .when(col("occurrence") > 1, DUPLICATE)
        .when(~last_character.isin(*".!?"), TRUNCATED)
    )
    return sort_array(
        collect_list(struct(*_TURN_SORT_COLUMNS, fault.alias("fault")))
    ).alias("rows")


def _role_signature() -> Column:
    def encode_turn(row: Column) -> Column:
        fault = coalesce(row["fault"], lit(NO_FAULT))
        return concat(rpad(row["role"], 1, " "), fault.substr(1, 1))

    return array_join(transform("rows", encode_turn), "")


def _apply_udf(func: Callable, return_type: pa.DataType, *args: Column | str) -> Column:
    """Apply ``func`` row by row as an Arrow UDF on small inputs; text columns stay in the JVM."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), return_type
        )

    return arrow_udf(apply_to_batch, from_arrow_type(return_type))(*args)
