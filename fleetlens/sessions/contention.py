"""Waits, lock contention and blocking chains in each session sample."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    substring_index,
    when,
)

from fleetlens.functions.columns import unnest
from fleetlens.functions.text import regexp_extract_or_null
from fleetlens.operators.graphs import find_chain_heads
from fleetlens.sessions import SAMPLE_KEY, SESSION_KEY
from fleetlens.sources.tables import Source, read_feed, read_table

IDLE_WAIT_TYPE = "SLEEP_TASK"
PARALLEL_WAIT_TYPE = "CXPACKET"
TEMPDB_ID = 2

# Allocation pages repeat at fixed intervals in every data file: (label, first page, interval).
ALLOCATION_PAGES = (
    ("Is PFS Page", 1, 8088),
    ("Is GAM Page", 2, 511232),
    ("Is SGAM Page", 3, 511232),
)
OTHER_PAGE_LABEL = "Is Not PFS, GAM, or SGAM page"

_TASK_WAIT_COLUMNS = (
    "exec_context_id",
    "wait_type",
    "wait_duration_ms",
    "resource_description",
)


def waiting_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the waiting tasks of user requests, with their blocker, plan node and batch text.

    ``wait_rank`` ranks tasks within a sample by descending wait duration. Sleeping tasks are
    included with a null rank.
    """
    plans = read_table(spark, source, "cached_plans").select(
        "server_id",
        "plan_handle",
        "sql_text",
        col("query_plan").isNotNull().alias("has_plan"),
    )
    resource = col("resource_description")
    has_node_id = (col("wait_type") == PARALLEL_WAIT_TYPE) & resource.contains("=")
    return (
        _ranked_user_waits(spark, source, "dop", "database_id", "plan_handle")
        .join(plans, ["server_id", "plan_handle"], "left")
        .select(
            *SESSION_KEY,
            "exec_context_id",
            "scheduler_id",
            "wait_type",
            "last_wait_type",
            "wait_duration_ms",
            "wait_rank",
            "blocking_session_id",
            "resource_description",
            when(has_node_id, substring_index(resource, "=", -1)).alias("node_id"),
            "dop",
            "database_id",
            "sql_text",
            coalesce("has_plan", lit(False)).alias("has_plan"),
        )
    )


def latch_waits(spark: SparkSession, source: Source) -> DataFrame:
    """Return latch and other non-idle user waits, ranked longest first, without SQL text."""
    return (
        _ranked_user_waits(spark, source)
        .filter(col("wait_rank").isNotNull())
        .select(
            *SESSION_KEY,
            *_TASK_WAIT_COLUMNS,
            "last_wait_type",
            "blocking_session_id",
            "wait_rank",
        )
    )


def tempdb_contention(spark: SparkSession, source: Source) -> DataFrame:
    """Return page latch waits in tempdb, classified by page type.

    Waits on allocation pages can be reduced by adding data files.
    """
    page_no = col("page_no")
    page_labels = (
        when((page_no - first_page) % interval == 0, label)
        for label, first_page, interval in ALLOCATION_PAGES
    )
    page_digits = regexp_extract_or_null("resource_description", r":([0-9]{1,18})\z")
    tasks = unnest("tasks", *_TASK_WAIT_COLUMNS)
    return (
        read_feed(spark, source, "session_samples", "blocking_session_id", tasks)
        .filter(col("resource_description").startswith(f"{TEMPDB_ID}:"))
        .filter(col("wait_type").like("PAGE%LATCH_%"))
        .select(
            *SESSION_KEY,
            "exec_context_id",
            "wait_type",
            "wait_duration_ms",
            "blocking_session_id",
            "resource_description",
            page_digits.cast("bigint").alias("page_no"),
        )
        .withColumn("page_kind", coalesce(*page_labels, lit(OTHER_PAGE_LABEL)))
    )


def lock_wait_details(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each waiting lock request to its object, index and partition."""
    lock_columns = (
        "lock_owner_address",
        "resource_type",
        "request_mode",
        "database_id",
        "entity_id",
    )
    lock_waits = (
        read_table(spark, source, "session_samples")
        .select(
            "*",
            unnest(
                "lock_requests", *lock_columns[:3], "entity_id", locked_in="database_id"
            ),
        )
        .filter(array_contains("tasks.resource_address", col("lock_owner_address")))
        .withColumn("database_id", col("locked_in"))
        .select(*SESSION_KEY, *lock_columns, "blocking_session_id")
        .distinct()
    )
    entity_fields = (
        "object_name",
        "type_desc",
        "index_id",
        "partition_number",
        "row_count",
    )
    return lock_waits.join(
        _lockable_entities(spark, source),
        ["server_id", "database_id", "entity_id"],
        "left",
    ).select(*lock_waits.columns, *(f"entity.{name}" for name in entity_fields))


def blocking_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each blocked session with its head blocker, which is the session to investigate.

    ``leader_blocks`` counts the sessions that the head blocker blocks, directly or indirectly.
    Sessions that are in a cycle, or blocked by one, have a null ``leader_session_id``.
    """
    edges = read_feed(
        spark, source, "session_samples", "blocking_session_id", where=is_blocked()
    )
    chains = find_chain_heads(edges, SAMPLE_KEY, "session_id", "blocking_session_id")
    blocked_counts = chains.groupBy(*SAMPLE_KEY, "head").agg(
        count("*").alias("leader_blocks")
    )
    return chains.join(blocked_counts, [*SAMPLE_KEY, "head"], "left").select(
        *SESSION_KEY,
        "blocking_session_id",
        col("head").alias("leader_session_id"),
        "depth",
        "leader_blocks",
        col("head").isNull().alias("in_cycle"),
    )


def is_blocked() -> Column:
    """Match sessions blocked by another session. Negative ids mean no session owns the lock."""
    blocker_id = col("blocking_session_id")
    return (blocker_id > 0) & (blocker_id != col("session_id"))


def _ranked_user_waits(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    tasks = read_feed(
        spark,
        source,
        "session_samples",
        "last_wait_type",
        "blocking_session_id",
        *columns,
        unnest("tasks", *_TASK_WAIT_COLUMNS, "scheduler_id"),
        where=col("is_user_process") & col("request_status").isNotNull(),
    )
    is_idle = col("wait_type") == IDLE_WAIT_TYPE
    wait_window = Window.partitionBy(*SAMPLE_KEY).orderBy(
        is_idle, desc("wait_duration_ms"), "session_id", "exec_context_id"
    )
    rank = when(~is_idle, row_number().over(wait_window))
    return tasks.filter(col("wait_type").isNotNull()).withColumn("wait_rank", rank)


def _lockable_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Map each lock entity id to an object, falling back to a partition or allocation unit."""
    objects = read_table(spark, source, "catalog_objects")
    object_columns = (
        "server_id",
        "database_id",
        "object_id",
        "object_name",
        "type_desc",
    )
    partition_columns = ("index_id", "partition_number", "row_count")
    object_entities = objects.select(
        *object_columns, col("object_id").alias("entity_id")
    )
    partition_entities = objects.select(
        *object_columns,
        unnest("allocations", *partition_columns, "hobt_id", "allocation_unit_id"),
    ).withColumn("entity_id", explode(array("hobt_id", "allocation_unit_id")))
    is_partition = col("index_id").isNotNull()
    return (
        object_entities.unionByName(partition_entities, allowMissingColumns=True)
        .groupBy("server_id", "database_id", "entity_id")
        .agg(
            F.min(
                struct(
                    is_partition,
                    "object_id",
                    *partition_columns,
                    "object_name",
                    "type_desc",
                )
            ).alias("entity")
        )
    )
