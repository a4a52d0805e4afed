"""Plan cache usage and plan reuse reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    when,
)

from fleetlens.functions.columns import unnest
from fleetlens.functions.numbers import BYTES_PER_MB, percent
from fleetlens.functions.text import contains_ignore_case, statement_text
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.ranking import top_n_per_group
from fleetlens.session import materialize
from fleetlens.sources.tables import Source, read_table

PLAN_KEY = ["server_id", "plan_handle"]
HASH_COLUMNS = ("query_hash", "query_plan_hash")


def explode_statements(plans: DataFrame, *fields: str) -> DataFrame:
    """Explode ``query_stats`` into one row per statement, with the plan columns and ``fields``."""
    return plans.select("*", unnest("query_stats", *fields)).drop("query_stats")


def lookup_cached_plans(rows: DataFrame, source: Source, *columns: str) -> DataFrame:
    """Return the cached plans referenced by ``rows``.

    A small key set is broadcast, which avoids shuffling the text of unmatched plans.
    """
    plans = read_table(rows.sparkSession, source, "cached_plans").select(
        *PLAN_KEY, *columns
    )
    return plans.join(
        broadcast_if_small(rows.select(PLAN_KEY).dropna().distinct()),
        PLAN_KEY,
        "left_semi",
    )


def with_batch_text(rows: DataFrame, source: Source) -> DataFrame:
    """Add ``sql_text`` by server and plan handle, dropping rows whose plan is no longer cached."""
    batch_texts = read_table(rows.sparkSession, source, "cached_plans").select(
        *PLAN_KEY, "sql_text"
    )
    return rows.join(batch_texts, PLAN_KEY)


def with_plan_xml(rows: DataFrame, source: Source) -> DataFrame:
    """Add ``query_plan`` by server and plan handle. Plan XML is large, so apply this last."""
    rows = materialize(rows)
    plans = lookup_cached_plans(rows, source, "query_plan")
    return rows.join(plans, PLAN_KEY, "left").select(*rows.columns, "query_plan")


def plan_cache_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return cache memory per plan type and the percentage wasted on single-use plans."""
    is_single_use = col("usecounts") == 1
    total_bytes = F.sum("size_in_bytes")
    wasted_bytes = F.sum(when(is_single_use, col("size_in_bytes")).otherwise(0))
    return (
        read_table(spark, source, "cached_plans")
        .groupBy("server_id", "objtype")
        .agg(
            count("*").alias("plans"),
            (total_bytes / BYTES_PER_MB).alias("total_mb"),
            avg("usecounts").alias("avg_use_count"),
            count_if(is_single_use).alias("single_use_plans"),
            (wasted_bytes / BYTES_PER_MB).alias("single_use_mb"),
            percent(wasted_bytes, total_bytes).alias("wasted_pct"),
        )
    )


def plan_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct plans per server and query. Multiple plans indicate unstable run times."""
    return (
        explode_statements(
            read_table(spark, source, "cached_plans"), *HASH_COLUMNS, "execution_count"
        )
        .groupBy("server_id", "query_hash")
        .agg(
            count_distinct("query_plan_hash").alias("distinct_plans"),
            F.sum("execution_count").alias("executions"),
            (F.sum("size_in_bytes") / BYTES_PER_MB).alias("total_mb"),
        )
        .withColumn("is_stable", col("distinct_plans") == 1)
    )


def largest_single_use_plans(
    spark: SparkSession, source: Source, top: int = 100
) -> DataFrame:
    """Return each server's largest single-use ad hoc plans, the best candidates to parameterise."""
    single_use_plans = (
        read_table(spark, source, "cached_plans")
        .filter((col("objtype") == "Adhoc") & (col("usecounts") == 1))
        .select(*PLAN_KEY, "size_in_bytes", "sql_text")
    )
    order_by = [desc("size_in_bytes"), "plan_handle"]
    return top_n_per_group(
        single_use_plans, ["server_id"], order_by, top, "size_rank"
    ).select("server_id", "size_rank", "plan_handle", "size_in_bytes", "sql_text")


def duplicate_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Find statements cached more than once on a server, usually from missing parameterisation."""
    statements = explode_statements(
        read_table(spark, source, "cached_plans"), "start_offset", *HASH_COLUMNS
    )
    duplicates = (
        statements.groupBy("server_id", "query_hash")
        .agg(
            count("*").alias("plan_count"),
            count_distinct("query_plan_hash").alias("distinct_plan_count"),
        )
        .filter(col("plan_count") > 1)
    )
    return statements.join(duplicates, ["server_id", "query_hash"]).select(
        *PLAN_KEY,
        "start_offset",
        *HASH_COLUMNS,
        "plan_count",
        "distinct_plan_count",
        "sql_text",
    )


def procedure_statements(
    spark: SparkSession, source: Source, procedure: str | None = None
) -> DataFrame:
    """List statements of one or all cached procedures. A high plan version indicates recompiles."""
    procedure_filter = (
        col("object_name").isNotNull()
        if procedure is None
        else _matches_object_name(procedure)
    )
    plans = read_table(spark, source, "cached_plans").filter(col("objtype") == "Proc")
    offset_columns = ("start_offset", "end_offset")
    stat_columns = ("plan_version", "execution_count")
    return explode_statements(
        plans.filter(procedure_filter), *offset_columns, *stat_columns, *HASH_COLUMNS
    ).select(
        *PLAN_KEY,
        *offset_columns,
        "database_id",
        col("object_name").alias("procedure_name"),
        col("usecounts").alias("procedure_executions"),
        *stat_columns,
        statement_text().alias("statement_text"),
        *HASH_COLUMNS,
    )


def find_cached_plans(
    spark: SparkSession,
    source: Source,
    name: str = "usp_getmember_0",
    fragment: str = "T.RÉGION",
    with_plan: bool = False,
) -> DataFrame:
    """Search all plan caches by routine name or query text substring, ignoring case."""
    return (
        read_table(spark, source, "cached_plans")
        .select(
            *PLAN_KEY,
            "objtype",
            "object_name",
            "usecounts",
            coalesce(_matches_object_name(name), lit(False)).alias("name_match"),
            coalesce(contains_ignore_case("sql_text", fragment), lit(False)).alias(
                "text_match"
            ),
            "sql_text",
            *(["query_plan"] if with_plan else []),
        )
        .filter(col("name_match") | col("text_match"))
    )


def _matches_object_name(name: str) -> Column:
    return lower("object_name") == name.lower()
