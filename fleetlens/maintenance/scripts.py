"""Generate maintenance scripts: one T-SQL ``statement`` per row, for that row's server and database.

This module never connects to a server.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    col,
    collect_list,
    every,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from fleetlens.catalog import OBJECT_KEY
from fleetlens.catalog.compression import (
    find_scan_heavy_partitions,
    with_compression_advice,
)
from fleetlens.catalog.indexes import missing_index_ranking
from fleetlens.catalog.statistics import load_application_statistics
from fleetlens.functions.text import concat_text, quote_name
from fleetlens.integrity.cascades import LOG_TABLE_PATTERN, find_referencing_keys
from fleetlens.maintenance.statements import (
    build_statement,
    table_name,
    statement_or_problem,
)
from fleetlens.operators.graphs import transitive_closure
from fleetlens.session import materialize
from fleetlens.sources.tables import Source, read_table


def index_creation_script(spark: SparkSession, source: Source) -> DataFrame:
    """Generate CREATE INDEX for each missing index suggestion; rank 1 is the best per server."""
    index_name = quote_name(concat_text("IX_suggested_", col("index_handle")))
    create_index = build_statement(
        concat_text(
            "CREATE INDEX ",
            index_name,
            " ON ",
            table_name(),
            " (",
            col("key_columns"),
            ")",
        ),
        concat_text("INCLUDE (", col("included_columns"), ")"),
    )
    suggestions = missing_index_ranking(spark, source).filter(col("key_columns") != "")
    return suggestions.select(*OBJECT_KEY, "index_rank", create_index)


def compression_script(spark: SparkSession, source: Source) -> DataFrame:
    """Generate statements that rebuild each index partition with its recommended compression."""
    partitions = F.filter(
        "allocations.index_id", lambda index_id: index_id == col("index_id")
    )
    alter_index = concat_text(
        "ALTER INDEX ", quote_name("index_name"), " ON ", table_name()
    )
    rebuild = build_statement(
        when(col("index_id") == 0, concat_text("ALTER TABLE ", table_name())).otherwise(
            alter_index
        ),
        lit("REBUILD"),
        when(
            array_size(partitions) > 1,
            concat_text("PARTITION = ", col("partition_number")),
        ),
        concat_text("WITH (DATA_COMPRESSION = ", upper("advice"), ")"),
    )
    return (
        with_compression_advice(find_scan_heavy_partitions(spark, source))
        .filter((col("index_id") == 0) | col("index_name").isNotNull())
        .select(*OBJECT_KEY, "index_id", "partition_number", rebuild)
    )


def statistics_update_script(
    spark: SparkSession, source: Source, only_stale: bool = True
) -> DataFrame:
    """Generate UPDATE STATISTICS for stale statistics, or for all if ``only_stale`` is false."""
    statistics = load_application_statistics(spark, source)
    if only_stale:
        statistics = statistics.filter("is_stale")
    update = build_statement(
        lit("UPDATE STATISTICS"), table_name(), quote_name("stats_name")
    )
    return statistics.select(*OBJECT_KEY, "stats_id", update)


def cascade_key_script(
    spark: SparkSession, source: Source, parents: str = LOG_TABLE_PATTERN
) -> DataFrame:
    """Generate statements that recreate foreign keys to log tables with ON DELETE/UPDATE CASCADE.

    Each key is dropped and re-added in one transaction, so a failure leaves it unchanged. A key
    gets a ``problem`` instead of a ``statement`` if the server would reject it for causing cycles
    or multiple cascade paths, or if one of its columns is missing from the catalog.
    """
    column_pair = struct(
        "referenced_column_id",
        quote_name("child_column").alias("child"),
        quote_name("parent_column").alias("parent"),
    )
    table_names = table_name().alias("child"), table_name(
        "parent_schema", "parent_name"
    ).alias("parent")
    is_resolved = col("child_column").isNotNull() & col("parent_column").isNotNull()
    # A key's column pairs all come from one catalog row, which bounds the size of collect_list.
    foreign_keys = materialize(
        find_referencing_keys(read_table(spark, source, "catalog_objects"), parents)
        .groupBy(*OBJECT_KEY, "fk_name", "referenced_object_id", *table_names)
        .agg(
            sort_array(collect_list(column_pair)).alias("pairs"),
            every(is_resolved).alias("is_whole"),
        )
    )
    alter_table = concat_text("ALTER TABLE ", col("child"))
    fk_name = quote_name("fk_name")
    recreate_fk = build_statement(
        lit("SET XACT_ABORT ON; BEGIN TRANSACTION;"),
        concat_text(alter_table, " DROP CONSTRAINT ", fk_name, ";"),
        concat_text(alter_table, " WITH CHECK ADD CONSTRAINT ", fk_name),
        concat_text("FOREIGN KEY (", array_join("pairs.child", ", "), ")"),
        concat_text(
            "REFERENCES ", col("parent"), " (", array_join("pairs.parent", ", "), ")"
        ),
        lit("ON DELETE CASCADE ON UPDATE CASCADE; COMMIT"),
    )
    is_self_reference = col("object_id") == col("referenced_object_id")
    problem = (
        when(is_self_reference, "the table references itself")
        .when(~col("is_whole"), "a column is not in the catalog")
        .otherwise(col("conflict"))
    )
    conflicts = _find_cascade_conflicts(
        foreign_keys.filter(col("is_whole") & ~is_self_reference)
    )
    return foreign_keys.join(
        conflicts, [*OBJECT_KEY, "referenced_object_id"], "left"
    ).select(*OBJECT_KEY, "fk_name", *statement_or_problem(problem, recreate_fk))


def _find_cascade_conflicts(foreign_keys: DataFrame) -> DataFrame:
    """Flag child-to-parent edges that cause cycles or multiple cascade paths if all keys cascade."""
    database_key = ["server_id", "database_id"]
    parent_col = "referenced_object_id"
    edges = foreign_keys.select(*OBJECT_KEY, parent_col)
    ancestors = transitive_closure(
        edges.toDF(*database_key, parent_col, "origin"),
        database_key,
        parent_col,
        "origin",
    )
    indirect_paths = edges.join(ancestors.drop("depth"), [*database_key, parent_col])
    paths = materialize(
        edges.withColumn("origin", col(parent_col)).unionByName(indirect_paths)
    )
    conflict = (
        when(bool_or(col("origin") == col("object_id")), "the key is part of a cycle")
        .when(
            F.max("count") > 1, "a cascade would reach the table in more than one way"
        )
        .alias("conflict")
    )
    path_counts = paths.join(
        paths.groupBy(*OBJECT_KEY, "origin").count(), [*OBJECT_KEY, "origin"]
    )
    return path_counts.groupBy(edges.columns).agg(conflict)
