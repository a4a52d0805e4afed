"""Export the plans of the most expensive statements as ``.sqlplan`` files for a plan viewer."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    format_string,
    octet_length,
    sha1,
    size,
    when,
)

from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.xml_trees import parse_tree, shred_xml
from fleetlens.plans.cache import PLAN_KEY
from fleetlens.plans.costs import RANKING_METRICS, rank_statements
from fleetlens.session import (
    materialize,
    resolve_output_folder,
    register_pickle_by_value,
)
from fleetlens.sinks.files import write_files
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source, read_table

register_pickle_by_value(__name__)


def plan_file_export(
    spark: SparkSession, source: Source, output: str | None = None, top: int = 20
) -> DataFrame:
    """Write the plan of every statement on a server's leaderboards to a ``.sqlplan`` file.

    The files in ``plans`` contain the XML byte for byte. ``plan_manifest`` lists them, along with
    plans whose XML is missing or malformed. The manifest is the source of truth for the current
    export: stale files from earlier runs are not deleted.
    """
    plans = read_table(spark, source, "cached_plans")
    plan_ranks = (
        rank_statements(plans, RANKING_METRICS, top)
        .groupBy(PLAN_KEY)
        .agg(
            size(collect_set("start_offset")).alias("costly_statements"),
            F.min("board_rank").alias("best_rank"),
        )
    )
    top_plans = plans.select(*PLAN_KEY, "object_name", "query_plan").join(
        broadcast_if_small(plan_ranks), PLAN_KEY
    )
    top_plans = top_plans.withColumn("plan_xml", col("query_plan"))
    file_columns = {
        "file_name": format_string("%d-%s.sqlplan", "server_id", sha1("plan_handle")),
        "byte_count": octet_length("plan_xml").cast("bigint"),
        "plan_xml": col("plan_xml"),
    }
    is_written = col("export_status") == "written"
    plans_with_status = shred_xml(
        top_plans, "query_plan", _parse_export_status, "export_status string"
    )
    export = materialize(
        plans_with_status.select(
            *plans_with_status.drop("plan_xml").columns,
            *(
                when(is_written, value).alias(name)
                for name, value in file_columns.items()
            ),
        )
    )
    output_folder = resolve_output_folder(spark, output)
    files = export.filter(is_written).withColumnRenamed("plan_xml", "content")
    write_files(files, f"{output_folder}/plans")
    SnapshotTable(spark, f"{output_folder}/plan_manifest").replace(
        export.drop("plan_xml")
    )
    return export


def _parse_export_status(xml: str | None) -> Iterator[dict]:
    status = "malformed" if parse_tree(xml) is None else "written"
    yield {"export_status": "missing" if xml is None else status}
