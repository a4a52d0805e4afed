"""Reports parsed from the showplan XML of cached plans. Missing or truncated plans are skipped."""

from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    exists,
    inline,
    lit,
    when,
)

from fleetlens.functions.columns import select_struct_fields
from fleetlens.operators.xml_trees import parse_tree, shred_xml
from fleetlens.plans.cache import HASH_COLUMNS, PLAN_KEY
from fleetlens.session import register_pickle_by_value
from fleetlens.sources.tables import Source, read_table

register_pickle_by_value(__name__)

# The logical operators that read a whole table or index.
SCAN_OPERATORS = ("Index Scan", "Clustered Index Scan", "Table Scan")

# Maximum length of the issue and expression columns in the conversion report.
WARNING_WIDTH = 250

_STATEMENTS_PATH = "BatchSequence/Batch/Statements"
_FEATURES_SCHEMA = """
    parallel_flags array<string>, has_missing_index boolean, scan_count int,
    databases array<string>
"""
_WARNINGS_SCHEMA = "warning_no int, convert_issue string, expression string"
_LOOKUPS_SCHEMA = """
    lookup_no int, statement_text string, physical_op string, database_name string,
    schema_name string, table_name string, index_name string, output_columns string,
    seek_columns string, predicate string
"""


def plan_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each plan's parallelism and missing-index flags, scan count and referenced databases."""
    plans = read_table(spark, source, "cached_plans").select(
        *PLAN_KEY, "objtype", "usecounts", "cacheobjtype", "query_plan"
    )
    has_parallel_operator = exists(
        "parallel_flags", lambda flag: flag.try_cast("decimal(38,9)") > 0
    )
    is_parallel = (col("cacheobjtype") == "Compiled Plan") & has_parallel_operator
    has_databases = array_size("databases") > 0
    return shred_xml(
        plans.dropna(subset="query_plan"),
        "query_plan",
        _extract_features,
        _FEATURES_SCHEMA,
    ).select(
        *PLAN_KEY,
        "objtype",
        "usecounts",
        coalesce(is_parallel, lit(False)).alias("is_parallel"),
        "has_missing_index",
        "scan_count",
        when(has_databases, array_join("databases", ";")).alias("database_list"),
    )


def scanning_statements(
    spark: SparkSession, source: Source, database: str | None = None
) -> DataFrame:
    """Return costs of statements whose plan scans a table or index, optionally for one database."""
    metrics = (
        "execution_count",
        "total_worker_time",
        "total_logical_reads",
        "total_physical_reads",
    )
    plans = _read_plans_containing(spark, source, "Scan").select(
        *PLAN_KEY,
        select_struct_fields("query_stats", "start_offset", *metrics).alias("cached"),
        "query_plan",
    )
    scan_plans = shred_xml(
        plans, "query_plan", _extract_features, _FEATURES_SCHEMA
    ).filter(col("scan_count") > 0)
    if database is not None:
        scan_plans = scan_plans.filter(
            array_contains("databases", f"[{database.lower()}]")
        )
    return scan_plans.select(*PLAN_KEY, "scan_count", inline("cached"))


def implicit_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """List implicit conversions that affect a cardinality estimate or an index seek.

    Each warning is repeated for every statement in its plan.
    """
    statement_fields = ("start_offset", *HASH_COLUMNS)
    plans = _read_plans_containing(spark, source, "PlanAffectingConvert").select(
        *PLAN_KEY,
        select_struct_fields("query_stats", *statement_fields).alias("cached"),
        "query_plan",
    )
    return (
        shred_xml(plans, "query_plan", _extract_conversion_warnings, _WARNINGS_SCHEMA)
        .select("*", inline("cached"))
        .select(
            *PLAN_KEY,
            "start_offset",
            "warning_no",
            *HASH_COLUMNS,
            F.substring("convert_issue", 1, WARNING_WIDTH).alias("convert_issue"),
            F.substring("expression", 1, WARNING_WIDTH).alias("expression"),
        )
    )


def key_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """List key lookups on user tables, with the columns a covering index would need."""
    plans = _read_plans_containing(spark, source, "Lookup").select(
        *PLAN_KEY, "usecounts", "query_plan"
    )
    lookups = shred_xml(plans, "query_plan", _extract_lookups, _LOOKUPS_SCHEMA)
    key_columns = [*PLAN_KEY, "lookup_no"]
    return lookups.select(*key_columns, *lookups.drop(*key_columns).columns)


def _read_plans_containing(
    spark: SparkSession, source: Source, substring: str
) -> DataFrame:
    """Read executed plans whose XML contains ``substring``, to avoid parsing irrelevant plans."""
    return read_table(spark, source, "cached_plans").filter(
        (array_size("query_stats.start_offset") > 0)
        & col("query_plan").contains(substring)
    )


def _extract_features(xml: str) -> Iterator[dict]:
    plan = parse_tree(xml)
    if plan is None:
        return
    operators = list(plan.iter("RelOp"))
    missing_indexes = _find_under_statements(
        plan, "StmtSimple/QueryPlan/MissingIndexes/MissingIndexGroup"
    )
    databases = _distinct_attribute_values(plan.iter("ColumnReference"), "Database")
    yield {
        "parallel_flags": _distinct_attribute_values(operators, "Parallel"),
        "has_missing_index": bool(missing_indexes),
        "scan_count": sum(
            operator.get("LogicalOp") in SCAN_OPERATORS for operator in operators
        ),
        "databases": sorted({name.lower() for name in databases}),
    }


def _extract_conversion_warnings(xml: str) -> Iterator[dict]:
    plan = parse_tree(xml)
    if plan is None:
        return
    warnings = {child for parent in plan.iter("Warnings") for child in parent}
    conversions = (
        element for element in plan.iter("PlanAffectingConvert") if element in warnings
    )
    for warning_no, conversion in enumerate(conversions, start=1):
        yield {
            "warning_no": warning_no,
            "convert_issue": conversion.get("ConvertIssue"),
            "expression": conversion.get("Expression"),
        }


def _extract_lookups(xml: str) -> Iterator[dict]:
    lookups = (
        (statement, operator, scan)
        for statement in _find_under_statements(parse_tree(xml), "*")
        for operator in statement.iter("RelOp")
        if (scan := _find_user_table_lookup(operator)) is not None
    )
    for lookup_no, (statement, operator, scan) in enumerate(lookups, start=1):
        target = scan.find("Object")
        predicate = scan.find("Predicate/ScalarOperator")
        yield {
            "lookup_no": lookup_no,
            "statement_text": statement.get("StatementText"),
            "physical_op": operator.get("PhysicalOp"),
            "database_name": target.get("Database"),
            "schema_name": target.get("Schema"),
            "table_name": target.get("Table"),
            "index_name": target.get("Index"),
            "output_columns": _format_column_list(
                operator, "OutputList/ColumnReference"
            ),
            "seek_columns": _format_column_list(
                scan, "SeekPredicates/SeekPredicateNew//ColumnReference"
            ),
            "predicate": None if predicate is None else predicate.get("ScalarString"),
        }


def _find_user_table_lookup(operator: Element) -> Element | None:
    for scan in operator.iterfind("IndexScan[@Lookup='1']"):
        if set(_distinct_attribute_values(scan.iterfind("Object"), "Schema")) - {
            "[sys]"
        }:
            return scan
    return None


def _find_under_statements(plan: Element | None, path: str) -> list[Element]:
    is_showplan = plan is not None and plan.tag == "ShowPlanXML"
    return plan.findall(f"{_STATEMENTS_PATH}/{path}") if is_showplan else []


def _distinct_attribute_values(
    elements: Iterable[Element], attribute: str
) -> list[str]:
    return sorted({element.get(attribute) for element in elements} - {None})


def _format_column_list(parent: Element, path: str) -> str | None:
    return (
        ", ".join(_distinct_attribute_values(parent.iterfind(path), "Column")) or None
    )
