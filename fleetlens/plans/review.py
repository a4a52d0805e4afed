"""Traverse each plan's operator tree and flag potentially expensive operators."""

import re
from collections.abc import Iterator
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.xml_trees import parse_tree, shred_xml
from fleetlens.plans.cache import PLAN_KEY
from fleetlens.plans.showplan import SCAN_OPERATORS
from fleetlens.session import register_pickle_by_value
from fleetlens.sources.tables import Source, read_table

register_pickle_by_value(__name__)

# Substrings of an operator's name that trigger a finding, in order of precedence.
COSTLY_OPERATOR_TYPES = ("Lookup", "Spool", "Sort", "Hash")

_FINDINGS_SCHEMA = """
    operator_no int, parent_operator_no int, finding string, physical_op string,
    estimate_rows double, input_rows double, review_rank int, statement_text string
"""
_NUMBER_PATTERN = re.compile(
    r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*", re.ASCII
)


def plan_operator_review(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each plan's lookups, spools, sorts, hashes, serial loops and scans by estimated rows.

    Operators are numbered in document order. ``review_rank`` orders them by the larger of their
    input and output row estimates, descending. Missing or truncated plans are skipped.
    """
    plans = read_table(spark, source, "cached_plans").select(
        *PLAN_KEY, "usecounts", "query_plan"
    )
    findings = shred_xml(
        plans.dropna(subset="query_plan"),
        "query_plan",
        _extract_findings,
        _FINDINGS_SCHEMA,
    )
    trailing_columns = ("usecounts", "statement_text")
    return findings.select(*findings.drop(*trailing_columns).columns, *trailing_columns)


def _extract_findings(xml: str) -> Iterator[dict]:
    def row_count_sort_key(operator: dict) -> tuple:
        row_counts = {operator["estimate_rows"], operator["input_rows"]} - {None}
        return not row_counts, -max(row_counts, default=0)

    flagged_operators = (
        operator
        for operator in _collect_operators(parse_tree(xml))
        if operator["finding"]
    )
    for rank, operator in enumerate(
        sorted(flagged_operators, key=row_count_sort_key), start=1
    ):
        yield {**operator, "review_rank": rank}


def _collect_operators(plan: Element | None) -> list[dict]:
    """Collect operators depth-first, using an explicit stack because plans can nest to any depth."""
    operators = []
    stack = [] if plan is None else [(plan, None, None)]
    while stack:
        element, parent, statement_text = stack.pop()
        if element.tag == "RelOp":
            estimate_match = _NUMBER_PATTERN.fullmatch(element.get("EstimateRows", ""))
            estimated_rows = estimate_match and float(estimate_match[0])
            if parent and estimate_match:
                parent["input_rows"] = (parent["input_rows"] or 0) + estimated_rows
            parent = {
                "operator_no": len(operators) + 1,
                "parent_operator_no": parent and parent["operator_no"],
                "finding": _classify_operator(element),
                "physical_op": element.get("PhysicalOp"),
                "estimate_rows": estimated_rows,
                "input_rows": None,
                "statement_text": statement_text,
            }
            operators.append(parent)
        statement_text = element.get("StatementText", statement_text)
        stack += [(child, parent, statement_text) for child in reversed(element)]
    return operators


def _classify_operator(operator: Element) -> str | None:
    physical_op = operator.get("PhysicalOp", "")
    checks = [
        ("lookup", operator.find("IndexScan[@Lookup='1']") is not None),
        *(
            (operator_type.lower(), operator_type in physical_op)
            for operator_type in COSTLY_OPERATOR_TYPES
        ),
        (
            "serial_loops",
            physical_op == "Nested Loops" and operator.get("Parallel") != "1",
        ),
        ("scan", physical_op in SCAN_OPERATORS),
    ]
    return next((finding for finding, is_match in checks if is_match), None)
