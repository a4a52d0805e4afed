"""Test plan XML parsing on synthetic plans with nesting and namespaces the sample data lacks."""

import pytest

from fleetlens.plans import costs, export, showplan
from fleetlens.plans.cache import find_cached_plans
from tests.support.tables import values

NESTED_PLAN = """<?xml version="1.0" encoding="utf-16"?>
<p:ShowPlanXML xmlns:p="urn:one" xmlns="urn:two"><BatchSequence><Batch><Statements>
<StmtCond StatementText="IF a &lt; b"><Then><Statements>
<StmtSimple StatementText="inner"><QueryPlan>
  <MissingIndexes><MissingIndexGroup/></MissingIndexes>
  <PlanAffectingConvert ConvertIssue="not a warning"/>
  <Warnings><PlanAffectingConvert Expression="{long}"/></Warnings>
  <RelOp PhysicalOp="outer" LogicalOp="Table Scan" Parallel="true">
    <OutputList>
      <ColumnReference Database="[Shop]" Column="b"/><ColumnReference Database="[SHOP]" Column="B"/>
    </OutputList>
    <IndexScan Lookup="1">
      <Object Schema="[dbo]" Table="[t]"/>
      <Predicate><ScalarOperator ScalarString="x &gt; 1">
        <p:RelOp PhysicalOp="inner" Parallel="0.5">
          <Warnings><PlanAffectingConvert ConvertIssue="Seek Plan"/></Warnings>
          <OutputList><ColumnReference Database="[a]" Column="c"/></OutputList>
          <IndexScan Lookup="1"><Object Schema="[dbo]"/></IndexScan>
        </p:RelOp>
        <RelOp><IndexScan Lookup="1"><Object Schema="[sys]"/></IndexScan></RelOp>
      </ScalarOperator></Predicate>
    </IndexScan>
  </RelOp>
</QueryPlan></StmtSimple></Statements></Then></StmtCond>
</Statements></Batch></BatchSequence></p:ShowPlanXML>""".format(long="📦" * 300)


@pytest.fixture
def cache(source):
    plans = {"whole": NESTED_PLAN, "cut off": NESTED_PLAN[:-1], "missing": None}
    source.add(
        "cached_plans",
        *({"plan_handle": handle, "query_plan": xml} for handle, xml in plans.items()),
        cacheobjtype="Compiled Plan",
        query_stats=[{"start_offset": 0}],
    )
    return source


def test_plan_features_ignore_hints_in_nested_statements(spark, cache):
    features_df = showplan.plan_features(spark, cache).drop(
        "server_id", "objtype", "usecounts"
    )
    assert values(features_df, *features_df.columns) == [
        ("whole", True, False, 1, "[a];[shop]")
    ]


def test_scanning_statements_filters_by_database(spark, cache):
    assert showplan.scanning_statements(spark, cache, database="sHop").count() == 1
    assert showplan.scanning_statements(spark, cache, database="sho").count() == 0


def test_implicit_conversions_extracts_attributes_per_warning(spark, cache):
    warnings_df = showplan.implicit_conversions(spark, cache)
    assert values(warnings_df, "warning_no", "convert_issue", "expression") == [
        (1, None, "📦" * 250),
        (2, "Seek Plan", None),
    ]


def test_key_lookups_extracts_columns_per_nested_operator(spark, cache):
    columns = (
        "lookup_no",
        "statement_text",
        "physical_op",
        "output_columns",
        "predicate",
    )
    assert values(showplan.key_lookups(spark, cache), *columns) == [
        (1, "IF a < b", "outer", "B, b", "x > 1"),
        (2, "IF a < b", "inner", "c", None),
    ]


def test_plan_xml_is_included_on_request_and_exported_unchanged(
    spark, source, tmp_path
):
    counters = [
        {"start_offset": 0, "end_offset": -1, **dict.fromkeys(costs.RANKING_METRICS, 1)}
    ]
    plan = {
        "plan_handle": "../h",
        "object_name": "usp_GetMember_0",
        "query_plan": NESTED_PLAN,
    }
    source.add("cached_plans", plan, query_stats=counters)
    for report in (
        costs.query_leaderboards,
        costs.statement_cost_shares,
        find_cached_plans,
    ):
        assert "query_plan" not in report(spark, source).columns
        assert set(values(report(spark, source, with_plan=True), "query_plan")) == {
            NESTED_PLAN
        }
    for _ in range(2):
        (file_name,) = values(
            export.plan_file_export(spark, source, tmp_path), "file_name"
        )
    files = {path.name: path.read_bytes() for path in (tmp_path / "plans").iterdir()}
    assert files == {file_name: NESTED_PLAN.encode()}
