"""Execution plan analysis: plan cache, statement costs, plan XML and Query Store."""
