"""Helpers for generating T-SQL. All identifiers are quoted to prevent SQL injection."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace, when

from fleetlens.functions.columns import ColumnLike
from fleetlens.functions.text import concat_text, quote_name


def build_statement(*clauses: Column) -> Column:
    """Concatenate the non-null clauses into a semicolon-terminated ``statement`` column."""
    return concat_text(concat_ws(" ", *clauses), ";").alias("statement")


def statement_or_problem(problem: Column, statement: Column) -> list[Column]:
    """Return the ``statement`` and ``problem`` columns, exactly one of which is null."""
    return [
        when(problem.isNull(), statement).alias("statement"),
        problem.alias("problem"),
    ]


def table_name(
    schema_col: str = "schema_name", name_col: str = "object_name"
) -> Column:
    return concat_text(quote_name(schema_col), ".", quote_name(name_col))


def unicode_literal(text: ColumnLike) -> Column:
    return concat_text("N'", replace(text, lit("'"), lit("''")), "'")
