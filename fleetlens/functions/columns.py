"""Column helpers for code lookups, bitmasks and arrays of structs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    bit_get,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

ColumnLike = Column | str
Operand = Column | str | int | float


def as_column(value: Operand) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def map_code_to_label(
    code: ColumnLike, labels: Mapping, default: Column | str | None = None
) -> Column:
    """Map a code to its label, falling back to ``default`` for unknown and null codes."""
    code = as_column(code)
    (first_code, first_label), *remaining = labels.items()
    case_expr = when(code == first_code, first_label)
    for next_code, next_label in remaining:
        case_expr = case_expr.when(code == next_code, next_label)
    return case_expr.otherwise(default)


def decode_flags(mask: ColumnLike, flag_names: Sequence[str]) -> Column:
    """Return the names of the set bits; ``flag_names`` starts at the least significant bit."""
    mask = as_column(mask)
    set_flags = F.filter(lit(list(flag_names)), lambda _, bit: bit_get(mask, bit) == 1)
    return when(mask.isNotNull(), set_flags)


def select_struct_fields(array_col: str, *fields: str, **aliased_fields: str) -> Column:
    """Project an array of structs to the given fields so the Parquet scan can prune the rest."""
    fields_by_alias = {**{field: field for field in fields}, **aliased_fields}
    return arrays_zip(
        *(
            col(f"{array_col}.{field}").alias(alias)
            for alias, field in fields_by_alias.items()
        )
    )


def unnest(array_col: str, *fields: str, **aliased_fields: str) -> Column:
    """Explode an array of structs into one row per element, with the given fields as columns."""
    return inline(select_struct_fields(array_col, *fields, **aliased_fields))


def lookup_field(array_col: str, key_field: str, key: ColumnLike, field: str) -> Column:
    """Return ``field`` from the first struct in the array whose ``key_field`` equals ``key``."""
    position = array_position(col(f"{array_col}.{key_field}"), as_column(key))
    return get(f"{array_col}.{field}", position.cast("int") - 1)


def sum_where(
    array_col: ColumnLike, field: str, predicate: Callable[[Column], Column]
) -> Column:
    """Sum an integer field over the array elements that satisfy ``predicate``."""

    def accumulate(acc: Column, element: Column) -> Column:
        return acc + when(predicate(element), element[field]).otherwise(0)

    return aggregate(array_col, lit(0).cast("bigint"), accumulate)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return get(transform(array(expr), func), 0)


def evaluate_once(**exprs: Column) -> Column:
    """Project expensive expressions so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into every filter that references it, but the
    optimizer never does so through a generator.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))
