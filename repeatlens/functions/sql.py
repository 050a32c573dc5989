"""Helpers for building SQL expressions.

Summarising a wide table takes hundreds of expressions. As SQL strings they reach the JVM in one call, whereas the
Column API would need thousands of calls.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, inline

# Maps output column names to SQL expressions.
Expressions = Mapping[str, str | int]


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def aliased_columns(**expressions: str | int) -> list[Column]:
    """Return one aliased column per expression, for use in ``select`` or ``agg``."""
    return [expr(aliased) for aliased in _aliased_sql(expressions)]


def struct_array(rows: Iterable[Expressions]) -> Column:
    """Build an array column with one struct per row of expressions."""
    structs = (f"struct({', '.join(_aliased_sql(row))})" for row in rows)
    return expr(f"array({', '.join(structs)})")


def inline_rows(rows: Iterable[Expressions]) -> Column:
    """Build a generator column for ``select`` that emits one output row per row of expressions.

    With aggregate expressions, this produces a fixed set of rows in a single scan, even if the table is empty.
    """
    return inline(struct_array(rows))


def _aliased_sql(expressions: Expressions) -> list[str]:
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]
