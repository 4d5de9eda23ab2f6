"""SQL helpers. This library uses DataFrame calls for structure and SQL strings for expressions.

A SQL string reaches the JVM in a single call, whereas the equivalent ``Column`` tree takes
dozens, an overhead that a streaming job would incur in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def alias_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL expressions for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once per row and binds it to ``name`` inside ``body``.

    A temporary column is not enough: Spark may inline it into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def literal(value: str | int | float | Decimal | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Return an ``IN`` predicate over literals, which evaluates to null for a null value."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def lookup(value: str, mapping: Mapping[str, str | int]) -> str:
    """Return SQL that looks up ``value`` in a small constant mapping; null if there is no match."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} END"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``, returning ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def failed_rule_codes(rules: Mapping[str, str]) -> str:
    """Return SQL for the array of codes whose condition is false or null, in rule order."""
    codes = (
        f"IF({condition}, NULL, {literal(code)})" for code, condition in rules.items()
    )
    # Short-circuit: most rows pass every rule, and ``array_compact`` is interpreted (no codegen).
    return f"IF({all_of(rules.values())}, array(), array_compact(array({', '.join(codes)})))"
