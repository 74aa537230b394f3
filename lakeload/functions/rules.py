"""Row rules as boolean SQL expressions.

Each rule yields an expression that is true exactly when a row breaks the rule
and is never null: a null value passes every rule except its own not-null rule,
as a SQL ``CHECK`` constraint does. Rules are kept as SQL text and turned into
columns with one call each, so a table with dozens of rules builds its plan
quickly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool):
        return "true" if value else "false"
    return repr(value)


@dataclass(frozen=True)
class Rule:
    """A named row rule; ``sql`` is true when a row breaks it."""

    name: str
    sql: str

    @property
    def failed(self) -> Column:
        return F.expr(self.sql)


def breaks(check_sql: str) -> str:
    """A failure flag from a pass condition: null (unknown) passes."""
    return f"NOT coalesce({check_sql}, true)"


def not_null(column: str) -> Rule:
    """A mandatory column holds a value."""
    return Rule(f"{column}_not_null", f"{ident(column)} IS NULL")


def allowed(column: str, values) -> Rule:
    """The value is one of ``values`` (exact, case-sensitive); a null passes."""
    options = ", ".join(literal(v) for v in values)
    return Rule(f"{column}_allowed", breaks(f"{ident(column)} IN ({options})"))


def lower_bound(column: str, op: str, bound) -> Rule:
    """The value is ``>=`` or ``>`` the bound; a null passes."""
    if op not in (">=", ">"):
        raise ValueError(f"unsupported bound {op}")
    return Rule(f"{column}_bound", breaks(f"{ident(column)} {op} {literal(bound)}"))


def fixed_text(column: str, value: str, name: str) -> Rule:
    """Fixed-width text equal to ``value`` once trailing spaces are dropped."""
    return Rule(name, breaks(f"rtrim({ident(column)}) = {literal(value)}"))


def not_before(later: str, earlier: str) -> Rule:
    """``later`` is not earlier than ``earlier``; a null passes."""
    return Rule(f"{later}_after_{earlier}", breaks(f"{ident(later)} >= {ident(earlier)}"))


def email_at(column: str) -> Rule:
    """The first ``@`` is at character position 2 or later (1-based)."""
    return Rule("email_at", breaks(f"instr({ident(column)}, '@') >= 2"))


def text_length_sql(column: str) -> str:
    """SQL for the length in characters after dropping trailing spaces."""
    return f"length(rtrim({ident(column)}))"


def text_length(column: str) -> Column:
    """Length in characters after dropping trailing spaces."""
    return F.expr(text_length_sql(column))


def width(column: str, size: int) -> Rule:
    """Text fits ``size`` characters once trailing spaces are dropped; a null passes."""
    return Rule(f"{column}_width", breaks(f"{text_length_sql(column)} <= {int(size)}"))


def flag(column: str, name: str) -> Rule:
    """A rule decided beforehand into a boolean helper column."""
    return Rule(name, f"coalesce({ident(column)}, false)")


def failed_rule_names_sql(rules) -> str:
    """SQL for the sorted names of the rules a row breaks."""
    names = ", ".join(f"CASE WHEN {r.sql} THEN {literal(r.name)} END" for r in rules)
    return f"array_sort(filter(array({names}), x -> x IS NOT NULL))"


def failed_rule_names(rules) -> Column:
    """The names of the rules a row breaks, sorted ascending."""
    return F.expr(failed_rule_names_sql(rules))


def any_failed_sql(rules) -> str:
    """SQL that is true when a row breaks any of the rules."""
    return " OR ".join(f"({r.sql})" for r in rules) if rules else "false"


def any_failed(rules) -> Column:
    """True when a row breaks any of the rules."""
    return F.expr(any_failed_sql(rules))
