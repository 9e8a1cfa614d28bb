"""Render values the way Python prints a ``(str, int)`` tuple, as a JVM-side expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_tuple_text(name: Column, n: Column) -> Column:
    """``('name', n)``: the name in single quotes, or in double quotes when it holds a single
    quote and no double quote. Only inside single quotes are backslashes and single quotes escaped
    with a backslash; every other character is written as it is.
    """
    escaped = F.replace(F.replace(name, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    double_quoted = F.concat(F.lit('"'), name, F.lit('"'))
    quoted = F.when(
        name.contains("'") & ~name.contains('"'), double_quoted
    ).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))
    return F.concat(F.lit("("), quoted, F.lit(", "), n.cast("string"), F.lit(")"))
