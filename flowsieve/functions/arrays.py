"""Helpers that keep large array literals and wide projections cheap to plan and execute."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, forall, from_json, lit, when


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, avoiding the several JVM calls ``lit`` makes per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a double array literal; see ``string_array_literal``."""
    return from_json(lit(json.dumps(list(values))), "array<double>")


def without_whole_stage_codegen(expr: Column) -> Column:
    """Return the same value, disabling whole-stage codegen for the enclosing projection or filter.

    With many columns, whole-stage codegen emits a single method too large for the JVM to compile.
    Spark excludes operators that contain a lambda and splits their code into small methods, so
    this adds a no-op lambda. On the 85-column flow schema this runs up to four times as fast.
    """
    return when(forall(array(), lambda _: lit(True)), expr)


def wide_projection(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Wrap the last column in ``without_whole_stage_codegen``, which covers the whole projection."""
    wrapped_last = {
        name: without_whole_stage_codegen(columns[name]) for name in list(columns)[-1:]
    }
    return {**columns, **wrapped_last}
