"""Look through any table with free filters on its columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each takes a column and a value of its type; a NULL cell makes all but the last NULL, which shows no row.
COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "=": lambda cell, value: cell == value,
    "≠": lambda cell, value: cell != value,
    "<": lambda cell, value: cell < value,
    "≤": lambda cell, value: cell <= value,
    ">": lambda cell, value: cell > value,
    "≥": lambda cell, value: cell >= value,
    "contains": lambda cell, value: F.contains(F.lower(cell.cast("string")), F.lower(value)),
    "in": lambda cell, values: F.array_contains(values, cell),
    "is null": lambda cell, _: cell.isNull(),
}


def browse(relations: Mapping[str, DataFrame], name: str, conditions: Sequence[tuple[str, str, Any]] = ()) -> DataFrame:
    """Every row of the named relation that meets all ``conditions``, each a column, a comparison and a value.

    Values are data, never query text or patterns. Text is compared exactly, but ``contains`` ignores case. An unknown relation, column
    or comparison is refused with a ``ValueError``; ``is null`` ignores its value.
    """
    if name not in relations:
        raise ValueError(f"no relation {name!r}; there are {', '.join(relations)}")
    shown = relations[name]
    kinds = {field.name: field.dataType for field in shown.schema}
    tests = []
    for column, comparison, value in conditions:
        if column not in kinds:
            raise ValueError(f"{name} has no column {column!r}")
        if comparison not in COMPARISONS:
            raise ValueError(f"no comparison {comparison!r}; there are {', '.join(COMPARISONS)}")
        kind = "string" if comparison == "contains" else kinds[column]
        if comparison == "in":
            given = F.array(*[F.lit(one).cast(kind) for one in value]).cast(f"array<{kind.simpleString()}>")
        else:
            given = F.lit(value).cast(kind)
        tests.append(COMPARISONS[comparison](F.col(f"`{column}`"), given))
    return shown.filter(reduce(Column.__and__, tests)) if tests else shown
