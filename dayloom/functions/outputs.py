"""Named outputs of a task result: split a keyed result into columns, pick one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingOutputError(KeyError):
    """A required named output is not part of the result."""


def named_outputs(df: DataFrame, col: str, names: Sequence[str] | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Turn a struct or map result into one column per named output.

    For a struct every field becomes a column (``names`` restricts them);
    for a map, ``names`` must be given and each becomes ``element_at``.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StructType):
        fields = names or [f.name for f in dtype.fields]
        return df.select(*keep, *[select_output(df, col, name).alias(name) for name in fields])
    if isinstance(dtype, T.MapType):
        if not names:
            raise ValueError("a map result needs the output names")
        return df.select(*keep, *[F.element_at(F.col(col), F.lit(n)).alias(n) for n in names])
    raise TypeError(f"{col} is neither a struct nor a map")


def select_output(df: DataFrame, col: str, key: str, required: bool = True) -> Column:
    """One named output of a result column.

    A struct field that does not exist is a :class:`MissingOutputError` when the
    plan is built. For maps a missing key is NULL in Spark even in ANSI mode, so
    a required key raises a runtime error instead of silently giving NULL.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StructType):
        if key not in dtype.fieldNames():
            if required:
                raise MissingOutputError(f"{col} has no output named {key!r}")
            return F.lit(None)
        return F.col(col)[key]
    if isinstance(dtype, T.MapType):
        value = F.element_at(F.col(col), F.lit(key))
        if not required:
            return value
        return F.when(F.map_contains_key(F.col(col), F.lit(key)), value).otherwise(
            F.raise_error(F.lit(f"{col} has no output named {key}")))
    raise TypeError(f"{col} is neither a struct nor a map")
