"""Run a user's own Python function on each row, returning one value or named outputs.

``apply_task`` wraps the function in an Arrow-batched Python UDF (rows move
between the JVM and Python in columnar batches) and, for named outputs,
returns a struct that ``named_outputs`` splits into columns. Calls chain with
``DataFrame.transform``. Spark may retry a task, so functions must be safe to
run more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _guarded(fn: Callable[..., Any], on_error: str) -> Callable[..., Any]:
    if on_error == "raise":
        return fn

    def call(*args: Any) -> Any:
        try:
            return fn(*args)
        except Exception:
            return None
    return call


def apply_task(df: DataFrame, fn: Callable[..., Any], inputs: Sequence[str], output: str,
               return_type: T.DataType, multiple_outputs: bool = False,
               on_error: str = "raise") -> DataFrame:
    """Add ``fn(*inputs)`` as column ``output`` (or, with ``multiple_outputs`` and a
    struct ``return_type``, as one column per field).

    ``on_error="null"`` turns an exception for one row into a null result
    instead of failing the job; ``"raise"`` keeps the task's failure.
    """
    udf = F.udf(_guarded(fn, on_error), return_type, useArrow=True)
    out = df.withColumn(output, udf(*[F.col(c) for c in inputs]))
    if multiple_outputs:
        if not isinstance(return_type, T.StructType):
            raise TypeError("multiple outputs need a struct return type")
        fields = [F.col(output)[f.name].alias(f.name) for f in return_type.fields]
        out = out.select(*[c for c in df.columns], *fields)
    return out


def task(fn: Callable[..., Any], inputs: Sequence[str], output: str, return_type: T.DataType,
         multiple_outputs: bool = False, on_error: str = "raise") -> Callable[[DataFrame], DataFrame]:
    """``apply_task`` as a ``DataFrame -> DataFrame`` step for ``DataFrame.transform`` chains."""
    return lambda df: apply_task(df, fn, inputs, output, return_type, multiple_outputs, on_error)
