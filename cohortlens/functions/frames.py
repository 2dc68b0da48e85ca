"""Small literal DataFrames built on the JVM side.

A frame made from a Python list is planned as a Python RDD scan, which
starts Python workers; these helpers express the same rows as literals, so
they stay inside the JVM plan (and fold into it when joined).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession, rows: list[tuple], columns: list[tuple[str, str]]
                 ) -> DataFrame:
    """``rows`` as a DataFrame with ``columns`` given as ``(name, sql type)`` pairs."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in columns])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, columns)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
