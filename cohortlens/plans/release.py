"""A copy of the course data for outside analysts, without names, contacts or original keys."""

from __future__ import annotations

import secrets
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T

LEAST_SECRET_BYTES = 16
# The only roster columns that leave, besides the substitute of the id.
ANSWERS = ["pregunta_1", "pregunta_3", "encuesta_inicial", "encuesta_final"]


def substitutes(secret: bytes, kind: str):
    """A function from a key column to 128-bit substitutes that only the holder of ``secret`` can work out.

    It is a keyed hash in Python workers: as arguments of built-in functions,
    the secret would stand in query plans and event logs.
    """
    if len(secret) < LEAST_SECRET_BYTES:
        raise ValueError(f"the secret needs {LEAST_SECRET_BYTES} bytes or more")
    key, person = blake2b(secret).digest(), kind.encode()

    def substitute(values: pd.Series) -> pd.Series:
        return values.map(lambda value: None if value is None else blake2b(
            value.encode(), digest_size=16, key=key, person=person).hexdigest())

    hashed = F.pandas_udf(substitute, "string")

    def apply(column: str) -> Column:
        return hashed(F.col(column).cast("string"))
    return apply


def release_for_research(spark: SparkSession, base_dir: str, out_dir: str,
                         secret: bytes | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the events of all four logs and the roster's answers; return both.

    ``persona`` stands for a student in both, ``evento`` for an event id.
    Releases with one secret can be linked to each other, so keep it if that is
    wanted. Without one, a new secret is made and forgotten.
    """
    if secret is None:
        secret = secrets.token_bytes(32)
    person, event = substitutes(secret, "persona"), substitutes(secret, "evento")
    status, done = F.lit(None).cast("string").alias("tipo_asistencia"), F.lit(None).cast("boolean").alias("entregado")

    def part(log: DataFrame, kind: str, item: str, *values: str | Column) -> DataFrame:
        return log.select("cohorte", F.lit(kind).alias("tipo_item"), "evento_id", "estudiante_id",
                          F.col(item).alias("item_num"), *values, "timestamp")

    parts = [part(read(spark, base_dir), "sesion", "sesion_num", "tipo_asistencia", done)
             for read in (T.read_sessions, T.read_dense_sessions)]
    parts += [part(read(spark, base_dir), "trabajo", "trabajo_num", status, "entregado")
              for read in (T.read_assignments, T.read_dense_assignments)]
    events = parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3]).select(
        "cohorte", "tipo_item", event("evento_id").alias("evento"), person("estudiante_id").alias("persona"),
        "item_num", "tipo_asistencia", "entregado", "timestamp")
    # In the order of the substitutes, as the roster's own order would tell who is who.
    roster = T.read_roster(spark, base_dir).select(person("id").alias("persona"), *ANSWERS).sort("persona")
    return tuple(spark.read.schema(table.schema).parquet(outputs.write_version(table, f"{out_dir}/{name}"))
                 for table, name in ((events, "eventos"), (roster, "personas")))


def research_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """The released events of a copy made with a new secret."""
    events, _ = release_for_research(spark, base_dir, job_folder(spark, f"investigacion/{input_key(base_dir)}"))
    return events
