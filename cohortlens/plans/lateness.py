"""How much weekly progress reports change once late events have arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import expressions as X
from cohortlens.operators import monitoring as M
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import SPARSE


def next_monday(time: Column) -> Column:
    """The first weekly report after a time: that Monday's midnight is later than it."""
    return F.next_day(time, "Mon")


def late_event_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sparse cohort and weekly report: late rows, changed students, and both mean scores.

    A report counts the events before its Monday. The reported version knows
    only the rows received by then, the final version all of them. Both
    follow from changes: each student carries the weeks in which their
    number of attended sessions or delivered assignments rises or falls, in
    either version, so the receipts are read twice and never copied per week.
    """
    calendar = T.read_cohorts(spark, base_dir).where(F.col("convencion") == SPARSE).select(
        "cohorte", "n_sesiones", "n_trabajos",
        F.sequence(next_monday(F.col("inicio")), next_monday(F.col("fin")), F.expr("INTERVAL 7 DAYS"))
        .alias("cortes"))
    receipts = T.in_cohorts(T.read_receipts(spark, base_dir).where(F.col("timestamp").isNotNull()), calendar)
    weeks = F.broadcast(calendar)

    # rows per span of weeks in which they are missing, then per week
    missing = receipts.groupBy("cohorte", next_monday(F.col("timestamp")).alias("desde"),
                               F.to_date("recibido").alias("hasta")).count().where("desde <= hasta")
    late = (missing.join(weeks, "cohorte").select("cohorte", "count", F.explode(F.filter(
        "cortes", lambda c: c.between(F.col("desde"), F.col("hasta")))).alias("corte"))
        .groupBy("cohorte", "corte").agg(F.sum("count").alias("filas_tardias")))

    changes = _changes(receipts, weeks).groupBy("cohorte", F.col("estudiante_id").alias("id")).agg(
        F.collect_list(F.struct("semana", "log", "informado", "final")).alias("cambios"))
    roster = T.read_roster(spark, base_dir).select("id", "encuesta_inicial", "encuesta_final")
    students = (M.roster_by_cohort(roster, calendar).join(weeks, "cohorte")
                .join(changes, ["cohorte", "id"], "left")
                .select("*", F.explode("cortes").alias("corte")))

    def count(log: str, version: str) -> Column:
        return F.aggregate(
            F.coalesce("cambios", F.array()), F.lit(0), lambda total, c: total + F.when(
                (c["log"] == log) & (c["semana"] <= F.col("corte")), c[version]).otherwise(0))
    counted = students.select(
        "*", *[count(log, version).alias(f"{version}_{log}")
               for log in ("sesiones", "trabajos") for version in ("informado", "final")])

    def score(version: str) -> Column:
        return (F.coalesce(X.ratio(f"{version}_sesiones", "n_sesiones"), F.lit(0.0)) * X.ATTENDANCE_WEIGHT
                + F.coalesce(X.ratio(f"{version}_trabajos", "n_trabajos"), F.lit(0.0)) * X.DELIVERY_WEIGHT
                + F.col("encuesta_inicial") * X.SURVEY_WEIGHT + F.col("encuesta_final") * X.SURVEY_WEIGHT)
    changed = ((F.col("informado_sesiones") != F.col("final_sesiones"))
               | (F.col("informado_trabajos") != F.col("final_trabajos")))
    reports = counted.groupBy("cohorte", "corte").agg(
        F.count_if(changed).alias("estudiantes_cambiados"),
        F.avg(score("informado")).alias("puntaje_informado"), F.avg(score("final")).alias("puntaje_final"))
    # reports exist for an empty roster too
    return (calendar.select("cohorte", F.explode("cortes").alias("corte"))
            .join(F.broadcast(late), ["cohorte", "corte"], "left")
            .join(reports, ["cohorte", "corte"], "left")
            .select("cohorte", "corte", F.coalesce("filas_tardias", F.lit(0)).alias("filas_tardias"),
                    F.coalesce("estudiantes_cambiados", F.lit(0)).alias("estudiantes_cambiados"),
                    "puntaje_informado", "puntaje_final"))


def _changes(receipts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per student, log and week: by how much their number of fulfilled items changes.

    A cell is fulfilled when its first row (lowest time, then receipt id) is
    an attendance, or any delivery row. In the final version that row is
    known from its own week on. In the reported version the first of the
    rows received so far counts, and an earlier event can still replace it.
    """
    planned = F.when(F.col("log") == "sesiones", F.col("n_sesiones")).otherwise(F.col("n_trabajos"))
    fulfilled = (F.col("log") == "trabajos") | F.coalesce(X.is_attended(F.col("tipo_asistencia")), F.lit(False))
    cell = ["cohorte", "estudiante_id", "log", "item_num"]
    firsts = (receipts.where(F.col("estudiante_id").isNotNull()).join(calendar, "cohorte")
              .where(F.col("item_num").between(1, planned))
              .groupBy(*cell, next_monday(F.greatest("timestamp", "recibido")).alias("semana"))
              .agg(F.min(F.struct("timestamp", "recepcion_id", fulfilled.cast("int").alias("cumplido")))
                   .alias("primera")))
    # one row per cell and week of receipt
    known = Window.partitionBy(*cell).orderBy("semana").rowsBetween(Window.unboundedPreceding, 0)
    order = Window.partitionBy(*cell).orderBy("semana")
    rows = firsts.select(
        *cell, "semana", F.min("primera").over(known)["cumplido"].alias("ahora"),
        F.min("primera").over(Window.partitionBy(*cell)).alias("primera"),
        F.row_number().over(order).alias("n")).withColumn(
        "antes", F.coalesce(F.lag("ahora").over(order), F.lit(0)))
    none = F.lit(0)
    steps = F.array(
        F.struct("semana", (F.col("ahora") - F.col("antes")).alias("informado"), none.alias("final")),
        F.struct(next_monday(F.col("primera.timestamp")).alias("semana"), none.alias("informado"),
                 F.when(F.col("n") == 1, F.col("primera.cumplido")).otherwise(0).alias("final")))
    return (rows.select("cohorte", "estudiante_id", "log", F.inline(steps))
            .where("informado <> 0 or final <> 0")
            .groupBy("cohorte", "estudiante_id", "log", "semana")
            .agg(F.sum("informado").cast("int").alias("informado"), F.sum("final").cast("int").alias("final")))
