"""Data-quality jobs: validation with quarantine, audits of dirty rows, roster checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions import expressions as X
from cohortlens.functions import text
from cohortlens.operators import cells as C
from cohortlens.operators import monitoring as M
from cohortlens.operators.skew import join_splitting_hot_keys
from cohortlens.session import input_key, job_folder
from cohortlens.sources import outputs
from cohortlens.sources import tables as T

# Reasons a log row is quarantined, in the order they are checked.
REASONS = ["cohorte_desconocida", "estudiante_nulo", "estudiante_desconocido", "item_nulo",
           "item_fuera_de_rango", "timestamp_nulo", "estado_invalido"]

# The two parts of a validated log.
CLEAN, QUARANTINED = "limpio", "cuarentena"

QUARANTINE_COLUMNS = ["evento_id", "estudiante_id", "item_num", "estado", "timestamp",
                      "cohorte", "motivo"]


def _normalised_log(log: DataFrame, kind: str, *more: str) -> DataFrame:
    """A sparse log in the common layout ``item_num, estado, valido``, and ``more`` of its columns."""
    if kind == "sesiones":
        estado = F.col("tipo_asistencia")
        return log.select("evento_id", "estudiante_id",
                          F.col(C.SESSION_ITEM).alias("item_num"), estado.alias("estado"),
                          "timestamp", "cohorte",
                          F.coalesce(X.is_attended(estado), F.lit(False)).alias("valido"), *more)
    return log.select("evento_id", "estudiante_id",
                      F.col(C.ASSIGNMENT_ITEM).alias("item_num"),
                      F.col("entregado").cast("string").alias("estado"),
                      "timestamp", "cohorte",
                      F.coalesce(F.col("entregado"), F.lit(False)).alias("valido"), *more)


def classify(log: DataFrame, kind: str, roster: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every log row with ``motivo``: its first failed check, null when valid.

    The calendar is a broadcast dimension; roster membership is looked up
    with a join that isolates hot student keys, so one busy account does not
    become one giant task.
    """
    total_col = "n_sesiones" if kind == "sesiones" else "n_trabajos"
    rows = _normalised_log(log, kind)
    calendar = cohorts.select("cohorte", F.col(total_col).alias("_total"),
                              F.lit(True).alias("_cohorte_ok"))
    rows = rows.join(F.broadcast(calendar), "cohorte", "left")
    members = roster.select(F.col("id").alias("estudiante_id"),
                            F.lit(True).alias("_en_roster"))
    rows = join_splitting_hot_keys(rows, members, "estudiante_id")
    item = F.col("item_num")
    motivo = (F.when(F.col("_cohorte_ok").isNull(), F.lit(REASONS[0]))
              .when(F.col("estudiante_id").isNull(), F.lit(REASONS[1]))
              .when(F.col("_en_roster").isNull(), F.lit(REASONS[2]))
              .when(item.isNull(), F.lit(REASONS[3]))
              .when((item < 1) | (item > F.col("_total")), F.lit(REASONS[4]))
              .when(F.col("timestamp").isNull(), F.lit(REASONS[5]))
              .when(~F.col("valido"), F.lit(REASONS[6])))
    return rows.select(*QUARANTINE_COLUMNS[:-1], motivo.alias("motivo"))


def split_log(spark: SparkSession, base_dir: str, kind: str, out_dir: str | None = None
              ) -> DataFrame:
    """Quarantined rows of one sparse log; with ``out_dir``, also write both tables.

    One pass over the log writes both, as the parts ``limpio`` and
    ``cuarentena`` of one output, in the log's own columns and with the
    reason. Each write is a new committed version, so a rerun over the same
    input replaces both tables; :func:`split_table` reads them.
    """
    log = T.read_sessions(spark, base_dir) if kind == "sesiones" else \
        T.read_assignments(spark, base_dir)
    classified = classify(log, kind, T.read_roster(spark, base_dir, check=False),
                          T.read_cohorts(spark, base_dir))
    if out_dir is None:
        return classified.where(F.col("motivo").isNotNull())
    own = classified.select(
        "evento_id", "estudiante_id", F.col("item_num").alias(_item_column(kind)),
        F.col("estado").alias("tipo_asistencia") if kind == "sesiones"
        else F.col("estado").cast("boolean").alias("entregado"),
        "timestamp", "cohorte", "motivo",
        F.when(F.col("motivo").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINED)).alias("tabla"))
    outputs.write_version(own, f"{out_dir}/{kind}", partition_by=["tabla"])
    return _normalised_log(split_table(spark, out_dir, kind, QUARANTINED), kind, "motivo").select(
        *QUARANTINE_COLUMNS)


def _item_column(kind: str) -> str:
    return C.SESSION_ITEM if kind == "sesiones" else C.ASSIGNMENT_ITEM


def split_table(spark: SparkSession, out_dir: str, kind: str, part: str) -> DataFrame:
    """The ``CLEAN`` log (in its own columns) or its ``QUARANTINED`` rows, as last written."""
    log = T.TABLE_SCHEMAS[kind]
    schema = StructType([*log.fields]).add("motivo", "string").add("tabla", "string")
    rows = outputs.read_latest(spark, f"{out_dir}/{kind}", schema=schema).where(F.col("tabla") == part)
    return rows.drop("tabla") if part == QUARANTINED else rows.select(*log.fieldNames())


def split_log_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined session rows, without writing (lazy)."""
    return split_log(spark, base_dir, "sesiones")


def split_log_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined assignment rows, without writing (lazy)."""
    return split_log(spark, base_dir, "trabajos")


def quarantine_session_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the session log: write clean and quarantine tables, return the quarantine."""
    return split_log(spark, base_dir, "sesiones", job_folder(spark, f"validacion/{input_key(base_dir)}"))


def quarantine_assignment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the assignment log: write clean and quarantine tables, return the quarantine."""
    return split_log(spark, base_dir, "trabajos", job_folder(spark, f"validacion/{input_key(base_dir)}"))


def _quality_for(log: DataFrame, kind: str, roster: DataFrame, cohorts: DataFrame
                 ) -> DataFrame:
    """Dirty-row counts of one log per cohort.

    Row flags are summed per (cohort, student) first, so the roster is
    joined to one row per student instead of one row per event.
    """
    total_col = "n_sesiones" if kind == "sesiones" else "n_trabajos"
    rows = _normalised_log(log, kind).join(
        F.broadcast(cohorts.select("cohorte", F.col(total_col).alias("_total"))),
        "cohorte", "left")
    item = F.col("item_num")
    out_of_range = item.isNotNull() & (
        F.col("_total").isNull() | (item < 1) | (item > F.col("_total")))
    per_student = rows.groupBy("cohorte", "estudiante_id").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(item.isNull()).alias("item_nulo"),
        F.count_if(out_of_range).alias("item_fuera_de_rango"),
        F.count_if(F.col("timestamp").isNull()).alias("timestamp_nulo"),
        F.count_if(~F.col("valido")).alias("estado_invalido"))
    members = roster.select(F.col("id").alias("estudiante_id"), F.lit(True).alias("_en_roster"))
    per_student = per_student.join(members, "estudiante_id", "left")
    student = F.col("estudiante_id")
    summary = per_student.groupBy("cohorte").agg(
        F.sum("filas").alias("filas"),
        F.sum(F.when(student.isNull(), F.col("filas")).otherwise(0)).alias("estudiante_nulo"),
        F.sum(F.when(student.isNotNull() & F.col("_en_roster").isNull(), F.col("filas"))
              .otherwise(0)).alias("estudiante_desconocido"),
        F.sum("item_nulo").alias("item_nulo"),
        F.sum("item_fuera_de_rango").alias("item_fuera_de_rango"),
        F.sum("timestamp_nulo").alias("timestamp_nulo"),
        F.sum("estado_invalido").alias("estado_invalido"))
    events = rows.groupBy("cohorte").agg(F.count_distinct("evento_id").alias("_eventos"))
    resent = (rows.where(student.isNotNull() & item.isNotNull())
              .groupBy("cohorte", "estudiante_id", "item_num")
              .agg(F.count_distinct("evento_id").alias("_n"))
              .groupBy("cohorte").agg(F.count_if(F.col("_n") > 1).alias("celdas_reenviadas")))
    return (summary.join(events, "cohorte").join(resent, "cohorte", "left")
            .select("cohorte", F.lit(kind).alias("log"), "filas",
                    (F.col("filas") - F.col("_eventos")).alias("filas_repetidas"),
                    F.coalesce("celdas_reenviadas", F.lit(0)).alias("celdas_reenviadas"),
                    "estudiante_nulo", "estudiante_desconocido", "item_nulo",
                    "item_fuera_de_rango", "timestamp_nulo", "estado_invalido"))


def log_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and sparse log: counts of every kind of dirty row."""
    roster = T.read_roster(spark, base_dir, check=False)
    cohorts = T.read_cohorts(spark, base_dir)
    return (_quality_for(T.read_sessions(spark, base_dir), "sesiones", roster, cohorts)
            .unionByName(_quality_for(T.read_assignments(spark, base_dir), "trabajos",
                                      roster, cohorts)))


def duplicate_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the sparse logs with more than one row: rows, events, statuses, time bounds."""
    def audit(log: DataFrame, kind: str) -> DataFrame:
        rows = _normalised_log(log, kind).where(
            F.col("estudiante_id").isNotNull() & F.col("item_num").isNotNull())
        cells = rows.groupBy("cohorte", "estudiante_id", "item_num").agg(
            F.count(F.lit(1)).alias("n_filas"),
            F.count_distinct("evento_id").alias("n_eventos"),
            F.count_distinct("estado").alias("estados"),
            F.min("timestamp").alias("primera"),
            F.max("timestamp").alias("ultima"))
        return cells.where(F.col("n_filas") >= 2).select(
            F.lit(kind).alias("log"), "cohorte", "estudiante_id", "item_num", "n_filas",
            "n_eventos", "estados", "primera", "ultima")
    return (audit(T.read_sessions(spark, base_dir), "sesiones")
            .unionByName(audit(T.read_assignments(spark, base_dir), "trabajos")))


def orphan_events_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose student key is not on the roster, per log, cohort and key."""
    roster = T.read_roster(spark, base_dir, check=False).select(
        F.col("id").alias("estudiante_id"))

    def orphans(log: DataFrame, kind: str) -> DataFrame:
        per_key = log.where(F.col("estudiante_id").isNotNull()).groupBy(
            "cohorte", "estudiante_id").agg(
            F.count(F.lit(1)).alias("filas"),
            F.min("timestamp").alias("primera"),
            F.max("timestamp").alias("ultima"))
        return per_key.join(roster, "estudiante_id", "left_anti").select(
            F.lit(kind).alias("log"), "cohorte", "estudiante_id", "filas", "primera", "ultima")
    return (orphans(T.read_sessions(spark, base_dir), "sesiones")
            .unionByName(orphans(T.read_assignments(spark, base_dir), "trabajos")))


def unknown_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session status other than the two valid ones, its frequency and likely meaning.

    Statuses are counted first; the Unicode folding runs on the few
    distinct values only.
    """
    status = F.col("tipo_asistencia")
    counts = (T.read_sessions(spark, base_dir)
              .where(status.isNull() | ~X.is_attended(status))
              .groupBy(status.alias("estado")).agg(F.count(F.lit(1)).alias("filas")))
    return counts.select("estado", "filas", text.suggested_status("estado").alias("sugerido"))


def overcounted_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students whose percentages pass 100 because repeated or stray rows are counted."""
    sessions, assignments = T.read_sessions(spark, base_dir), T.read_assignments(spark, base_dir)
    summary = M.activity_summary(spark, sessions, assignments)
    flagged = summary.where((F.col("pct_asistencia") > 100.0) | (F.col("pct_entrega") > 100.0))

    def repeats(cells: DataFrame, item: str) -> DataFrame:
        return cells.where(F.col("estudiante_id").isNotNull()).groupBy(
            "cohorte", "estudiante_id").agg(
            (F.sum("n_filas") - F.count_if(F.col(item).isNotNull())).alias("r"))
    r = (repeats(C.session_cell_stats(sessions), C.SESSION_ITEM)
         .unionByName(repeats(C.assignment_cell_stats(assignments), C.ASSIGNMENT_ITEM))
         .groupBy("cohorte", "estudiante_id").agg(F.sum("r").alias("filas_repetidas")))
    return flagged.join(r, ["cohorte", "estudiante_id"], "left").select(
        "cohorte", "estudiante_id", "pct_asistencia", "pct_entrega",
        F.coalesce("filas_repetidas", F.lit(0)).cast("long").alias("filas_repetidas"))


def roster_checks(roster: DataFrame) -> DataFrame:
    """One row per roster id and failed intake check."""
    email = F.col("email")
    surveys_bad = F.lit(False)
    for survey in ("encuesta_inicial", "encuesta_final"):
        c = F.col(survey)
        surveys_bad = surveys_bad | F.coalesce(~c.isin(0, 1), F.lit(False))
    p3 = F.col("pregunta_3")
    failures = F.array(
        F.when(email.isNull() | ~text.has_one_at(text.trim_space(email)),
               F.lit("email_invalido")),
        F.when(F.col("username").isNull(), F.lit("username_nulo")),
        F.when(surveys_bad, F.lit("encuesta_fuera_de_rango")),
        F.when(p3.isNotNull() & ((p3 < 1) | (p3 > 5)), F.lit("pregunta_3_fuera_de_rango")))
    return roster.select("id", F.explode(F.array_compact(failures)).alias("motivo"))


def roster_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Validate the roster on intake.

    Loading fails on a null or repeated id. The checked roster is written (a
    new committed version) for the monitoring jobs, to ``out_dir`` or else
    the job folder of this input.
    Returns one row per student and failed field check.
    """
    roster = T.read_roster(spark, base_dir, check=True)
    out_dir = out_dir or job_folder(spark, f"roster/{input_key(base_dir)}")
    outputs.write_version(roster, f"{out_dir}/estudiantes")
    return roster_checks(roster)


def roster_duplicate_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster e-mails held by two or more students, ignoring case, spaces and Unicode form."""
    roster = T.read_roster(spark, base_dir, check=False)
    keyed = roster.select(text.canonical_email("email").alias("correo"), "id").where(
        F.col("correo").isNotNull())
    groups = keyed.groupBy("correo").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
    return groups.where(F.col("n") >= 2)


def contact_handles(roster: DataFrame, domain: str = "example.com") -> DataFrame:
    """Username and e-mail derived from each name by the handle rule, and whether they agree.

    The rule: first letter of the first name plus the surname(s) without
    spaces, lower-cased with accents kept, then a number (``id mod 990 +
    10``) and ``@domain``. ``coincide`` compares the stored username without
    its trailing digits with that base.
    """
    name = text.trim_space("name")
    first = F.substring_index(name, " ", 1)
    surname = F.when(F.instr(name, " ") > 0,
                     F.substring(name, F.instr(name, " ") + 1, 1 << 30)).otherwise(F.lit(""))
    base = F.lower(F.concat(F.substring(first, 1, 1), F.regexp_replace(surname, " ", "")))
    usuario = F.concat(base, (F.pmod(F.col("id"), F.lit(990)) + 10).cast("string"))
    stored = F.regexp_replace(F.col("username"), "[0-9]+$", "")
    return roster.select(
        "id",
        usuario.alias("usuario"),
        F.concat(usuario, F.lit("@" + domain)).alias("correo"),
        F.when(F.col("username").isNotNull(), stored == base).alias("coincide"))


def derive_contact_handles(spark: SparkSession, base_dir: str,
                           domain: str = "example.com") -> DataFrame:
    """Derived handles of every roster student and whether the stored username agrees."""
    return contact_handles(T.read_roster(spark, base_dir, check=False), domain)
