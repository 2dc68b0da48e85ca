"""Structured Streaming jobs over the session and assignment logs.

Logs are read as file streams; roster and cohort calendar are static
tables. Each job keeps its progress and aggregation state in a checkpoint
under the shared working folder, so a stopped job resumes where it left off
without losing or double-counting rows. After each micro-batch the job
writes its result as a new committed version of a table (see
:mod:`cohortlens.sources.outputs`), so a replayed batch never duplicates
rows. No watermark drops data: late rows update their cell or day.

Every job function returns after processing all rows available now
(``availableNow`` trigger) and reads back the maintained table; the same
streaming plans run unchanged with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions import expressions as X
from cohortlens.functions.frames import literal_rows
from cohortlens.operators import cells as C
from cohortlens.operators import monitoring as M
from cohortlens.plans.quality import CLEAN, QUARANTINE_COLUMNS, QUARANTINED, classify
from cohortlens.session import input_key, job_folder, partitions_for
from cohortlens.sources import outputs
from cohortlens.sources import tables as T
from cohortlens.sources.schemas import SPARSE

BATCH_COMMITS = "_batches"
# An event is late when it is this many days older than the newest one received by the day before.
LATE_AFTER_DAYS = 7


def read_log_stream(spark: SparkSession, base_dir: str, name: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one log table, with its declared schema.

    A batch takes all files that have arrived, unless ``files_per_batch``
    limits them. A table stored as one file is picked out of its folder with
    a name filter.
    """
    schema = T.TABLE_SCHEMAS[name]
    path = T.table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        parent, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _state_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    return job_folder(spark, f"streams/{job}/{input_key(base_dir)}")


def _run_available(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def commit_batch(df: DataFrame, table_dir: str, batch_id: int, *parts: str) -> None:
    """Write one micro-batch's rows as a new version and commit it under its batch id.

    ``parts`` are columns by which its files are parted. A replay of the same batch id after a failure commits a newer version;
    readers take one version per batch id, so rows are never duplicated.
    """
    version = outputs.new_version()
    df.write.mode("errorifexists").partitionBy(*parts).parquet(f"{table_dir}/version={version}")
    literal_rows(df.sparkSession, [(batch_id, version)], [("batch", "long"), ("version", "string")]).coalesce(
        1).write.mode("append").json(f"{table_dir}/{BATCH_COMMITS}")


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed micro-batches of an append table (latest version per batch id).

    The log of batches is joined as a table, so the driver never lists them.
    """
    try:
        log = spark.read.schema("batch long, version string").json(f"{table_dir}/{BATCH_COMMITS}")
        empty = spark.createDataFrame([], schema)
        rows = (spark.read.schema(StructType([*empty.schema.fields]).add("version", "string"))
                .option("basePath", table_dir).parquet(f"{table_dir}/version=*"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    latest = log.groupBy("batch").agg(F.max("version").alias("version"))
    return rows.join(latest, "version", "left_semi").select(empty.columns)


def add_counts(counts: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add a batch's counts (the last column) to the running counts of a table.

    A replayed batch starts again from the counts before it, so no row
    counts twice.
    """
    *keys, total = counts.columns
    before = outputs.read_parts(counts.sparkSession, table_dir, counts.schema, before=batch_id)
    summed = before.unionByName(counts).groupBy(*keys).agg(F.sum(total).alias(total))
    outputs.write_parts(summed.withColumn("tabla", F.lit("conteos")), table_dir, "tabla", ["conteos"],
                        batch_id)


def stream_attendance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-cohort, per-session attendance counts as session events stream in.

    Each micro-batch adds its counts to the table of counts; the share of
    the roster is computed on read.
    """
    state = _state_dir(spark, "asistencia_por_sesion", base_dir)
    roster = T.read_roster(spark, base_dir, check=False)
    status = F.col("tipo_asistencia")
    kept = read_log_stream(spark, base_dir, "sesiones").where(
        status.isNotNull() & (status != X.ABSENT))

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_counts(batch.groupBy("cohorte", C.SESSION_ITEM).agg(F.count(F.lit(1)).alias("cnt")),
                   f"{state}/conteos", batch_id)

    _run_available(kept.writeStream.foreachBatch(publish), f"{state}/checkpoint")
    counts = outputs.read_parts(spark, f"{state}/conteos", "cohorte string, sesion_num int, cnt long")
    n = roster.select(F.count(F.lit(1))).scalar()
    return counts.select("cohorte", C.SESSION_ITEM, "cnt",
                         X.percent_half_up("cnt", n).alias("pct"))


def _events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_log_stream(spark, base_dir, "sesiones").select(
        "cohorte", "estudiante_id", "timestamp")
    t = read_log_stream(spark, base_dir, "trabajos").select(
        "cohorte", "estudiante_id", "timestamp")
    return s.unionByName(t)


def stream_daily_active_students(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and day: active students and rows, maintained incrementally.

    Two streams over both logs add to running counts: one counts the batch's
    rows per day (no state), the other keeps the (cohort, day, student) keys
    already seen and emits only new ones, so each batch adds its newly
    active students per day. Late rows update their own day.
    """
    state = _state_dir(spark, "activos_por_dia", base_dir)
    events = (_events_stream(spark, base_dir).where(F.col("timestamp").isNotNull())
              .withColumn("dia", F.to_date("timestamp")))

    def rows_per_day(batch: DataFrame, batch_id: int) -> None:
        add_counts(batch.groupBy("cohorte", "dia").agg(F.count(F.lit(1)).alias("filas")),
                   f"{state}/filas", batch_id)

    def new_students_per_day(batch: DataFrame, batch_id: int) -> None:
        add_counts(batch.groupBy("cohorte", "dia").agg(
            F.count(F.lit(1)).alias("estudiantes_activos")), f"{state}/nuevos", batch_id)

    _run_available(events.writeStream.foreachBatch(rows_per_day), f"{state}/filas_checkpoint")
    first_seen = (events.where(F.col("estudiante_id").isNotNull())
                  .dropDuplicates(["cohorte", "dia", "estudiante_id"]))
    _run_available(first_seen.writeStream.foreachBatch(new_students_per_day),
                   f"{state}/nuevos_checkpoint")
    rows = outputs.read_parts(spark, f"{state}/filas", "cohorte string, dia date, filas long")
    students = outputs.read_parts(spark, f"{state}/nuevos",
                                  "cohorte string, dia date, estudiantes_activos long")
    return rows.join(students, ["cohorte", "dia"], "left").select(
        "cohorte", "dia",
        F.coalesce("estudiantes_activos", F.lit(0)).cast("long").alias("estudiantes_activos"),
        F.col("filas").cast("long").alias("filas"))


def _both_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of both logs as one stream in a common layout."""
    s = read_log_stream(spark, base_dir, "sesiones").select(
        F.lit("s").alias("log"), "cohorte", "estudiante_id",
        F.col(C.SESSION_ITEM).alias("item"), "evento_id", "timestamp",
        "tipo_asistencia", F.lit(None).cast("boolean").alias("entregado"))
    t = read_log_stream(spark, base_dir, "trabajos").select(
        F.lit("t").alias("log"), "cohorte", "estudiante_id",
        F.col(C.ASSIGNMENT_ITEM).alias("item"), "evento_id", "timestamp",
        F.lit(None).cast("string").alias("tipo_asistencia"), "entregado")
    return s.unionByName(t)


CELL = ["log", "cohorte", "estudiante_id", "item"]
CELL_COUNTS = ["n_filas", "n_en_vivo", "n_grabacion", "n_entregado"]


def _cells(rows: DataFrame) -> DataFrame:
    status = F.col("tipo_asistencia")
    return rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_filas"),
        F.count_if(status == X.LIVE).alias("n_en_vivo"),
        F.count_if(status == X.RECORDING).alias("n_grabacion"),
        F.count_if(F.col("entregado")).alias("n_entregado"),
        F.min("timestamp").alias("ts_min"),
        F.max("timestamp").alias("ts_max"),
        F.min(X.first_row_key("timestamp", "evento_id", "tipo_asistencia", "entregado"))
        .alias("primera"))


def monitoring_stream_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-cohort monitoring table kept current while both logs stream in.

    The cells (first row, counts, time bounds) are kept as a table in one
    part per cohort. A batch merges its own cells into those of the cohorts
    it has rows of, and rebuilds the monitoring table of these cohorts only.
    That includes cohorts that the calendar doesn't list yet; the calendar
    decides only which are returned. When the roster has changed since the
    last run, the tables of all cohorts are rebuilt from their cells.
    """
    state = _state_dir(spark, "monitoreo", base_dir)
    listed = T.listed_cohorts(spark, base_dir, SPARSE)
    roster = T.read_roster(spark, base_dir)
    rows = _both_logs(spark, base_dir)
    cell_schema = _cells(rows).schema

    def cells_of(cohorts: list[str], before: int | None = None) -> DataFrame:
        return outputs.read_parts(spark, f"{state}/celdas", cell_schema, before).where(
            F.col("cohorte").isin(cohorts))

    def table_of(cohorts: list[str], totals: DataFrame | None = None) -> DataFrame:
        cells = cells_of(cohorts)
        s_cells = cells.where(F.col("log") == "s").withColumnRenamed("item", C.SESSION_ITEM)
        a_cells = cells.where(F.col("log") == "t").withColumnRenamed("item", C.ASSIGNMENT_ITEM)
        if totals is None:
            totals = M.inferred_rows(s_cells, a_cells)
        return M.monitoring_from_cells(roster, s_cells, a_cells, M.cohort_frame(spark, cohorts), totals)

    def rebuild(cohorts: list[str], batch_id: int = 0) -> None:
        with partitions_for(spark, cells_of(cohorts).count() + roster.count() * len(cohorts)):
            outputs.write_parts(table_of(cohorts), f"{state}/tabla", "cohorte", cohorts, batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = dict(batch.groupBy("cohorte").count().collect())
        changed = list(counts)
        before = cells_of(changed, batch_id)
        merged = before.unionByName(_cells(batch)).groupBy(*CELL).agg(
            *[F.sum(name).alias(name) for name in CELL_COUNTS], F.min("ts_min").alias("ts_min"),
            F.max("ts_max").alias("ts_max"), F.min("primera").alias("primera"))
        with partitions_for(spark, before.count() + sum(counts.values())):
            outputs.write_parts(merged, f"{state}/celdas", "cohorte", changed, batch_id)
        rebuild(changed, batch_id)

    _run_available(rows.writeStream.foreachBatch(publish), f"{state}/checkpoint")
    content = roster.select(F.count(F.lit(1)).alias("filas"), F.bit_xor(F.xxhash64(*roster.columns)).alias("suma"))
    seen = outputs.latest_version(spark, f"{state}/lista")
    same = seen is not None and spark.read.schema(content.schema).parquet(seen).first() == content.first()
    done = outputs.part_versions(spark, f"{state}/tabla")
    stale = [row[0] for row in listed.collect() if not same or f"p-{row[0]}" not in done]
    if stale:
        rebuild(stale)
    if not same:
        outputs.write_version(content, f"{state}/lista")
    no_totals = literal_rows(spark, [], [("cohorte", "string"), ("n_sesiones", "int"), ("n_trabajos", "int")])
    return T.in_cohorts(outputs.read_parts(spark, f"{state}/tabla", table_of([], no_totals).schema), listed)


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate both logs as they stream in: clean rows and quarantined rows, per batch.

    Each log is its own stream with its own checkpoint. Every batch is
    classified against the static roster and calendar, and its rows are
    committed under the batch id: one pass writes both tables, as the parts
    ``limpio`` and ``cuarentena``, since the roster lookup shuffles the batch.
    """
    roster = T.read_roster(spark, base_dir, check=False)
    cohorts = T.read_cohorts(spark, base_dir)
    state = _state_dir(spark, "validacion", base_dir)
    for kind in ("sesiones", "trabajos"):
        def publish(batch: DataFrame, batch_id: int, kind=kind) -> None:
            part = F.when(F.col("motivo").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINED))
            commit_batch(classify(batch, kind, roster, cohorts).withColumn("log", F.lit(kind))
                         .withColumn("tabla", part), f"{state}/{kind}", batch_id, "tabla")
        _run_available(read_log_stream(spark, base_dir, kind).writeStream.foreachBatch(publish),
                       f"{state}/{kind}_checkpoint")
    return validated_rows(spark, base_dir, QUARANTINED).select("log", *QUARANTINE_COLUMNS)


def validated_rows(spark: SparkSession, base_dir: str, part: str) -> DataFrame:
    """The ``CLEAN`` or ``QUARANTINED`` rows of both logs that :func:`stream_quarantine` has written."""
    state = _state_dir(spark, "validacion", base_dir)
    schema = ("evento_id string, estudiante_id bigint, item_num int, estado string, "
              "timestamp timestamp_ntz, cohorte string, motivo string, log string, tabla string")
    parts = [read_batches(spark, f"{state}/{kind}", schema) for kind in ("sesiones", "trabajos")]
    return parts[0].unionByName(parts[1]).where(F.col("tabla") == part).drop("tabla")


RECEIPTS = ("recepcion_id long, log string, cohorte string, estudiante_id long, item_num int, "
            "timestamp timestamp_ntz, recibido timestamp_ntz, dia date")


def _watermarks(newest: DataFrame) -> DataFrame:
    """Per log and day of receipt: the newest event of earlier days, less the allowed delay."""
    earlier = Window.partitionBy("log").orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    return newest.select("log", "dia", (F.max("ultima").over(earlier)
                                        - F.make_dt_interval(F.lit(LATE_AFTER_DAYS))).alias("marca"))


def stream_late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that were older than the watermark of the day on which they were received.

    The newest event time per log and day of receipt is kept as a small
    table (one row per day), from which the watermarks follow. A batch can
    raise those of days already read, if its files came out of order, so it
    judges anew the rows of every day that it touches or whose watermark
    changed; the late rows are kept as a table in one part per day.
    """
    state = _state_dir(spark, "tardios", base_dir)
    newest_schema = "log string, dia date, ultima timestamp_ntz"

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("dia", F.to_date("recibido")).select(
            *spark.createDataFrame([], RECEIPTS).columns)
        # Parted by day, so that only the days to judge are read again.
        commit_batch(rows, f"{state}/recibidas", batch_id, "dia")
        received = read_batches(spark, f"{state}/recibidas", RECEIPTS)
        before = outputs.read_parts(spark, f"{state}/ultimas", newest_schema, before=batch_id)
        batch_days = rows.groupBy("log", "dia").agg(F.max("timestamp").alias("ultima"))
        newest = before.unionByName(batch_days).groupBy("log", "dia").agg(F.max("ultima").alias("ultima"))
        outputs.write_parts(newest.withColumn("tabla", F.lit("dias")), f"{state}/ultimas", "tabla",
                            ["dias"], batch_id)
        marks = _watermarks(outputs.read_parts(spark, f"{state}/ultimas", newest_schema))
        old = _watermarks(before).withColumnRenamed("marca", "anterior")
        raised = marks.join(old, ["log", "dia"], "left").where(~F.col("marca").eqNullSafe(F.col("anterior")))
        days = [row[0] for row in
                raised.select("dia").union(batch_days.select("dia")).distinct().collect()]
        late = received.where(F.col("dia").isin(days)).join(F.broadcast(marks), ["log", "dia"]).where(
            F.col("timestamp") < F.col("marca"))
        outputs.write_parts(late, f"{state}/tardias", "dia", days, batch_id)

    _run_available(read_log_stream(spark, base_dir, "recepciones").writeStream.foreachBatch(publish),
                   f"{state}/checkpoint")
    late = outputs.read_parts(spark, f"{state}/tardias", f"{RECEIPTS}, marca timestamp_ntz")
    return late.drop("dia").withColumn(
        "retraso_horas", F.timestamp_diff("MICROSECOND", "timestamp", "marca") / 3_600_000_000.0)
