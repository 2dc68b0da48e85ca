"""Declared schemas of the roster, cohort calendar and event logs.

Every table is read with one of these schemas instead of inferring types,
so keys stay ``bigint``, ordinals ``int`` and event times naive
``timestamp_ntz`` whatever the file format.
"""

from pyspark.sql import types as T

ROSTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("pregunta_1", T.BooleanType()),
    T.StructField("pregunta_2", T.StringType()),
    T.StructField("pregunta_3", T.IntegerType()),
    T.StructField("encuesta_inicial", T.IntegerType()),
    T.StructField("encuesta_final", T.IntegerType()),
])

COHORTS = T.StructType([
    T.StructField("cohorte", T.StringType()),
    T.StructField("convencion", T.StringType()),
    T.StructField("momento", T.IntegerType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("jitter_dias", T.DoubleType()),
    T.StructField("inicio", T.TimestampNTZType()),
    T.StructField("fin", T.TimestampNTZType()),
    T.StructField("n_sesiones", T.IntegerType()),
    T.StructField("n_trabajos", T.IntegerType()),
])

SESSION_LOG = T.StructType([
    T.StructField("evento_id", T.StringType()),
    T.StructField("estudiante_id", T.LongType()),
    T.StructField("sesion_num", T.IntegerType()),
    T.StructField("tipo_asistencia", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("cohorte", T.StringType()),
])

ASSIGNMENT_LOG = T.StructType([
    T.StructField("evento_id", T.StringType()),
    T.StructField("estudiante_id", T.LongType()),
    T.StructField("trabajo_num", T.IntegerType()),
    T.StructField("entregado", T.BooleanType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("cohorte", T.StringType()),
])

# Legacy dense session exports carry an unnamed, always-null column after the
# timestamp; it is declared so the files load, and dropped right after.
DENSE_SESSION_LOG = T.StructType(
    SESSION_LOG.fields[:5]
    + [T.StructField("columna_extra", T.StringType())]
    + SESSION_LOG.fields[5:])

DENSE_ASSIGNMENT_LOG = ASSIGNMENT_LOG

# Receipt log: every row of both sparse logs with the time the platform got it.
RECEIPT_LOG = T.StructType([
    T.StructField("recepcion_id", T.LongType()),
    T.StructField("log", T.StringType()),
    T.StructField("estudiante_id", T.LongType()),
    T.StructField("item_num", T.IntegerType()),
    T.StructField("tipo_asistencia", T.StringType()),
    T.StructField("entregado", T.BooleanType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("recibido", T.TimestampNTZType()),
    T.StructField("cohorte", T.StringType()),
])

# Convention labels of the cohort calendar: sparse logs store positive
# events only, dense legacy logs store one row per student and item.
SPARSE = "positivos"
DENSE = "completo"
