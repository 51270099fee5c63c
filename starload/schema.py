"""Names, value lists and Spark schemas shared by the whole library.

Table names, column names and status values form the warehouse's data
contract and are kept in Spanish, as the loaded systems name them.
"""

from pyspark.sql import types as T

# The ten business columns every loan feed must carry, in their usual order.
REQUIRED_COLUMNS = [
    "id_prestamo", "fecha_prestamo", "alumno", "carrera", "libro",
    "categoria", "dias_prestamo", "multa_diaria", "sede", "total_multa",
]
# Text columns that are stripped and stored as dimension members.
TEXT_COLUMNS = ["alumno", "carrera", "libro", "categoria", "sede"]
# Columns that are parsed as numbers.
NUMERIC_COLUMNS = ["dias_prestamo", "multa_diaria", "total_multa"]

# Field values that CSV exports use for "no value"; each reads as missing.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]
# Label stored for a missing text value.
MISSING_LABEL = "nan"

# Reject reasons, in the order the rules are applied.
REASON_DUPLICATE = "id_prestamo duplicado"
REASON_BAD_TOTAL = "total_multa incorrecto"

# Run statuses written to the run log.
STATUS_OK = "FINALIZADO_OK"
STATUS_WITH_ERRORS = "FINALIZADO_CON_ERRORES"
COMPLETED_STATUSES = [STATUS_OK, STATUS_WITH_ERRORS]

# Collation under which text members compare: case- and accent-insensitive.
MEMBER_COLLATION = "UNICODE_CI_AI"

# Storage limits of the warehouse columns (characters) and measures.
TEXT_LIMITS = {"alumno": 150, "libro": 150, "carrera": 100, "categoria": 100, "sede": 100}
MAX_FINE = "99999999.99"

# Feed order: file name, then record position inside the file.
FEED_ORDER = ["archivo_origen", "fila_csv"]
# The place of a classified row in that order, as one number.
PLACE = "_lugar"

# Default report title.
REPORT_TITLE = "Carga de prestamos: informe de la ejecucion"

DIM_ALUMNO = T.StructType([
    T.StructField("id_alumno", T.LongType()), T.StructField("alumno", T.StringType())])
DIM_CARRERA = T.StructType([
    T.StructField("id_carrera", T.LongType()), T.StructField("carrera", T.StringType())])
DIM_LIBRO = T.StructType([
    T.StructField("id_libro", T.LongType()), T.StructField("libro", T.StringType()),
    T.StructField("categoria", T.StringType())])
DIM_SEDE = T.StructType([
    T.StructField("id_sede", T.LongType()), T.StructField("sede", T.StringType())])
DIM_FECHA = T.StructType([
    T.StructField("id_fecha", T.LongType()), T.StructField("fecha", T.DateType()),
    T.StructField("anio", T.IntegerType()), T.StructField("mes", T.IntegerType()),
    T.StructField("dia", T.IntegerType())])
FACT_PRESTAMOS = T.StructType([
    T.StructField("id_prestamo", T.LongType()), T.StructField("id_fecha", T.LongType()),
    T.StructField("id_alumno", T.LongType()), T.StructField("id_carrera", T.LongType()),
    T.StructField("id_libro", T.LongType()), T.StructField("id_sede", T.LongType()),
    T.StructField("dias_prestamo", T.IntegerType()),
    T.StructField("multa_diaria", T.DecimalType(10, 2)),
    T.StructField("total_multa", T.DecimalType(10, 2))])
ETL_ERRORES = T.StructType([
    T.StructField("id_error", T.LongType()), T.StructField("fecha_error", T.TimestampNTZType()),
    T.StructField("archivo_origen", T.StringType()), T.StructField("fila_csv", T.LongType()),
    T.StructField("id_registro", T.LongType()), T.StructField("descripcion_error", T.StringType()),
    T.StructField("datos_originales", T.StringType())])
ETL_LOG = T.StructType([
    T.StructField("id_log", T.LongType()), T.StructField("fecha_ejecucion", T.TimestampNTZType()),
    T.StructField("archivo_origen", T.StringType()), T.StructField("filas_leidas", T.LongType()),
    T.StructField("filas_cargadas", T.LongType()), T.StructField("filas_rechazadas", T.LongType()),
    T.StructField("estado", T.StringType())])

# Warehouse tables and their schemas, dimensions first.
WAREHOUSE_TABLES = {
    "dim_alumno": DIM_ALUMNO, "dim_carrera": DIM_CARRERA, "dim_libro": DIM_LIBRO,
    "dim_sede": DIM_SEDE, "dim_fecha": DIM_FECHA, "fact_prestamos": FACT_PRESTAMOS,
    "etl_errores": ETL_ERRORES, "etl_log": ETL_LOG,
}

# Raw feed: one row per feed record, business fields still text.
FEED_SCHEMA = T.StructType(
    [T.StructField("archivo_origen", T.StringType()), T.StructField("fila_csv", T.LongType()),
     T.StructField("recibido_en", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS])
