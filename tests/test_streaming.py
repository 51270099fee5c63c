import datetime as dt
import os

from pyspark.sql import functions as F

from starload.streaming import validation as V
from tests.conftest import feed_frame


def _row(i, fecha, dias, multa, total, sede="Sala Norte"):
    return (str(i), fecha, "Alumno", "IDGS", "Libro", "Cat", str(dias), str(multa), sede, str(total))


# Three made-up feed files; the second and third arrive together after the first run.
FILE_A = [_row(1, "2026-01-09", 2, 5, 10), _row(2, "2026-01-09", 1, 5, 6), _row(1, "2026-01-09", 2, 5, 10)]
FILE_B = [_row(1, "2026-01-10", 1, 5, 5), _row(3, "2026-01-01", 2, 5, 10, "SALA NORTE"),
          _row(4, "2026-01-10", 3, 5, 15)]
FILE_C = [_row(2, "2026-01-11", 1, 5, 5), _row(5, "2026-01-11", 1, 5, 5, "  sala norte ")]

DUP, BAD = "id_prestamo duplicado", "total_multa incorrecto"
EXPECTED = {
    ("a.csv", 2): (1, True, None), ("a.csv", 3): (2, False, BAD), ("a.csv", 4): (1, False, DUP),
    ("b.csv", 2): (1, False, DUP), ("b.csv", 3): (3, True, None), ("b.csv", 4): (4, True, None),
    ("c.csv", 2): (2, False, DUP), ("c.csv", 3): (5, True, None),
}


def _land(spark, landing, records, name, day):
    feed_frame(spark, records, name, dt.datetime(2026, 1, day, 8, 0, 0)).coalesce(1) \
        .write.mode("append").parquet(landing)


def _frames(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "tables")
    _land(spark, landing, FILE_A, "a.csv", 10)
    V.run_validation(spark, landing, root)
    _land(spark, landing, FILE_B, "b.csv", 11)
    _land(spark, landing, FILE_C, "c.csv", 12)
    return V.run_validation(spark, landing, root)


def test_classification_survives_restart(spark, scratch_dir):
    job = _frames(spark, scratch_dir)
    got = {(r.archivo_origen, r.fila_csv): (r.id_prestamo, r.valido, r.motivo)
           for r in V.classified(job).collect()}
    assert got == EXPECTED
    assert V.classified(job).count() == len(EXPECTED)
    rejects = spark.read.parquet(job.path("rechazos"))
    assert rejects.count() == 4
    firsts = sorted((r.id_prestamo, r.archivo_origen, r.fila_csv) for r in V.first_rows(job).collect())
    assert firsts == [(1, "a.csv", 2), (2, "a.csv", 3), (3, "b.csv", 3), (4, "b.csv", 4), (5, "c.csv", 3)]


def test_replayed_batch_does_not_repeat_rows(spark, scratch_dir):
    job = _frames(spark, scratch_dir)
    batches = sorted(r.lote for r in spark.read.parquet(job.path("validados")).select("lote").distinct().collect())
    last = batches[-1]
    replay = spark.read.parquet(job.path("validados")).where(F.col("lote") == last).select("archivo_origen")
    files = [r.archivo_origen for r in replay.distinct().collect()]
    landed = spark.read.parquet(os.path.join(scratch_dir, "landing")).where(F.col("archivo_origen").isin(files))
    job.process(landed, last)
    got = {(r.archivo_origen, r.fila_csv): (r.id_prestamo, r.valido, r.motivo)
           for r in V.classified(job).collect()}
    assert got == EXPECTED and V.classified(job).count() == len(EXPECTED)


def test_late_rows_daily_fines_and_monitor(spark, scratch_dir):
    job = _frames(spark, scratch_dir)
    late = [(r.archivo_origen, r.fila_csv, str(r.fecha), r.retraso_dias) for r in V.late_rows(job).collect()]
    assert late == [("b.csv", 3, "2026-01-01", 10)]
    daily = sorted((r.sede, str(r.fecha), r.prestamos, str(r.total_multas)) for r in V.daily_fines(job).collect())
    # every spelling of the branch folds to the one seen first in stream order
    assert daily == [("Sala Norte", "2026-01-09", 1, "10.00"), ("Sala Norte", "2026-01-10", 1, "15.00"),
                     ("Sala Norte", "2026-01-11", 1, "5.00")]
    mon = sorted((r.archivo_origen, r.filas, r.duplicados, r.incorrectos, r.ultima_fila)
                 for r in V.file_monitor(job).collect())
    assert mon == [("a.csv", 3, 1, 1, 4), ("b.csv", 3, 1, 0, 4), ("c.csv", 2, 1, 0, 3)]
