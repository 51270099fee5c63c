import datetime as dt

import pytest
from starload.plans.warehouse import UnloadableValuesError, Warehouse, add_files, run_load
from starload.schema import WAREHOUSE_TABLES
from tests.conftest import feed_frame
from tests.fixtures import SAMPLE

# A second file: a wrong total seen before, a new loan with old and new members, and a repeat of the first reject.
LATER = [
    ("77", "2026-03-20", "Ev Sand", "MED", "Bones", "Science", "2", "2", "Hill", "4"),
    ("78", "2026-03-20", "ADA FERN", "law", "Maps", "Travel", "1", "1", "Quay", "1"),
    ("79", "2026-03-02", "Flo Wren", "ART", "Tides", "Art", "1", "2", "Quay", "2"),
    ("79", "2026-03-02", "Flo Wren", "ART", "Tides", "Art", "1", "2", "Quay", "2"),
]


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def contents(warehouse, *without):
    return {name: rows(table) for name, table in warehouse.tables().items() if name not in without}


@pytest.fixture()
def feed(spark):
    return feed_frame(spark, SAMPLE, "a.csv").unionByName(feed_frame(spark, LATER, "b.csv"))


@pytest.fixture()
def log(spark):
    return spark.createDataFrame([(7, dt.datetime(2026, 1, 1), "old.csv", 3, 3, 0, "FINALIZADO_OK")], WAREHOUSE_TABLES["etl_log"])


def test_load_fills_all_tables_in_one_commit(spark, scratch_dir, log):
    warehouse = Warehouse(spark, scratch_dir)
    summary = run_load(feed_frame(spark, SAMPLE, "a.csv"), warehouse, dt.datetime(2026, 4, 1), "a.csv", history=log)
    assert (summary.filas_leidas, summary.filas_cargadas, summary.filas_rechazadas) == (8, 6, 2)
    assert warehouse.commit_number() == 1
    assert rows(warehouse.read("dim_alumno")) == [(1, "Ada Fern"), (2, "Bo Lind"), (3, "Cy Moss"), (4, "Di Rook")]
    assert rows(warehouse.read("dim_libro")) == [(1, "Tides", "Science"), (2, "Maps", "Travel"), (3, "Masks", "Theatre"), (4, "Bones", "Science")]
    errors = rows(warehouse.read("etl_errores").select("id_error", "fila_csv", "id_registro", "descripcion_error"))
    assert errors == [(1, 8, 77, "total_multa incorrecto"), (2, 9, 72, "id_prestamo duplicado")]
    assert rows(warehouse.read("etl_log"))[-1] == (8, dt.datetime(2026, 4, 1), "a.csv", 8, 6, 2, "FINALIZADO_CON_ERRORES")
    report = [r[0] for r in warehouse.read("reporte_ejecucion").collect()]
    assert "Filas cargadas: 6" in report and report[-1] == "  - id_prestamo 72: id_prestamo duplicado (fila CSV 9)"


def test_unloadable_values_leave_the_warehouse_as_it_was(spark, scratch_dir, log):
    warehouse = Warehouse(spark, scratch_dir)
    run_load(feed_frame(spark, SAMPLE, "a.csv"), warehouse, history=log)
    before = contents(warehouse)
    bad = feed_frame(spark, [("90", None, "Ada Fern", "LAW", "Maps", "Travel", "1", "1", "Hill", "1")], "b.csv")
    for load in (run_load, add_files):
        with pytest.raises(UnloadableValuesError):
            load(bad, warehouse)
        assert contents(warehouse) == before


def test_two_loads_at_once_are_refused(spark, scratch_dir, log):
    warehouse = Warehouse(spark, scratch_dir)
    change = warehouse.change()
    change.replace("etl_log", log)
    warehouse.overwrite("etl_log", log.limit(0))
    with pytest.raises(RuntimeError):
        change.commit()
    assert warehouse.read("etl_log").count() == 0


def test_log_folders_are_merged_when_many(spark, scratch_dir, log, monkeypatch):
    monkeypatch.setattr("starload.sources.warehouse.MOST_FOLDERS", 2)
    warehouse = Warehouse(spark, scratch_dir)
    for _ in range(4):
        warehouse.append("etl_log", log)
    assert warehouse.read("etl_log").count() == 4
    assert len(warehouse.contents()["etl_log"]["folders"]) == 2
