"""Named queries: each takes a session and the folder holding the input tables.

These are the job entry points a scheduler calls.  Each reads the tables it
needs, builds the lazy star schema where needed and returns the result
DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.plans import analytics as A
from starload.plans import circulation
from starload.plans import feed_quality as Q
from starload.plans import forecast
from starload.plans.star import LoanStar, shared_star
from starload.sources.tables import read_feed, read_log


def _star(spark: SparkSession, folder: str, dimensions: bool = True) -> LoanStar:
    return shared_star(read_feed(spark, folder), dimensions)


def _feed_view(spark: SparkSession, folder: str) -> LoanStar:
    """A star for row-level views, which need no dimensions."""
    return _star(spark, folder, dimensions=False)


# Feed cleaning and validation
def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return Q.clean_text_view(_feed_view(spark, folder))


def coerce_date(spark: SparkSession, folder: str) -> DataFrame:
    return Q.coerce_date_view(_feed_view(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return Q.coerce_numeric_view(_feed_view(spark, folder))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.date_parts_view(_feed_view(spark, folder))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cast_measures_view(_feed_view(spark, folder))


def required_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.required_null_audit(read_feed(spark, folder))


def duplicate_key_rule(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_key_view(_feed_view(spark, folder))


def amount_consistency_rule(spark: SparkSession, folder: str) -> DataFrame:
    return Q.amount_consistency_view(_feed_view(spark, folder))


def validate_split(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_split_view(_feed_view(spark, folder))


def reject_records(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reject_records_view(_feed_view(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.exact_duplicate_rows(read_feed(spark, folder))


def conflicting_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.conflicting_duplicate_ids(_feed_view(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.spelling_variants(_feed_view(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrivals(_feed_view(spark, folder))


def reject_rate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reject_rate_by_file(_feed_view(spark, folder))


def reject_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reject_reasons_summary(_feed_view(spark, folder))


def file_arrival_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.file_arrival_gaps(read_feed(spark, folder))


# Dimensions and fact
def _stored_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Build one star table, replace it in a warehouse and read it back from there."""
    from starload.plans.warehouse import Warehouse, scratch_folder

    star = _star(spark, folder)
    wh = Warehouse(spark, scratch_folder(spark, table))
    wh.overwrite(table, star.fact if table == "fact_prestamos" else star.dim(table))
    return wh.read(table)


def dim_student(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_table(spark, folder, "dim_alumno")


def dim_program(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_table(spark, folder, "dim_carrera")


def dim_book(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_table(spark, folder, "dim_libro")


def dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_table(spark, folder, "dim_sede")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_table(spark, folder, "dim_fecha")


def fact_loans(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_table(spark, folder, "fact_prestamos")


# Inspection queries
def loan_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.loan_count(_star(spark, folder))


def reject_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.reject_count(_star(spark, folder))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_run(read_log(spark, folder))


def fines_by_program(spark: SparkSession, folder: str) -> DataFrame:
    return A.fines_by_program(_star(spark, folder))


def fines_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.fines_by_category(_star(spark, folder))


def avg_days_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return A.avg_days_by_branch(_star(spark, folder))


def top_books_by_fines(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_books_by_fines(_star(spark, folder))


def loan_detail(spark: SparkSession, folder: str) -> DataFrame:
    return A.loan_detail(_star(spark, folder))


def loans_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return A.loans_by_branch(_star(spark, folder))


# Reports
def fines_by_month_and_branch(spark: SparkSession, folder: str) -> DataFrame:
    return A.fines_by_month_and_branch(_star(spark, folder))



def student_activity_by_program(spark: SparkSession, folder: str) -> DataFrame:
    return A.student_activity_by_program(_star(spark, folder))


def category_demand_by_program(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_demand_by_program(_star(spark, folder))


def lost_loans(spark: SparkSession, folder: str) -> DataFrame:
    return A.lost_loans(_star(spark, folder))


def title_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return A.title_turnover(_star(spark, folder))


def branch_fine_collection_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.branch_fine_collection_rate(_star(spark, folder))

def date_rollup_loans(spark: SparkSession, folder: str) -> DataFrame:
    return A.date_rollup_loans(_star(spark, folder))


def branch_share_of_fines(spark: SparkSession, folder: str) -> DataFrame:
    return A.branch_share_of_fines(_star(spark, folder))


def weekday_loan_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_loan_profile(_star(spark, folder))


def running_fines_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return A.running_fines_by_branch(_star(spark, folder))


def daily_loans_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_loans_gap_fill(_star(spark, folder))


def distinct_students_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_students_per_branch(_star(spark, folder))


def approx_distinct_students_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_students_per_branch(_star(spark, folder), approximate=True)


def program_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    return A.program_category_cube(_star(spark, folder))


def student_fine_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return A.student_fine_ranking(_star(spark, folder))


def repeat_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeat_borrowers(_star(spark, folder))


def student_program_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return A.student_program_conflicts(_star(spark, folder))


def book_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return A.book_category_conflicts(_star(spark, folder))


def new_students_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.new_students_by_month(_star(spark, folder))


def student_loan_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.student_loan_history(_star(spark, folder))


def top_books_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_books_per_branch(_star(spark, folder))


def fine_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return A.fine_outliers(_star(spark, folder))


def approx_fine_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_fine_quantiles(_star(spark, folder))


def approx_top_books(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_top_books(_star(spark, folder))


def sampled_fine_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return A.sampled_fine_estimate(_star(spark, folder))


def copies_needed(spark: SparkSession, folder: str) -> DataFrame:
    return circulation.copies_needed(_star(spark, folder))


def student_program_history(spark: SparkSession, folder: str) -> DataFrame:
    return circulation.program_history(_star(spark, folder))


def stratified_loan_sample(spark: SparkSession, folder: str) -> DataFrame:
    return A.stratified_loan_sample(_star(spark, folder))


# Load job, audit tables and run log
def _loaded(spark: SparkSession, folder: str, name: str):
    from starload.plans.warehouse import Warehouse, run_load, scratch_folder

    wh = Warehouse(spark, scratch_folder(spark, name))
    summary = run_load(read_feed(spark, folder), wh, history=read_log(spark, folder))
    return wh, summary


def loan_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    _, summary = _loaded(spark, folder, "loan_warehouse_load")
    return summary.to_frame(spark)


def reject_sink(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _loaded(spark, folder, "reject_sink")
    return wh.read("etl_errores")


def reject_list(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _loaded(spark, folder, "reject_list")
    return wh.read("etl_errores").select("id_error", "fecha_error", "id_registro",
                                         "descripcion_error", "fila_csv")


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _loaded(spark, folder, "run_log_append")
    return wh.read("etl_log")


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    from starload.plans.warehouse import DEFAULT_RUN_TS, DEFAULT_SOURCE, report_lines

    wh, summary = _loaded(spark, folder, "run_report")
    return report_lines(spark, summary, wh.read("etl_errores"), DEFAULT_RUN_TS, DEFAULT_SOURCE)


def full_refresh_rerun(spark: SparkSession, folder: str) -> DataFrame:
    from starload.plans.warehouse import Warehouse, full_refresh_rerun as rerun, scratch_folder

    wh = Warehouse(spark, scratch_folder(spark, "full_refresh_rerun"))
    return rerun(read_feed(spark, folder), read_log(spark, folder), wh)


# The first feed file that the jobs in two parts take as new.
FIRST_NEW_FILE = "prestamos_2026-01-01"


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    from starload.operators.constraints import unique_key_check as check

    wh, _ = _loaded(spark, folder, "unique_key_check")
    return check(wh.tables())


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    from starload.operators.constraints import foreign_key_check as check

    wh, _ = _loaded(spark, folder, "foreign_key_check")
    return check(wh.tables())


# Raw CSV export lines
def _lines(spark: SparkSession, folder: str) -> DataFrame:
    from starload.sources.tables import read_lines

    return read_lines(spark, folder)


# Borrowing networks
def book_co_borrowing(spark: SparkSession, folder: str) -> DataFrame:
    return A.book_co_borrowing(_star(spark, folder))


def book_rank_co_borrow(spark: SparkSession, folder: str) -> DataFrame:
    return A.book_rank_co_borrow(_star(spark, folder))


def student_book_components(spark: SparkSession, folder: str) -> DataFrame:
    return A.student_book_components(_star(spark, folder))


def branch_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_branch_demand(_star(spark, folder))
