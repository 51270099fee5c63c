"""Loans find the members of small dimensions without a shuffle, however many students there are."""

from starload.plans.star import LoanStar, build_fact
from tests.conftest import feed_frame


def test_only_the_student_join_shuffles_loans(spark):
    # Students made up for the test.
    feed = feed_frame(spark, [(str(i), "2026-01-05", f"Student {i * 7919 % 100_003}", "LAW", "Maps", "Travel", "2", "1", "Hill", "2")
                              for i in range(1, 4001)])
    star = LoanStar(feed).materialize()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = build_fact(star.valid, star.dimensions)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (4, 1)
    assert star.dim("dim_alumno").count() == 4000


def test_spellings_of_a_member_share_its_key(spark):
    feed = feed_frame(spark, [(str(i), "2026-01-05", name, "LAW", "Maps", "Travel", "2", "1", "Hill", "2")
                              for i, name in enumerate(["Zoé Rey", "ZOE REY", "Al Fox", "zoe rey"], 1)])
    star = LoanStar(feed).materialize()
    assert sorted(map(tuple, star.dim("dim_alumno").collect())) == [(1, "Zoé Rey"), (2, "Al Fox")]
    assert [r.id_alumno for r in star.fact.orderBy("id_prestamo").collect()] == [1, 1, 2, 1]
