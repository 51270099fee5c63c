"""Cleaning and classifying a feed run as small generated methods."""

from starload.plans import star as plans
from starload.session import METHOD_LIMIT
from tests.conftest import feed_frame
from tests.fixtures import SAMPLE


def test_feed_is_cleaned_and_classified_in_small_methods(spark, monkeypatch):
    limits = []

    def written(df, write=plans.cut_lineage):
        limits.append(int(spark.conf.get(METHOD_LIMIT)))
        return write(df)

    before = spark.conf.get(METHOD_LIMIT)
    monkeypatch.setattr(plans, "cut_lineage", written)
    plans.LoanStar(feed_frame(spark, SAMPLE)).materialize(dimensions=False)
    assert len(limits) == 2 and max(limits) <= 2000
    assert spark.conf.get(METHOD_LIMIT) == before
