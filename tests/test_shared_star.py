"""A star is built once per unchanged feed snapshot and rebuilt when the files change."""

import os
import tempfile

from starload.plans import queries as named
from starload.plans.star import shared_star
from starload.sources.tables import FEED_TABLE, read_feed
from tests.conftest import feed_frame
from tests.fixtures import SAMPLE


def write_feed(spark, folder, records):
    feed_frame(spark, records).write.mode("overwrite").parquet(os.path.join(folder, f"{FEED_TABLE}.parquet"))


def test_same_files_share_one_star(spark):
    folder = tempfile.mkdtemp(prefix="starload-feed-")
    write_feed(spark, folder, SAMPLE)
    first = shared_star(read_feed(spark, folder))
    again = shared_star(read_feed(spark, folder))
    assert first is again
    assert named.loan_count(spark, folder).first()[0] == 6


def test_rewritten_files_get_a_new_star(spark):
    folder = tempfile.mkdtemp(prefix="starload-feed-")
    write_feed(spark, folder, SAMPLE)
    first = shared_star(read_feed(spark, folder))
    write_feed(spark, folder, SAMPLE[:4])
    second = shared_star(read_feed(spark, folder))
    assert second is not first
    assert named.loan_count(spark, folder).first()[0] == 4
    assert named.reject_count(spark, folder).first()[0] == 0
