"""Erasing users from stored rating tables equals building the tables without them."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinegrain.plans import erasure as E
from cinegrain.plans import ratings as R


def _feed(spark, root, folder, gone):
    """A copy of the ratings without the users in ``gone``."""
    rows = spark.read.parquet(f"{root}/ratings.parquet")
    rows.where(F.coalesce(~F.col("userId").isin(gone), F.lit(True))).coalesce(1).write.parquet(f"{folder}/ratings.parquet")
    return folder


def _assert_same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _assert_tables(spark, folder, root):
    _assert_same(E.read_rating_table(spark, folder, "silver_ratings"), R.silver_ratings_frame(spark, root))
    _assert_same(E.read_rating_table(spark, folder, "rating_history"), R.rating_history(spark, root))
    _assert_same(spark.read.parquet(f"{folder}/rating_summary"), R.rating_summary(spark, root))


def _users_in_files(folder):
    """Users in any Parquet file below the folder, whether or not a table reads it."""
    found = set()
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        if os.path.isfile(path) and "userId" in pq.read_schema(path).names:
            found |= set(pq.ParquetFile(path).read(["userId"])["userId"].to_pylist())
    return found


@pytest.fixture()
def stored(spark, odd_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    E.store_rating_tables(spark, odd_dir, folder)
    users = sorted(_users_in_files(folder))
    # One folder loses all of its users, others only some.
    part = {r.userId: r.p for r in spark.createDataFrame([(u,) for u in users], "userId long")
            .select("userId", E._part(F.col("userId")).alias("p")).collect()}
    gone = [u for u in users if part[u] == part[users[0]]] + users[1::3]
    asked = spark.createDataFrame([(u,) for u in gone] + [(None,), (gone[0],), (-5,)], "userId long")
    return folder, gone, asked, _feed(spark, odd_dir, os.path.join(scratch_dir, "feed"), gone)


def test_erased_users_leave_no_row(spark, stored):
    folder, gone, asked, rest = stored
    for _ in range(2):
        summary = E.erase_users(asked, folder)
        _assert_same(summary, R.rating_summary(spark, rest))
        _assert_tables(spark, folder, rest)
        assert not _users_in_files(folder) & set(gone)


def test_stopped_erasure_is_finished_by_the_next(spark, stored, monkeypatch):
    folder, gone, asked, rest = stored
    put = E._put_in_place

    def stopped(spark, path, staying):
        raise RuntimeError("stopped")

    monkeypatch.setattr(E, "_put_in_place", stopped)
    with pytest.raises(RuntimeError):
        E.erase_users(asked, folder)
    monkeypatch.setattr(E, "_put_in_place", put)
    E.erase_users(asked, folder)
    _assert_tables(spark, folder, rest)
    assert not _users_in_files(folder) & set(gone)
