"""Sessions and movie figures kept by streams equal the batch jobs, however
the feeds arrive."""

import os

from pyspark.sql import functions as F
from cinegrain.plans.ratings import silver_ratings_frame, user_rating_sessions
from cinegrain.streaming import derived
from tests.test_streaming import SCHEMA, _add_part, _root, _same

# Made-up ratings: the second part joins two sessions of user 1, takes the only
# rating of user 2 out and splits the session of user 3; the third is late.
PARTS = [
    [(1, 10, 4.0, 1000), (1, 11, 3.0, 4000), (2, 10, 5.0, 50), (3, 10, 1.0, 0), (3, 11, 2.0, 1700), (3, 12, 3.0, 3400)],
    [(1, 12, 2.0, 2500), (2, 10, 9.0, 60), (3, 11, 2.5, 90_000), (1, 10, 4.0, 1000)],
    [(2, 13, 1.5, 10), (None, 10, 3.0, 10), (1, 11, 0.5, 3999)],
]


def test_sessions_follow_late_and_corrected_rows(spark, scratch_dir):
    root = _root(spark, scratch_dir)
    folder = os.path.join(scratch_dir, "sessions")
    for n, part in enumerate(PARTS):
        _add_part(spark, os.path.join(root, "ratings.parquet"), part, n)
        found = derived.rating_stream_sessions(spark, root, folder)
        assert _same(found, user_rating_sessions(spark, root))
    # A batch that is merged again, as after a stop, changes nothing.
    replayed = spark.createDataFrame(PARTS[1], SCHEMA).withColumn("src_pos", F.struct(F.lit("x").alias("file"), F.lit(0).cast("long").alias("row")))
    derived.merge_sessions(replayed, folder)
    assert _same(derived.rating_stream_sessions(spark, root, folder), user_rating_sessions(spark, root))


def test_sessions_of_a_whole_feed(spark, odd_dir, scratch_dir):
    assert _same(derived.rating_stream_sessions(spark, odd_dir, scratch_dir), user_rating_sessions(spark, odd_dir))
