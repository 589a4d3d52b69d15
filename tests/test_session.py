"""Jobs that write tables run on a session that names no shared folder."""

import os
import subprocess
import sys

JOB = """
import os, sys
from cinegrain.plans.links import silver_links
from cinegrain.session import local_session, shared_dir

spark = local_session("local[2]", 2)
assert not spark.conf.get("spark.checkpoint.dir", None)
assert silver_links(spark, sys.argv[1]).count() > 0
assert shared_dir(spark) == shared_dir(spark)
assert spark.range(3).checkpoint().count() == 3
"""


def test_plain_installation(sf_tiny, scratch_dir):
    # An empty settings folder hides what this machine presets.
    env = {k: v for k, v in os.environ.items() if k != "PYSPARK_SUBMIT_ARGS"} | {"SPARK_CONF_DIR": scratch_dir}
    done = subprocess.run([sys.executable, "-c", JOB, sf_tiny], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
