"""Write and checkpoint jobs run in a local session that names no ``spark.checkpoint.dir``.

The check needs its own JVM (a running session cannot drop the setting), so it runs in a
subprocess whose Spark configuration folder is empty.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from experiment_analytics.plans import analyses, jobs
from experiment_analytics.session import checkpoint_root
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
assert not spark.conf.get("spark.checkpoint.dir", None)
assert jobs.dedupe_activity(spark, sys.argv[1]).count() > 0
assert analyses.cuped_login_report(spark, sys.argv[1]).count() == 2
assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
print("done")
"""


def test_jobs_run_without_checkpoint_setting(sf0001):
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="run-"), PYTHONPATH=REPO)
    out = subprocess.run([sys.executable, "-c", SCRIPT, sf0001], env=env, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    assert out.stdout.strip().endswith("done")
