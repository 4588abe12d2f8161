"""A load continues where an earlier application stopped."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from keyfeed.plans import load
from keyfeed.sources import landed

LOAD_ONCE = """
import sys
from pyspark.sql import SparkSession
from keyfeed.plans import load
work, folder, out = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", work).config("spark.sql.warehouse.dir", work + "/warehouse").getOrCreate())
load.load_topic_to_users(spark, folder)
spark.sql("SELECT * FROM spark_streams.created_users").write.parquet(out)
spark.table("spark_streams.created_users_log").groupBy("batch").count().write.parquet(out + "_batches")
"""


def test_a_new_application_resumes_and_serves_the_table(spark, tiny, tmp_path):
    topic = landed.read_topic(spark, tiny)
    path = f"{tmp_path}/in/topic_messages.parquet"
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    for part in range(2):
        topic.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(path)
        subprocess.run([sys.executable, "-c", LOAD_ONCE, f"{tmp_path}/work", f"{tmp_path}/in", f"{tmp_path}/out{part}"], check=True, env=env)
        want = load.current_users(spark, f"{tmp_path}/in")
        got = spark.read.parquet(f"{tmp_path}/out{part}")
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert {r.batch for r in spark.read.parquet(f"{tmp_path}/out1_batches").collect()} == {"b000000000000", "b000000000001"}


def test_successive_loads_answer_plain_sql(spark, tiny):
    rows = load.serve_created_users(spark, tiny)
    assert rows.columns == ["load", *load.current_users(spark, tiny).columns]
    last = sorted(repr(tuple(r)[1:]) for r in rows.collect() if r.load == 2)
    assert last == sorted(repr(tuple(r)) for r in load.current_users(spark, tiny).collect())
    assert 0 < rows.where("load = 1").count() <= len(last)
