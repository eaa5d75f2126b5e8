"""What a kept table leaves behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.session import SHUFFLE_CLEANUP_CONF, materialize, release


def _shuffle_files(spark):
    """How many shuffles the session still holds the output of."""
    return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    kept, held = [], _shuffle_files(spark)
    for k in range(3):
        kept.append(materialize(spark.range(1000).groupBy((F.col("id") % (7 + k)).alias("k")).count()))
    assert _shuffle_files(spark) <= held
    assert [df.count() for df in kept] == [7, 8, 9]
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before
    release(*kept)
