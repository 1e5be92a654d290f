"""Batch-keyed logs: a replayed batch replaces its own rows."""

import tempfile

from pyspark.sql import types as T

from lendscope.streaming.logs import init_log, read_log, write_batch

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_replay_overwrites_and_before_excludes(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    init_log(spark, log, SCHEMA)
    assert read_log(spark, log, SCHEMA).count() == 0
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), log, 0)
    write_batch(spark.createDataFrame([(3, "first try")], SCHEMA), log, 1)
    # The same batch run again after a failure writes its rows anew.
    write_batch(spark.createDataFrame([(3, "c"), (4, "d")], SCHEMA), log, 1)
    rows = sorted(tuple(r) for r in read_log(spark, log, SCHEMA).collect())
    assert rows == [(1, "a", 0), (2, "b", 0), (3, "c", 1), (4, "d", 1)]
    assert sorted(tuple(r) for r in read_log(spark, log, SCHEMA, before=1).collect()) == [(1, "a", 0), (2, "b", 0)]
