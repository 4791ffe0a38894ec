from microlake import workspace as W


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    shared = W.shared_dir(spark)
    assert shared == spark.sparkContext.getCheckpointDir()
    first, second = W.run_dir(spark, "job"), W.run_dir(spark, "job")
    assert first.startswith(W.join(shared, "microlake", "job"))
    assert first != second


def test_join_and_local_path():
    assert W.join("file:/tmp/a/", "b", "/c/") == "file:/tmp/a/b/c"
    assert W.join("hdfs://nn/x", "y") == "hdfs://nn/x/y"
    assert W.local_path("file:/tmp/a") == "/tmp/a"
    assert W.local_path("file:///tmp/a") == "/tmp/a"
    assert W.local_path("/tmp/a") == "/tmp/a"
