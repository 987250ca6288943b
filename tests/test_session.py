import os

from starforge.session import run_dir, scratch_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_folder(spark):
    path = shared_dir(spark)
    assert path == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_dirs_are_fresh(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def test_scratch_folders_go_when_their_block_ends(spark):
    with scratch_dir(spark, "own") as folder:
        spark.range(3).write.parquet(f"{folder}/t")
        assert spark.read.parquet(f"{folder}/t").count() == 3
    assert not os.path.exists(folder.removeprefix("file:"))
