"""Scratch folders: made under the shared folder, and only those can be removed."""

from __future__ import annotations

import pytest

from tarmac.sources.workspace import default_dir, remove_scratch, scratch_dir, shared_dir


def test_scratch_folders_are_unique_and_shared(spark):
    a, b = scratch_dir(spark, "t"), scratch_dir(spark, "t")
    assert a != b and a.startswith(shared_dir(spark) + "/tarmac-t-")


def test_remove_scratch_deletes_its_own_folder(spark):
    path = scratch_dir(spark, "t")
    spark.range(3).write.parquet(path)
    remove_scratch(spark, path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    assert not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@pytest.mark.parametrize("suffix", ["/elsewhere", "/tarmac-t-x/inner", "/../tarmac-t-x"])
def test_remove_scratch_refuses_other_paths(spark, suffix):
    with pytest.raises(ValueError):
        remove_scratch(spark, shared_dir(spark) + suffix)


def test_remove_scratch_refuses_paths_outside_the_shared_folder(spark, data_root):
    with pytest.raises(ValueError):
        remove_scratch(spark, data_root)


def test_default_folder_is_never_local_to_a_cluster_machine():
    assert default_dir("yarn", "hdfs", "hdfs://store/user/me").startswith("hdfs://store/user/me/tarmac-")
    assert default_dir("local[4]", "file", "file:/home/me").startswith("/")
    for master in ("yarn", "local-cluster[2,1,1024]", "spark://host:7077"):
        with pytest.raises(RuntimeError):
            default_dir(master, "file", "file:/home/me")
