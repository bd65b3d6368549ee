from orderlens.session import cluster_shuffle_partitions, new_run_dir, shared_work_root
from orderlens.streaming.common import stream_source_path


def test_work_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_work_root(spark)
    a, b = new_run_dir(spark, "export"), new_run_dir(spark, "export")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_shuffle_partitions_follow_cores_and_size():
    assert cluster_shuffle_partitions(8, 0) == 24
    assert cluster_shuffle_partitions(8, 100 * 2**30) == 400


def test_single_files_become_exact_globs_for_streams():
    assert stream_source_path("/data/orders/order_headers.parquet") == "/data/orders/{order_headers.parquet}"
    assert stream_source_path("/data/landing/orders/") == "/data/landing/orders"
    assert stream_source_path("/data/landing/orders/*") == "/data/landing/orders/*"
