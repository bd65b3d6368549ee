from orderlens.__main__ import jobs, main


def test_every_plan_job_is_runnable_from_the_command_line():
    names = jobs()
    for expected in ("rfm_customer_segments", "segment_weights", "refresh_clean_tables_report",
                     "streaming_rfm_segments", "customer_kmeans_clusters", "check_domains"):
        assert expected in names


def test_command_line_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "weights")
    main(["segment_weights", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == 6
