"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from marketlens.session import checkpoint_root, new_work_dir, reliable_checkpoint


def test_work_folders_live_under_the_checkpoint_setting(spark):
    root = checkpoint_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or root)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/marketlens/job-") and second.startswith(f"{root}/marketlens/job-")


def test_reliable_checkpoint_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    copy = reliable_checkpoint(df)
    assert sorted(copy.collect()) == sorted(df.collect())
    assert "Filter" not in copy._jdf.queryExecution().optimizedPlan().toString()
