"""Where jobs put their own tables: the session's shared checkpoint folder."""

from flatlens.storage import checkpoint_root, join_path, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a.startswith(f"{root}/flatlens/job-") and b.startswith(f"{root}/flatlens/job-")
    assert a != b


def test_join_path_accepts_trailing_slashes():
    assert join_path("s3a://bucket/raw/", "/2026-01-02/", "x.csv") == "s3a://bucket/raw/2026-01-02/x.csv"
    assert join_path("/data", "t.parquet") == "/data/t.parquet"
