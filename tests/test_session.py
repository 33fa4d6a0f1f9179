"""Paths are looked up on the file system that Spark uses for them."""

from chargelens import session


def test_paths_without_a_scheme_follow_the_default_file_system(spark, tmp_path):
    inner = tmp_path / "store"
    inner.mkdir()
    (inner / "one.txt").write_text("a line made up for this test")
    settings = {"fs.viewfs.mounttable.shelf.link./data": f"file://{inner}", "fs.defaultFS": "viewfs://shelf/"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert session.path_exists(spark, "/data/one.txt") and session.is_file(spark, "/data/one.txt")
        assert session.path_exists(spark, "/data") and not session.is_file(spark, "/data")
        assert not session.path_exists(spark, "/data/two.txt")
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert session.path_exists(spark, str(inner / "one.txt"))
