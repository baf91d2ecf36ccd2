"""Tables written between the steps of a job."""

from pathlib import Path

from playmart.session import freed_shuffles, written

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_spent_tables_are_removed_once_the_next_one_is_written(spark):
    first = written(spark.range(10), "first")
    folder = Path(first.inputFiles()[0].removeprefix("file://")).parent
    kept = written(spark.range(3), "kept")
    shared = spark.sparkContext.broadcast(b"value")
    last = written(first.where("id < 5"), "last", spent=(first, shared))
    assert not folder.exists()
    assert (last.count(), kept.count()) == (5, 3)


def test_shuffle_cleanup_is_set_back(spark):
    before = spark.conf.get(CLEANUP)
    with freed_shuffles(spark):
        assert spark.conf.get(CLEANUP) == "true"
    assert spark.conf.get(CLEANUP) == before
