import pytest

from cartlane.sources.store import TableStore


def _df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def test_publish_replaces_and_pending_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    store.publish("t", _df(spark, [1, 2]))
    pending = store.stage("t", _df(spark, [3]))
    assert sorted(r.v for r in store.read("t").collect()) == [1, 2]
    store.commit(pending)
    assert [r.v for r in store.read("t").collect()] == [3]
    # A fresh instance sees the same committed state.
    assert TableStore(spark, scratch).row_count("t") == 1


def test_append_is_idempotent_per_batch(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.append("t", _df(spark, [1]), "b1")
    assert not store.append("t", _df(spark, [1]), "b1")
    assert store.append("t", _df(spark, [2]), "b2")
    assert sorted(r.v for r in TableStore(spark, scratch).read("t").collect()) == [1, 2]
    assert store.loaded_batches("t") == {"b1", "b2"}


def test_uncommitted_write_after_stop_is_ignored(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("t", _df(spark, [1]), "b1")
    # A batch written but stopped before its commit record.
    store.stage("t", _df(spark, [99]))
    again = TableStore(spark, scratch)
    assert [r.v for r in again.read("t").collect()] == [1]
    assert again.append("t", _df(spark, [2]), "b2")


def test_missing_table(spark, scratch):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, scratch).read("nothing")
    assert TableStore(spark, scratch).read("nothing", "v long").count() == 0
