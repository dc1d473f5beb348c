from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from burdenmart import session
from burdenmart.files import Location


def make_fake_session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_dir_is_read_from_session_config():
    fake_session = make_fake_session(
        "yarn", **{session.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert session.get_shared_dir(fake_session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(make_fake_session(master))


def test_materialize_computes_once_and_writes_to_shared_dir(spark):
    df = session.materialize(spark.range(5).select(F.expr("uuid()").alias("token")))
    assert sorted(df.collect()) == sorted(df.collect())
    shared_dir = (
        Location(spark, session.get_shared_dir(spark)).absolute().removeprefix("file:")
    )
    assert all(shared_dir in file for file in df.inputFiles())


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make_temporary_folder()


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def action():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "costs")
    assert session.run_concurrently(spark, action, action) == ["costs", "costs"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_scratch_scope_cleans_up_tables_including_those_from_concurrent_actions(spark):
    def is_stored(df):
        return Location(spark, df.inputFiles()[0]).exists()

    with session.scratch_scope(spark):
        with session.scratch_scope(spark) as materialize_result:
            (intermediate_df,) = session.run_concurrently(
                spark, lambda: session.materialize(spark.range(5))
            )
            result_df = materialize_result(intermediate_df.where("id > 2"))
        assert not is_stored(intermediate_df) and result_df.count() == 2
    assert not is_stored(result_df)
