from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from clickyield.scratch import materialize, scratch_scope, get_checkpoint_dir
from clickyield.session import run_concurrently


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def make_fake_spark_session(master: str, conf: dict[str, str]):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_spark_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_spark_session(master, {}))


def test_local_session_creates_and_reuses_checkpoint_dir():
    session = make_fake_spark_session("local[2]", {})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope():
        [inner_files] = run_concurrently(
            spark, [lambda: get_input_files(materialize(spark.range(3)))]
        )
        assert all(path.exists() for path in inner_files)
    assert not any(path.exists() for path in inner_files)
    assert all(path.exists() for path in outer_files)
