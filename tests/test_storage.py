from pathlib import Path
from types import SimpleNamespace

import pytest

from parcelworth.sources import storage


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.resolve_output_dir(spark, None, "dc").startswith(checkpoint_dir)
    file_count_before = len(list(Path(checkpoint_dir).rglob("part-*")))
    assert storage.materialize(spark.range(3)).count() == 3
    assert len(list(Path(checkpoint_dir).rglob("part-*"))) != file_count_before


def mock_session_without_checkpoint_dir(master: str):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=sc, conf={})


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_reuses_default_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert storage.get_checkpoint_dir(session) == storage.get_checkpoint_dir(session)


def test_publish_bytes_overwrites_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    for content in (b"the first version", b"second"):
        storage.publish_bytes(spark, path, content)
        assert storage.read_bytes(spark, path) == content


def test_discarding_scratch_table_deletes_its_files(spark):
    checkpoint_dir = Path(storage.get_checkpoint_dir(spark))
    scratch = storage.ScratchTable(spark.range(3), "trial")
    assert scratch.rows.count() == 3 and list(checkpoint_dir.glob("trial-*"))
    scratch.discard()
    assert checkpoint_dir.exists() and not list(checkpoint_dir.glob("trial-*"))
