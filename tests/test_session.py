"""Where jobs may keep intermediate tables."""

from types import SimpleNamespace

import pytest

from wearwatch.session import require_checkpoint_dir


def test_a_cluster_without_a_checkpoint_folder_is_an_error():
    unset = SimpleNamespace(isDefined=lambda: False)
    context = SimpleNamespace(master="spark://host:7077",
                              _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: unset)))
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(RuntimeError, match="checkpoint"):
        require_checkpoint_dir(session)
