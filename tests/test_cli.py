"""The command line fails closed: a breached contract gives exit status 1."""

import os

import pytest

from wearwatch import cli


def test_contracts_exit_non_zero_on_breach(spark, small_dir):
    assert cli.main(["contracts", "--data", small_dir]) == 1


def test_publish_writes_nothing_on_breach(spark, small_dir, scratch):
    assert cli.main(["publish", "--data", small_dir, "--target", f"{scratch}/out",
                     "--rows", "1", "1000000"]) == 1
    assert not os.path.exists(f"{scratch}/out")
