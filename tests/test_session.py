"""Scratch folders come from the session's checkpoint setting."""

import os

from apportion.session import checkpoint_root, run_folder


def test_run_folders_are_fresh_and_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not os.path.exists(a)
