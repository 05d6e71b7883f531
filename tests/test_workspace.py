import os

import golden
from transitlake.plans.workspace import checkpoint_root, new_workspace


def test_workspaces_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
