"""Test cluster requirements: jobs need a shared directory but no packages installed on the executors."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from reeltally.workspace import materialize, scratch_scope, shared_folder
from tests.support import collect_sorted_rows


def test_scratch_scope_deletes_only_its_own_temporary_tables(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_df = materialize(spark.range(1))
    with scratch_scope() as scope:
        scoped_df = materialize(spark.range(3))
        retained_df = scope.keep(scoped_df.where("id > 0"))
    assert [
        get_data_dir(df).exists() for df in (unscoped_df, scoped_df, retained_df)
    ] == [True, False, True]
    assert get_data_dir(retained_df).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert collect_sorted_rows(retained_df) == [(1,), (2,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_not_called()
