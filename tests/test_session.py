"""Where jobs keep shared files, and settings that come back."""

from unittest.mock import MagicMock

import pytest

from sluice.session import settings, shared_dir


@pytest.mark.parametrize("master,warehouse,fits", [
    ("local[4]", "file:/here/warehouse", True), ("local", "/here/warehouse", True),
    ("yarn", "hdfs:///warehouse", True), ("yarn", "file:/here/warehouse", False),
    ("local-cluster[2,1,1024]", "file:/here/warehouse", False)])
def test_no_shared_folder_on_one_machine(master, warehouse, fits):
    session = MagicMock()
    session.conf.get.side_effect = lambda key, default=None: warehouse if key == "spark.sql.warehouse.dir" else default
    session.sparkContext.getConf().get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    if fits:
        assert shared_dir(session) == warehouse
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(session)


def test_settings_come_back(spark):
    spark.conf.set("sluice.test.kept", "1")
    with pytest.raises(KeyError), settings(spark, {"sluice.test.kept": "2", "sluice.test.new": "3"}):
        assert (spark.conf.get("sluice.test.kept"), spark.conf.get("sluice.test.new")) == ("2", "3")
        raise KeyError
    assert (spark.conf.get("sluice.test.kept"), spark.conf.get("sluice.test.new", None)) == ("1", None)
    spark.conf.unset("sluice.test.kept")
