import os
import tempfile

import pytest

from gridloss.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    try:
        return os.environ["TEST_DATA_DIR"]
    except KeyError:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1") from None


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="gridloss-tests-")
    session = build_session(
        "local[4]",
        "gridloss-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": f"{work}/checkpoints",
            "spark.gridloss.work.dir": f"{work}/work",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
