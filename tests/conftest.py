import pytest

from taplake.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import DATA_ROOT


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("taplake-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["typical", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(DATA_ROOT / "sf0.001")
