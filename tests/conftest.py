import pytest

from dialbook.session import build_session, overridden
from tests.helpers import LARGE_INPUT_SETTINGS, sample_tables_dir, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler (C2) costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large UTC offset and a DST transition in April expose any dependence on local time.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("dialbook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied_dir():
    """Return the directory of realistic sample tables, on the order of a thousand employees."""
    return sample_tables_dir() or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_INPUT_SETTINGS):
        yield
