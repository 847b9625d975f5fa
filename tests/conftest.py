import os
import sys
import time
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))

# Python workers import the package and the test helpers (stub models) too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [str(ROOT), str(Path(__file__).resolve().parent), os.environ.get("PYTHONPATH", "")]
)
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from casereports.session import build_session

    shared = tmp_path_factory.mktemp("shared")
    session = build_session(
        "local[*]",
        "casereports-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(shared)},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
