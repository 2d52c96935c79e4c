import os

import pytest

from foliomill import settings
from foliomill.session import SHARED_FOLDER_SETTING, build_session
from foliomill.shipping import ship_package
from foliomill.sources.tables import create_scratch_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            SHARED_FOLDER_SETTING: str(
                tmp_path_factory.mktemp("shared") / "with space"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    ship_package(session)
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory for report tests. Set ``TEST_DATA_SET`` to use another scale factor."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def table(spark):
    """Return an unused table name in a scratch database."""
    return f"{create_scratch_database(spark)}.pages"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config, and restore the original values after the test."""
    original_values = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-input code paths on small inputs by disabling broadcasts and using tiny tiles."""
    configure(
        {
            settings.BROADCAST_BYTES.name: -1,
            settings.LOOKUP_TILE_ROWS.name: 5,
            settings.PAIR_TILE_ROWS.name: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
