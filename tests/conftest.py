"""Shared fixtures: the Spark session, the supplied tables and a small study dataset of edge cases."""

import os
from pathlib import Path

import pytest

from kinetrace.plans.training_sets import prepare_training_set
from kinetrace.session import (
    MAX_BROADCAST_NODES,
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    changed_settings,
    create_session,
)
from kinetrace.study import MOVEMENT, TRAFFIC
from tests.brute_force import Vectors
from tests.odd_study import write_edge_case_study


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> Path:
    """Return the directory containing the supplied tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study(tmp_path_factory) -> str:
    study_dir = tmp_path_factory.mktemp("study")
    write_edge_case_study(study_dir)
    return str(study_dir)


@pytest.fixture
def tight_limits(spark):
    """Lower the size limits so small tables exercise the code paths for very large ones."""
    with changed_settings(
        spark, {MAX_GROUP_ROWS: 25, MAX_BROADCAST_ROWS: 3, MAX_BROADCAST_NODES: 10}
    ):
        yield


@pytest.fixture(scope="session")
def movement_set(spark, study):
    return prepare_training_set(spark, study, MOVEMENT)


@pytest.fixture(scope="session")
def traffic_set(spark, study):
    return prepare_training_set(spark, study, TRAFFIC)


@pytest.fixture(scope="session")
def movement_vectors(movement_set) -> Vectors:
    return Vectors.of(movement_set.rows)


@pytest.fixture(scope="session")
def traffic_vectors(traffic_set) -> Vectors:
    return Vectors.of(traffic_set.rows)
