"""Shared fixtures: one local Spark session with folders of its own."""

from __future__ import annotations

import os
import tempfile

import pytest

from outcome_mart.session import WAREHOUSE_CONF, build_session

@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="outcome-mart-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        "outcome_mart_tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            WAREHOUSE_CONF: os.path.join(scratch, "warehouse"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "catalog"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def warehouse_per_scale(request, spark, scratch):
    """Give each data folder its own warehouse, so stored tables never mix."""
    scale = request.node.callspec.params.get("scale", "misc") if hasattr(request.node, "callspec") else "misc"
    spark.conf.set(WAREHOUSE_CONF, os.path.join(scratch, "warehouse", scale))
    yield
