from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def docs(spark):
    from made import SCHEMA, documents

    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()
