"""Published catalog tables: contents, names and comments, also after a second run."""

from __future__ import annotations

import os

import pytest

from atlasfold.plans import warehouse
from tests.compare import diff


@pytest.fixture
def database(spark):
    name = f"metadata_{os.urandom(4).hex()}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_names_are_apart():
    components = ["ImagingLevel2", "imaginglevel2", "Imaging Level2", "BulkRNA-seqLevel1", "BulkRNA_seqLevel1", "é", "è", ""]
    assert len({warehouse.table_name(c).lower() for c in components}) == len(components)
