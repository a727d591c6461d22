from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from starsift.llm import linking


@pytest.fixture
def tile_work(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SimpleNamespace:
    """Count the `rows` that each pass sends to its tiles, and the `pairs` compared within those tiles."""
    metrics = SimpleNamespace(rows=[], pairs=spark.sparkContext.accumulator(0))
    original_tiles = linking._tiles
    original_connected = linking._connected
    pair_counter = metrics.pairs

    def tiles_spy(nodes, assignments):
        metrics.rows.append(assignments.count())
        return original_tiles(nodes, assignments)

    def connected_spy(*args):
        def compare(left, right):
            pair_counter.add(len(left) * len(right))
            return args[-1](left, right)

        return original_connected(*args[:-1], compare)

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    monkeypatch.setattr(linking, "_connected", connected_spy)
    return metrics
