"""Only a value that is one whole JSON object counts as a record."""

from __future__ import annotations

import pytest

from rivulet.plans.messages import DEVICE_SCHEMA
from rivulet.sources.messages import read_change_feed, read_shards

# Made-up message bodies; the first three are objects.
BODIES = [b'{"seq": 1, "device_id": "d"}', b' \n{"seq": 1, "device_id": "d", "x": {"y": [1, {}]}}\t',
          b'{"seq": 1, "device_id": "d", "note": "}{ ]"}',
          b'{"seq":2}{"seq":3}', b'{"seq":4} junk }', b'{"seq":5},{"seq":6}', b'{"seq":7}]', b'{"seq":8}\xff',
          b'[{"seq":9}]', b'"{}"', b"7", b"{", b"", b" ", None]


@pytest.fixture(scope="module")
def bodies(spark):
    return spark.createDataFrame([("t", 0, i, b) for i, b in enumerate(BODIES)],
                                 "topic string, shard int, offset long, value binary")


def test_device_records(bodies):
    got = {r.offset: r.device_id for r in read_shards(bodies, "t", DEVICE_SCHEMA).collect()}
    assert got == {i: "d" if i < 3 else None for i in range(len(BODIES))}


def test_change_feed(bodies):
    assert [r.seq for r in read_change_feed(bodies, "t").collect()] == [1, 1, 1]
