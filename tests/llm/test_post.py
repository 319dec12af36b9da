import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import post
from tastemill.llm.post import ShuffleRouter


@pytest.mark.parametrize(("fan_out", "n_legs"), [(100, 1), (10, 2), (5, 3)])
def test_routes_entries_to_their_destinations_in_order(
    spark, monkeypatch, fan_out, n_legs
):
    monkeypatch.setattr(post, "FAN_OUT", fan_out)
    router = ShuffleRouter.to(97, numbers=np.int32)
    numbers = np.arange(5000)
    batches = router.send(numbers % 97, numbers)
    assert len(router.spans) == n_legs and len(batches) <= fan_out
    assert len(router.send(numbers[:0], numbers[:0])) == 0

    def unpack_batches(batches):
        return pa.table(
            {"address": batches["route"][:1], "numbers": router.open(batches)}
        )

    grouped = router.deliver(spark.createDataFrame(pa.table(batches)))
    actual = grouped.applyInArrow(
        unpack_batches, "address bigint, numbers array<int>"
    ).collect()
    assert dict(actual) == {
        address: list(range(address, 5000, 97)) for address in range(97)
    }
