"""Shuffle billions of small records as messages of packed columns, instead of one row per record.

On a large corpus, partitioning a batch across all destinations would leave one record per message.
Each batch is therefore split into at most `FAN_OUT` messages, each covering a range of
destinations. Intermediate hops merge the messages for a range and repartition them, until each
range is a single destination.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.llm import texts

# A batch's destination ranges are identified by a 16-bit key, so this must not exceed 2**16.
FAN_OUT = 1 << 14


def compute_hop_spans(n_destinations: int, fan_out: int) -> list[int]:
    """Return the destinations per message at each hop, using the fewest hops of equal fan-out."""
    n_hops = max(1, math.ceil(math.log(n_destinations, fan_out)))
    hop_fan_out = math.ceil(n_destinations ** (1 / n_hops))
    return [hop_fan_out**hop for hop in reversed(range(n_hops))]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with the given `columns`, preserving order per `send` call and destination."""

    columns: Mapping[str, DTypeLike]
    spans: Sequence[int]

    @classmethod
    def to(cls, n_destinations: int, **columns: DTypeLike) -> Self:
        """Create a router for destinations numbered from 0, each getting about one task's data."""
        return cls(columns, compute_hop_spans(n_destinations, FAN_OUT))

    @property
    def parcel(self) -> str:
        """The message schema. A record's destination is `route` plus any offset in `places`."""
        return "route bigint, places binary" + "".join(
            f", {name} binary" for name in self.columns
        )

    def send(
        self, destinations: np.ndarray, *columns: np.ndarray, leg: int = 0
    ) -> pa.RecordBatch:
        """Pack records into one message per destination range, for hop number `leg`."""
        span = self.spans[leg]
        sort_order = np.argsort((destinations // span).astype(np.uint16), kind="stable")
        destinations = destinations[sort_order]
        routes = destinations // span * span
        runs = texts.run_offsets(routes)
        route_offsets = texts.pack(
            (destinations - routes).astype(np.uint32), runs * (span > 1)
        )
        packed = {
            name: texts.pack(values.astype(dtype, copy=False)[sort_order], runs)
            for (name, dtype), values in zip(self.columns.items(), columns, strict=True)
        }
        return pa.record_batch(
            {"route": routes[runs[:-1]], "places": route_offsets, **packed}
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Shuffle messages through all hops and group them by their final destination, `route`."""
        for hop, span in enumerate(self.spans[:-1], start=1):
            salted = messages.withColumn(
                "relay", F.pmod(F.xxhash64(*self.columns), F.lit(span))
            )
            messages = salted.groupBy("route", "relay").applyInArrow(
                self._relay(hop), self.parcel
            )
        return messages.groupBy("route")

    def open(self, messages: pa.Table) -> list[np.ndarray]:
        """Unpack the records in `messages` into one array per column."""
        return [
            texts.unpack(messages[n].combine_chunks(), t)[0]
            for n, t in self.columns.items()
        ]

    def _relay(self, leg: int) -> Callable[[pa.Table], pa.Table]:
        def repartition(messages: pa.Table) -> pa.Table:
            route_offsets, _ = texts.unpack(
                messages["places"].combine_chunks(), np.uint32
            )
            destinations = route_offsets + np.int64(messages["route"][0].as_py())
            return pa.table(self.send(destinations, *self.open(messages), leg=leg))

        return repartition
