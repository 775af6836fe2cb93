"""Shuffle integer keys in compressed blocks, which is several times cheaper than one row per word.

A block is a row (to, sender, data). Each document batch sends its distinct keys to the partitions that
own them, Spark groups the blocks by ``to``, and each owner can respond with values in the same order. A
key is sent once per batch regardless of its frequency, so common words or passages cannot cause skew.

A block with a negative ``sender`` holds state that the recipient saved for its own later use, and the
``sender`` value is its slot ID.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmart.llm.arrays import factorize, mix, scatter_sum
from wattmart.llm.tables import materialize
from wattmart.llm.workers import arrow_schema, ship_package
from wattmart.scratch import Scratch

BLOCK_SCHEMA = "to long, sender long, data binary"
Block = tuple[int, int, bytes]

# Blocks are already compressed, and large enough that the Parquet writer must check its buffer size after each row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def compress_columns(*columns: np.ndarray) -> bytes:
    """Split integer arrays into byte planes and compress them. Sorted arrays are delta-encoded first."""
    header, planes = [len(columns)], []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        if delta_encoded := _is_sorted(values):
            values = np.concatenate([values[:1], values[1:] - values[:-1]])
        min_value = int(values.min(initial=0))
        values = values - min_value if min_value else values
        width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width, min_value, delta_encoded]
        downcast = values.astype(_unsigned_dtype(width))
        planes += [
            downcast.view(np.uint8)[plane :: downcast.itemsize].copy()
            for plane in range(width)
        ]
    parts = [np.array(header, "<i8"), *planes]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    # Flush a zstd block after each plane so that every plane gets its own entropy coding.
    compressed = [
        compressor.compress(part) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(compressed) + compressor.flush()


def unpack(data: bytes) -> list[np.ndarray]:
    """Decompress the output of ``compress_columns`` into 64-bit integer arrays."""
    raw = zstandard.decompress(data)
    num_columns = int.from_bytes(raw[:8], "little")
    columns, offset = [], 8 + 32 * num_columns
    for size, width, min_value, delta_encoded in (
        np.frombuffer(raw, "<i8", 4 * num_columns, 8).reshape(num_columns, 4).tolist()
    ):
        downcast = np.zeros(size, _unsigned_dtype(width))
        for plane in range(width):
            downcast.view(np.uint8)[plane :: downcast.itemsize] = np.frombuffer(
                raw, "u1", size, offset + plane * size
            )
        values = downcast.astype(np.int64)
        if min_value:
            values += min_value
        columns.append(np.cumsum(values, out=values) if delta_encoded else values)
        offset += size * width
    return columns


class ReceivedBlocks:
    """All blocks shuffled to one ``address``."""

    def __init__(self, blocks: pa.Table):
        self.address = blocks["to"][0].as_py()
        received = list(
            zip(blocks["sender"].to_pylist(), blocks["data"].to_pylist(), strict=True)
        )
        self.slots = {sender: data for sender, data in received if sender < 0}
        self._mail = [data for sender, data in sorted(received) if sender >= 0]

    def columns(self, num_columns: int) -> list[np.ndarray]:
        """Return the data columns of all records, ordered by origin and then by send order."""
        return self._opened[3:] or [np.zeros(0, np.int64)] * num_columns

    def answers(self, owners: np.ndarray, num_columns: int) -> list[np.ndarray]:
        """Return the response columns for the keys sent to ``owners``, in the original key order."""
        inverse_order = np.empty(len(owners), np.int64)
        inverse_order[_stable_argsort(owners)] = np.arange(len(owners))
        return [column[inverse_order] for column in self.columns(num_columns)]

    def origins(self) -> np.ndarray:
        """Return the origin address of each record."""
        lengths, _, origins, *_ = self._opened
        return np.repeat(origins, lengths)

    @property
    def records(self) -> list[np.ndarray]:
        """The destination and origin of each record, followed by the data columns."""
        lengths, destinations, _, *columns = self._opened
        return [np.repeat(destinations, lengths), self.origins(), *columns]

    @cached_property
    def _opened(self) -> list[np.ndarray]:
        """The decompressed length, destination and origin of each run of records, followed by the data columns."""
        decoded = list(map(unpack, self._mail)) or [[np.zeros(0, np.int64)] * 3]
        lengths, destinations, origins, *columns = map(
            np.concatenate, zip(*decoded, strict=True)
        )
        if _is_sorted(origins):
            return [lengths, destinations, origins, *columns]
        run_order = _stable_argsort(origins)
        record_order = _stable_argsort(np.repeat(origins, lengths))
        return [
            lengths[run_order],
            destinations[run_order],
            origins[run_order],
            *(column[record_order] for column in columns),
        ]


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records between ``addresses`` partitions, limiting each to roughly ``fan_out`` output blocks.

    If every batch wrote to every owner, the block count would grow quadratically with corpus size.
    Records are instead routed through a butterfly network, with as many hops as needed to reach every address.
    """

    addresses: int
    fan_out: int

    def send(
        self, sender: int, owners: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Block]:
        """Build the first-hop blocks that route each row of ``columns`` to its owner. ``carry`` runs the other hops."""
        if self._hops == 1:
            return _partition_by_owner(sender, owners, columns)
        return self._forward(
            1, sender, [owners, np.broadcast_to(sender, owners.shape), *columns]
        )

    def reply(self, received: ReceivedBlocks, *columns: np.ndarray) -> Iterator[Block]:
        """Send responses back to each record's origin. They must be in the same order as ``received.columns``."""
        return self.send(received.address, received.origins(), *columns)

    def carry(self, blocks: DataFrame) -> DataFrame:
        """Route blocks through the remaining hops, so that each is addressed to its final destination."""
        for hop in range(2, self._hops + 1):
            blocks = shuffle_to_blocks(
                blocks,
                lambda received, hop=hop: self._forward(
                    hop, received.address, received.records
                ),
            )
        return blocks

    def round_trip(
        self, requests: DataFrame, handler: Callable[[ReceivedBlocks], Iterable[Block]]
    ) -> DataFrame:
        """Route request blocks to their owners, apply ``handler`` and route its responses back."""
        return self.carry(shuffle_to_blocks(self.carry(requests), handler))

    def totals(self, requests: DataFrame, values: int) -> DataFrame:
        """Respond to each record (a key plus ``values`` value columns) with its key's sums across all senders."""

        def sum_by_key(received: ReceivedBlocks) -> Iterator[Block]:
            keys, *columns = received.columns(1 + values)
            _, codes = factorize(keys)
            return self.reply(
                received, *(scatter_sum(codes, column)[codes] for column in columns)
            )

        return self.round_trip(requests, sum_by_key)

    @property
    def _hops(self) -> int:
        return max(math.ceil(math.log(self.addresses, self.fan_out)), 1)

    def _forward(
        self, hop: int, sender: int, records: Sequence[np.ndarray]
    ) -> Iterator[Block]:
        """Build one hop's blocks. Each hop's address uses one more destination digit and one fewer origin digit."""
        next_hops = records[0]
        hops_left = self._hops - hop
        if hops_left:
            base = math.ceil(self.addresses ** (1 / self._hops))
            next_hops = (
                mix(records[0]) % base**hop * base**hops_left
                + mix(np.array(records[1])) % base**hops_left
            )
        order = (
            np.lexsort((records[0], next_hops))
            if hops_left
            else _stable_argsort(next_hops)
        )
        destinations, origins, *columns = (column[order] for column in records)
        next_hops = next_hops[order] if hops_left else destinations

        # Run-length encode the (destination, origin) pairs of consecutive records.
        run_bounds = np.union1d(_run_boundaries(destinations), _run_boundaries(origins))
        block_bounds = np.searchsorted(run_bounds, _run_boundaries(next_hops)).tolist()
        for start, end in zip(block_bounds, block_bounds[1:]):
            run_starts, rows = run_bounds[start:end], slice(
                run_bounds[start], run_bounds[end]
            )
            header = (
                np.diff(run_bounds[start : end + 1]),
                destinations[run_starts],
                origins[run_starts],
            )
            yield int(next_hops[rows.start]), sender, compress_columns(
                *header, *(column[rows] for column in columns)
            )


def filter_by_slot(blocks: DataFrame, slot_id: int) -> DataFrame:
    """Return the blocks saved in the given slot."""
    return blocks.filter(F.col("sender") == slot_id)


def flat_map_blocks(
    blocks: DataFrame,
    handler: Callable[[int, bytes], Iterable[Sequence]],
    schema: StructType | str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``handler(to, data)`` to every block and return the resulting rows, without a shuffle."""
    ship_package(blocks.sparkSession)
    output_schema = arrow_schema(blocks.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for to, data in zip(batch["to"], batch["data"], strict=True):
                yield from _to_arrow_table(
                    handler(to.as_py(), data.as_py()), output_schema
                ).to_batches()

    return blocks.mapInArrow(process_batches, schema)


def shuffle_to_blocks(
    blocks: DataFrame, handler: Callable[[ReceivedBlocks], Iterable[Block]]
) -> DataFrame:
    """Shuffle blocks by address and return the blocks that ``handler`` emits for each group."""
    output_schema = arrow_schema(blocks.sparkSession, BLOCK_SCHEMA)
    return shuffle_to_rows(
        blocks,
        lambda received: _to_arrow_table(handler(received), output_schema).columns,
        BLOCK_SCHEMA,
    )


def shuffle_to_rows(
    blocks: DataFrame,
    handler: Callable[[ReceivedBlocks], Sequence],
    schema: StructType | str,
) -> DataFrame:
    """Shuffle blocks by address and build a DataFrame from the columns that ``handler`` returns for each group."""
    ship_package(blocks.sparkSession)
    output_schema = arrow_schema(blocks.sparkSession, schema)
    return blocks.groupBy("to").applyInArrow(
        lambda group: pa.table(
            list(handler(ReceivedBlocks(group))), schema=output_schema
        ),
        schema,
    )


def materialize_blocks(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Write blocks to scratch storage so that downstream tasks and task retries all read the same data."""
    return materialize(blocks, scratch, _BLOCK_WRITE_OPTIONS)


def _partition_by_owner(
    sender: int, owners: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[Block]:
    """Yield one block per owner, for single-hop routing."""
    order = None if _is_sorted(owners) else _stable_argsort(owners)
    owners = owners if order is None else owners[order]
    for start, end in pairwise(_run_boundaries(owners).tolist()):
        owner, rows = int(owners[start]), (
            slice(start, end) if order is None else order[start:end]
        )
        yield owner, sender, compress_columns(
            *np.array([[end - start], [owner], [sender]]),
            *(column[rows] for column in columns),
        )


def _unsigned_dtype(width: int) -> str:
    """Return the smallest little-endian unsigned dtype of at least ``width`` bytes."""
    return f"<u{1 << max(width - 1, 0).bit_length()}"


def _is_sorted(values: np.ndarray) -> bool:
    return len(values) < 2 or bool((values[1:] >= values[:-1]).all())


def _stable_argsort(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def _run_boundaries(addresses: np.ndarray) -> np.ndarray:
    is_boundary = [len(addresses) > 0]
    return np.flatnonzero(
        np.concatenate([is_boundary, addresses[1:] != addresses[:-1], is_boundary])
    )


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True))
    return pa.table(columns, schema=schema) if columns else schema.empty_table()
