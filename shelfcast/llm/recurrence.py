"""Find out which hashes many documents share, in bounded memory.

Each task sends every distinct hash of its rows, packed as 4-byte numbers, to
the bucket named by the hash's leading bits. A bucket counts its hashes and
marks the frequent ones in a bitmap of fixed size. The bitmap may mark too much,
never too little: callers use it to leave out text that cannot match, or to tell
frequent from rare hashes in the same way everywhere, and confirm the rest
exactly. Its size is a parameter; ``filter_bits_for`` lets it follow the texts within
bounds, as a filter much smaller than them marks nearly everything.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import mix

FILTER_BITS = 27
MOST_FILTER_BITS = 30  # 128 MB in each Python worker
BYTES_PER_BIT = 16


def filter_bits_for(texts: DataFrame) -> int:
    """Size of the filters for a column ``text``: a bit for every few words, at least
    ``FILTER_BITS`` and at most ``MOST_FILTER_BITS`` as a power of two."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return min(MOST_FILTER_BITS, max(FILTER_BITS, (size // BYTES_PER_BIT).bit_length()))


class Bitmaps:
    """Bitmaps that stay compressed, slice by slice, until a task asks for one."""

    def __init__(self, count: int, filter_bits: int, slices: dict[int, bytes]) -> None:
        self.count, self.filter_bits, self.slices = count, filter_bits, slices
        self.expanded: np.ndarray | None = None

    def __getitem__(self, which: int) -> np.ndarray:
        if self.expanded is None:
            self.expanded = np.zeros((self.count, 1 << (self.filter_bits - 3)), np.uint8)
            for bucket, data in self.slices.items():
                marks = np.frombuffer(zlib.decompress(data), np.uint8).reshape(self.count, -1)
                self.expanded[:, bucket * marks.shape[1] : (bucket + 1) * marks.shape[1]] = marks
            self.slices = {}
        return self.expanded[which]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _packed(hashes_of: Callable[[bytes], np.ndarray], bucket_bits: int, copies: int):
    """Sends at most ``copies`` of a hash per batch, as more say nothing new; or
    every hash with its row's group, if the rows have one."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [distinct(hashes_of(row.as_py())) if row.is_valid else [] for row in batch.column(0).cast(pa.binary())]
            values = np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.uint64)
            if batch.num_columns > 1:
                groups = np.repeat(batch.column(1).to_numpy().astype(np.uint64), [len(hashes) for hashes in found])
                order = np.argsort(values)
                values, groups = values[order], mix(groups[order]) >> np.uint64(32)
                packed = (values << np.uint64(bucket_bits)) >> np.uint64(32) << np.uint64(32) | groups
            else:
                values = np.sort(values)
                values = np.append(values[:copies], values[copies:][values[copies:] != values[:-copies]])
                packed = ((values << np.uint64(bucket_bits)) >> np.uint64(32)).astype(np.uint32)
            buckets = np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits)
            cuts = [*np.searchsorted(values, buckets), len(values)]
            filled = [i for i in range(len(buckets)) if cuts[i] < cuts[i + 1]]
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array(filled, pa.int32()),
                    "hashes": pa.array([packed[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary()),
                }
            )

    return pack


def frequency_filters(
    rows: DataFrame,
    hashes_of: Callable[[bytes], np.ndarray],
    limits: tuple[int, ...] = (1,),
    filter_bits: int = FILTER_BITS,
) -> Broadcast:
    """Broadcast bitmaps, one per limit, of the hashes that more rows than that
    limit hold.

    ``rows`` has a text or binary column; ``hashes_of`` gives a value's hashes.
    A second column, a number, puts rows in groups; then groups are counted in
    place of rows. The number of buckets follows the number of input partitions, so a
    bucket holds about as much at any input size.
    """
    spark = rows.sparkSession
    bucket_bits = min(filter_bits - 3, max(6, rows.rdd.getNumPartitions().bit_length()))
    slice_bits = filter_bits - bucket_bits
    kind = np.uint64 if len(rows.columns) > 1 else np.uint32

    def mark(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), kind)
        hashes = (distinct(hashes) >> np.uint64(32)).astype(np.uint32) if kind == np.uint64 else np.sort(hashes)
        out = []
        for limit in limits:
            frequent = hashes[limit:][hashes[limit:] == hashes[:-limit]]
            marks = np.zeros(1 << slice_bits, bool)
            marks[frequent >> np.uint32(32 - slice_bits)] = True
            out.append(np.packbits(marks))
        row = [table.column("bucket")[0].as_py()], [zlib.compress(np.concatenate(out).tobytes(), 1)]
        return pa.table({"bucket": pa.array(row[0], pa.int32()), "marks": pa.array(row[1], pa.binary())})

    packed = rows.mapInArrow(_packed(hashes_of, bucket_bits, max(limits) + 1), "bucket int, hashes binary")
    slices = packed.groupBy("bucket").applyInArrow(mark, "bucket int, marks binary").collect()
    return spark.sparkContext.broadcast(Bitmaps(len(limits), filter_bits, {row.bucket: bytes(row.marks) for row in slices}))


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is marked in one bitmap of :func:`frequency_filters`."""
    places = (hashes >> np.uint64(61 - (len(bitmap) - 1).bit_length())).astype(np.int64)
    return (bitmap[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 > 0
