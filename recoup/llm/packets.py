"""Serialise small integer records into one binary packet per destination to avoid per-row shuffle overhead."""

import numpy as np
import pyarrow as pa
import zstandard


def pack_columns(columns: np.ndarray, destinations: np.ndarray) -> dict[int, bytes]:
    """Partition the 64-bit ``columns`` by destination and compress each partition, preserving row order.

    Values are delta-encoded and split into byte planes, so sorted or slowly increasing columns compress very well.
    """
    if not len(destinations):
        return {}
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max())), kind="stable"
    )
    destinations = destinations[order].astype(np.int64)
    partition_starts = np.flatnonzero(np.diff(destinations, prepend=-1))
    columns = columns.take(order, axis=1)
    deltas = np.diff(columns, prepend=0)
    deltas[:, partition_starts] = columns[:, partition_starts]
    # Zigzag encoding moves the sign to the lowest bit, so small negative deltas also have zero high bytes.
    zigzag = deltas << 1 ^ deltas >> 63
    partitions = np.split(
        zigzag.view(np.uint8).reshape(len(columns), -1, 8), partition_starts[1:], axis=1
    )
    compressor = zstandard.ZstdCompressor(level=1)
    packets = (
        _compress_planes(compressor, partition.transpose(0, 2, 1))
        for partition in partitions
    )
    return dict(zip(destinations[partition_starts].tolist(), packets, strict=True))


def unpack_columns(packets: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Decode and concatenate the packets into ``num_columns`` columns, skipping null packets."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((num_columns, 0), np.int64)]
    for packet in packets.drop_null().to_pylist():
        planes = np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(
            num_columns, 8, -1
        )
        zigzag = np.stack(list(planes.swapaxes(0, 1)), axis=-1).view(np.uint64)[:, :, 0]
        parts.append((zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1))
    return np.hstack(parts)


def _compress_planes(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress each column as a separate block, so a hash column does not degrade the entropy coding of the others."""
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(column.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in planes
    ]
    return b"".join(blocks) + stream.flush()
