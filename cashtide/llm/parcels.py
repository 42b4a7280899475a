"""Batch small records into binary payloads, so that a shuffle moves one row per destination instead of per record.

Large payloads are compressed individually. Small ones are uncompressed slices of a shared buffer, so the per-record
overhead stays bounded even when a corpus has so many destinations that each payload holds a single record.
"""

import numpy as np
import pyarrow as pa
import zstandard

from cashtide.llm.arrays import to_binary_array, as_byte_matrix, sizes_to_offsets, runs

PAYLOAD_TYPE = "struct<records: int, content: binary>"

_COMPRESSION_THRESHOLD_BYTES = 256
# Records up to this width are numeric and compress best when transposed into byte planes. Wider records hold text.
_MAX_NUMERIC_RECORD_BYTES = 32


def group_by_destination(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct destinations in a sorted array and the record offsets for each."""
    unique_destinations, counts = runs(destinations)
    return unique_destinations.astype(np.int64), sizes_to_offsets(counts)


def pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize records into a column with one payload per group delimited by ``offsets``."""
    matrix = as_byte_matrix(np.ascontiguousarray(records))
    sizes = np.diff(offsets)
    should_compress = sizes * records.itemsize >= _COMPRESSION_THRESHOLD_BYTES
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = [
        compress(_transpose_if_narrow(matrix[offsets[i] : offsets[i + 1]]).tobytes())
        for i in np.flatnonzero(should_compress)
    ]
    uncompressed = to_binary_array(
        matrix[np.repeat(~should_compress, sizes)].ravel(),
        sizes_to_offsets(sizes[~should_compress]) * records.itemsize,
    )
    contents = pa.concat_arrays([uncompressed, pa.array(compressed, pa.binary())])
    inverse_order = np.argsort(np.argsort(should_compress, kind="stable"))
    return pa.StructArray.from_arrays(
        [sizes.astype(np.int32), contents.take(inverse_order)], ["records", "content"]
    )


def unpack(
    payloads: pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a payload column into concatenated records and per-payload offsets. Null payloads are skipped."""
    counts, contents = payloads.drop_null().combine_chunks().flatten()
    sizes = counts.to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    records = np.empty(offsets[-1], dtype)
    matrix = as_byte_matrix(records)
    is_compressed = sizes * records.itemsize >= _COMPRESSION_THRESHOLD_BYTES
    decompress = zstandard.ZstdDecompressor().decompress
    for i in np.flatnonzero(is_compressed):
        target = _transpose_if_narrow(matrix[offsets[i] : offsets[i + 1]])
        target[:] = np.frombuffer(
            decompress(contents[i].as_buffer()), np.uint8
        ).reshape(target.shape)
    uncompressed = np.frombuffer(
        b"".join(contents.filter(~is_compressed).to_pylist()), np.uint8
    )
    matrix[np.repeat(~is_compressed, sizes)] = uncompressed.reshape(
        -1, records.itemsize
    )
    return records, offsets


def _transpose_if_narrow(matrix: np.ndarray) -> np.ndarray:
    return matrix.T if matrix.shape[1] <= _MAX_NUMERIC_RECORD_BYTES else matrix
