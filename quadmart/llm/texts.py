"""Read Arrow text columns as bytes and words without creating a Python object per value."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quadmart.llm.arrays import GOLDEN, lengths_to_offsets, hash_keys, expand_runs

CHUNK_ROWS = 1 << 14
CHUNK_BYTES = 1 << 21
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``text``."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + size)), start + CHUNK_ROWS
            )
            yield batch[start:stop]
            start = stop


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of about ``size`` bytes of text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], size)
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type)


def compress_text(text: Column | str) -> Column:
    """Compress a non-null text column with Zstandard to about half its size.

    The default shuffle codec barely compresses natural-language text.
    """

    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(text.as_buffer()) for text in texts], pa.binary()
        )

    return make_text_udf(compress, "binary")(text)


def decompress(blobs: pa.Array) -> pa.Array:
    """Decompress the output of ``compress_text`` back into strings."""
    decompressor = zstandard.ZstdDecompressor()
    return pa.array(
        (decompressor.decompress(blob.as_buffer()) for blob in blobs), pa.string()
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Whitespace-delimited words of a text array. Word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``t`` starts at byte ``offsets[t]`` and word ``first[t]``, and has ``counts[t]`` words.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(is_word_byte) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over eight-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        int64_windows = np.ndarray(len(self.data), "<i8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return hash_keys(
                (int64_windows[starts] & _LOW_BYTES[np.minimum(remaining, 8)])
                + remaining * GOLDEN
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, block_indices = expand_runs((lengths[long_word_indices] - 1) >> 3)
        word_indices = long_word_indices[word_indices]
        offsets = 8 * block_indices + 8
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            ),
        )
        return hashes
