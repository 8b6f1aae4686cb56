"""Word and n-gram hashing for use on executors."""

import numpy as np
import pyarrow as pa
import xxhash

# Words up to this many bytes are hashed with vectorised arithmetic. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in a UTF-8 text."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64).view(
        np.int64
    )


def batch_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an unsigned 64-bit hash of each word in a batch of texts, and the word count of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes() + b" " * 8
    in_word = ~is_whitespace(np.frombuffer(data, np.uint8))
    continues_word = np.append(False, in_word[1:] & in_word[:-1])
    continues_word[offsets - offsets[0]] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:])
    lengths = ends + 1 - starts

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
    hashes, pending = mix_bits(lengths.astype(np.uint64)), slice(None)
    for bytes_read in range(0, _SHORT_WORD_BYTES, 8):
        chunk = (
            uint64_windows[starts[pending] + bytes_read]
            & masks[np.minimum(lengths[pending] - bytes_read, 8)]
        )
        hashes[pending] = mix_bits(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > bytes_read + 8)
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[i] : ends[i] + 1]) for i in pending
    ]
    return hashes, np.diff(np.searchsorted(starts, offsets - offsets[0]))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes in UTF-8 text."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place."""
    for multiplier in random_odd_integers(2).view(np.uint64):
        values *= multiplier
        values ^= values >> 32
    return values


def random_odd_integers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers that are deterministic across machines."""
    values = [
        xxhash.xxh3_64_intdigest(str(index).encode(), seed) | 1
        for index in range(count)
    ]
    return np.array(values, np.uint64).view(np.int64)


def ngram_hashes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hash each n-gram of `len(weights)` words as the weighted sum of its word hashes, modulo 2**64."""
    return (
        np.correlate(hashes, weights) if len(hashes) >= len(weights) > 0 else hashes[:0]
    )


def shingle_hashes(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's `len(weights)`-word shingles. A shorter text is one shingle."""
    hashes = word_hashes(text)
    return (
        np.unique(ngram_hashes(hashes, weights[: len(hashes)]))
        if len(hashes)
        else np.zeros(1, np.int64)
    )
