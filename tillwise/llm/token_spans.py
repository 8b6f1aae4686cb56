"""Split texts at the token boundaries common to two tokenizers. Runs on executors.

Both tokenizers report spans in whole characters, which gives coarse boundaries. When a token ends inside a character,
as partial multibyte characters and byte-fallback tokens do, its end offset is refined from the decoded bytes.
"""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm.ragged import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

MOST_REMEMBERED_BYTES = 64 * 2**20
_BYTES_PER_CALL = 16_384

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"


class ByteLevelSpans:
    """Token spans from a byte-level `tokenizers` tokenizer. Special token strings are treated as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._tokenizer.encode_special_tokens = True
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), start=0x100)
        )
        vocab_tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.token_bytes = pa.array(
            [
                token.translate(codepoint_to_byte).encode("latin-1", "replace")
                for token in vocab_tokens
            ]
        )
        config = json.loads(definition)
        self.splits_words = (
            config["normalizer"] is None
            and {"type": "ByteLevel", "use_regex": True}.items()
            <= (config["pre_tokenizer"] or {}).items()
            and all(token["special"] for token in config["added_tokens"])
        )

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's id, the end byte offset of its last character, and whether the token ends there too."""
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        starts, ends = _columns(encoding.offsets)
        character_offsets = np.append(
            np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text)
        )
        return (
            np.array(encoding.ids, np.int32),
            character_offsets[ends],
            np.append(starts[1:], ends[-1:]) >= ends,
        )


class PieceSpans:
    """Token spans from a SentencePiece model that prepends a space to the text."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        piece_ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(piece_id) for piece_id in piece_ids]
        self._is_fallback = np.array(
            [self._model.is_byte(piece_id) for piece_id in piece_ids]
        )
        self.token_bytes = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if is_fallback
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece, is_fallback in zip(pieces, self._is_fallback)
        )
        self.splits_words = not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """See `ByteLevelSpans.spans`. The first byte of `text` is the space that the model prepends itself."""
        encoding = self._model.encode(
            text[1:], return_type="offset_mapping", return_bytes=True
        )
        ids, (starts, ends) = np.array(encoding["ids"], np.int32), _columns(
            encoding["offsets"]
        )
        return ids, ends + 1, ~self._is_fallback[ids] | (starts < ends)


class Aligner:
    """Aligns space-prefixed texts into lists of {a, b} groups, each holding the token ids that cover the same bytes.

    If neither vocabulary can merge a word with the following space, a text's groups are the concatenated groups of
    its words, so each distinct word is aligned once and cached. Otherwise, texts are tokenized whole.
    """

    def __init__(self, byte_level_definition: str, piece_model: bytes):
        self._sides = ByteLevelSpans(byte_level_definition), PieceSpans(piece_model)
        self._splits_words = all(side.splits_words for side in self._sides)
        self._words = pa.array([b" a"])
        self._groups = self._align(self._words)

    def groups(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return each text's groups, or an empty list if it is empty or fails to round-trip in either tokenizer."""
        data, text_offsets = _flatten_texts(texts)
        is_boundary = np.append(self._may_cut(data)[:-1] & (data == 0x20), False)
        # Keep a trailing space attached to its word, because the SentencePiece model cannot encode a lone space.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, *map(pa.py_buffer, (word_offsets, data))],
        )
        words = words.dictionary_encode()
        word_groups = self._recall(words.dictionary).take(words.indices)

        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        text_groups = build_list_array(
            word_groups.offsets.to_numpy()[first_word_indices], word_groups.values
        )
        if not word_groups.null_count:
            return text_groups
        failed_text_indices = lengths_to_parent_indices(np.diff(first_word_indices))[
            word_groups.is_null().to_numpy(zero_copy_only=False)
        ]
        return pc.if_else(
            np.isin(np.arange(len(texts)), failed_text_indices),
            pa.scalar([], text_groups.type),
            text_groups,
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets that allow a split: the preceding character is definitely not whitespace.

        In UTF-8, all non-ASCII whitespace starts with the byte C2 or a byte from E1 to E3.
        """
        padded = np.pad(data, (3, 0))
        may_be_space = (
            (padded[2:] <= 0x20)
            | (padded[1:-1] == 0xC2)
            | ((padded[:-2] >= 0xE1) & (padded[:-2] <= 0xE3))
        )
        return ~may_be_space & self._splits_words

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the groups of distinct words, aligning and caching any cache misses.

        A full cache evicts its newer half, because the older half holds the common words.
        """
        while self._words.nbytes + self._groups.nbytes > MOST_REMEMBERED_BYTES:
            retained_indices = np.arange(len(self._words) // 2)
            self._words, self._groups = self._words.take(
                retained_indices
            ), self._groups.take(retained_indices)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._groups = pa.concat_arrays(
                [self._groups, *map(self._align, self._calls(words.take(misses)))]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._groups.take(cache_indices)

    def _calls(self, words: pa.Array) -> list[pa.Array]:
        """Split words into batches that can be tokenized as one text without the words affecting each other."""
        data, offsets = _flatten_texts(words)
        is_batch_end = ~self._may_cut(data)[offsets[1:]] | (
            np.diff(offsets // _BYTES_PER_CALL) > 0
        )
        return [
            words[start:end]
            for start, end in pairwise(
                [0, *np.flatnonzero(is_batch_end[:-1]) + 1, len(words)]
            )
        ]

    def _align(self, words: pa.Array) -> pa.ListArray:
        """Return each word's groups, or null if either side's tokens do not decode back to the word."""
        data, offsets = _flatten_texts(words)
        tokens, round_trips = [], True
        for side in self._sides:
            ids, coarse_ends, is_exact = side.spans(data.tobytes())
            decoded_tokens = side.token_bytes.take(ids)
            ends = _refine_token_ends(
                coarse_ends, is_exact, pc.binary_length(decoded_tokens).to_numpy()
            )
            decoded_words = pc.binary_join(
                build_list_array(
                    np.searchsorted(ends, offsets, "right"), decoded_tokens
                ),
                b"",
            )
            round_trips = pc.and_(round_trips, pc.equal(decoded_words, words))
            tokens.append((ids, ends))
        (_, a_ends), (_, b_ends) = tokens
        boundaries = np.append(0, a_ends[np.isin(a_ends, b_ends)])
        grouped_ids = [
            build_list_array(np.searchsorted(ends, boundaries, "right"), ids)
            for ids, ends in tokens
        ]
        groups = pa.StructArray.from_arrays(grouped_ids, ["a", "b"])
        return build_list_array(
            np.searchsorted(boundaries, offsets, "right") - 1,
            groups,
            missing=pc.invert(round_trips),
        )


def _columns(spans: list[tuple[int, int]]) -> np.ndarray:
    return (
        np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans))
        .reshape(-1, 2)
        .T
    )


def _flatten_texts(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and the text offsets."""
    joined = pc.binary_join(build_list_array(np.array([0, len(texts)]), texts), b"")[
        0
    ].as_buffer()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _refine_token_ends(
    coarse_ends: np.ndarray, is_exact: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the exact end byte offset of each token.

    For a token that ends inside a character, this is the next exact end minus the byte length of the tokens between.
    """
    indices = np.arange(len(lengths))
    cumulative_lengths = np.cumsum(lengths)
    next_exact_indices = np.minimum.accumulate(
        np.where(is_exact, indices, len(indices) - 1)[::-1]
    )[::-1]
    return coarse_ends[next_exact_indices] - (
        cumulative_lengths[next_exact_indices] - cumulative_lengths
    )
