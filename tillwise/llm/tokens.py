"""Batch encoding of texts to token ids. Runs on executors."""

import re
from collections.abc import Callable
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 2_000_000

_WORDS_PER_CALL = 256
# Matches a sentence-ending token, optionally followed by quotes, brackets and an end-of-word marker.
_SENTENCE_END = re.compile(r"""[.!?。]["')\]]*(</w>)?$""")
# Probe texts to detect whether a tokenizer ignores whitespace, and whether it also ignores case and splits punctuation.
_SPACING_PROBE = "It's one,  two\tand\n\nthree . 4 5 "
_NORMALISATION_PROBES = "One, TWO. Café, etc. I.", "one , two . café , etc . i ."
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class Encoder:
    """Encodes texts to token ids with a `tokenizers` tokenizer, without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words, so each distinct word is
    encoded once and cached, which is several times faster. If it also lowercases and splits off punctuation, `Word,`
    and `word` share the word's cache entry. With other tokenizers, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.sentence_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if _SENTENCE_END.search(token)
            ]
        )
        self._by_word = self._whole(_SPACING_PROBE) == sum(
            map(self._whole, _SPACING_PROBE.split()), []
        )
        self._simplifies = self._whole(_NORMALISATION_PROBES[0]) == self._whole(
            _NORMALISATION_PROBES[1]
        )
        self._closing_letters = pa.array(
            filter(self._closes_words, _LATIN_LETTERS), pa.large_string()
        )
        self._model = self._tokenizer.model
        self._passes_bare_words = self._by_word and self._by_model(
            ascii_lowercase
        ) == self._whole(ascii_lowercase)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the end offset of each text's ids."""
        if not self._by_word:
            encoded = [np.array(self._whole(text.as_py()), np.uint32) for text in texts]
            return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])
        ids = _encode_by_word(
            texts.cast(pa.large_string()),
            self._ids_of_spellings if self._simplifies else self._ids_of,
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:]

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _closes_words(self, letter: str) -> bool:
        """Check whether normalisation preserves the token ids of words that end in this letter.

        This can fail: lowercased `İ`, for example, ends in a combining accent.
        """
        words = pa.array([f"a{letter}{suffix}" for suffix in ("", ".", ",")])
        pairs = zip(
            words.to_pylist(), _normalise_words(words, pa.array([letter])).to_pylist()
        )
        return all(
            self._whole(word) == self._whole(normalised) for word, normalised in pairs
        )

    def _ids_of_spellings(self, words: pa.Array) -> pa.Array:
        return _encode_by_word(
            _normalise_words(words, self._closing_letters), self._ids_of
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        A full cache evicts its newer half, because the older half holds the common words.
        """
        if len(self._words) > MAX_CACHED_WORDS:
            self._words, self._ids = (
                self._words[: MAX_CACHED_WORDS // 2],
                self._ids[: MAX_CACHED_WORDS // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        use_fast_path = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_numpy(zero_copy_only=False)
        use_fast_path = use_fast_path & self._passes_bare_words
        fast_misses, slow_misses = (
            np.flatnonzero((cache_indices < 0) & mask)
            for mask in (use_fast_path, ~use_fast_path)
        )
        misses = np.concatenate([fast_misses, slow_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        batches = (
            words.take(slow_misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(slow_misses), _WORDS_PER_CALL)
        )
        fast_path_ids = pa.array(
            map(self._by_model, words.take(fast_misses).to_pylist()),
            self._ids.type,
            size=len(fast_misses),
        )
        self._ids = pa.concat_arrays(
            [self._ids, fast_path_ids, *map(self._encode_words, batches)]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _by_model(self, word: str) -> list[int]:
        """Encode a lowercase ASCII word directly with the model, as it needs no normalisation or pre-tokenization."""
        return [token.id for token in self._model.tokenize(word)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )


def _encode_by_word(
    texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply `encode_fn` to the distinct words and reassemble the results into each text's token ids."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = encode_fn(words.dictionary).take(words.indices)
    return pa.LargeListArray.from_arrays(
        ids.offsets.take(word_lists.offsets), ids.values
    )


def _normalise_words(words: pa.Array, final_letters: pa.Array) -> pa.Array:
    """ASCII-lowercase alphabetic words that end in one of `final_letters`, and split off a trailing period or comma."""
    stems = pc.ascii_rtrim(words, ".,")
    has_safe_ending = pc.is_in(pc.utf8_slice_codeunits(stems, -1), final_letters)
    has_at_most_one_punct = pc.less_equal(
        pc.subtract(pc.binary_length(words), pc.binary_length(stems)), 1
    )
    can_normalise = pc.and_(
        pc.utf8_is_alpha(stems), pc.and_(has_safe_ending, has_at_most_one_punct)
    )
    normalised = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(can_normalise, normalised, words)
