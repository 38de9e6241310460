"""Encode texts as token ids with a ``tokenizers`` vocabulary, caching the ids of each distinct word."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barograph.llm.batches import sizes_to_offsets

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_TEXTS_PER_CALL = 128
_WORDS_REMEMBERED = 2_000_000

# Most words are Latin letters with optional trailing punctuation. Normalisation only changes their case.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-/:-@]*)$"

# Used to detect whether a tokenizer is sensitive to whitespace, case or trailing punctuation.
_PROBE_TEXT = " It's  a\tTEST, (of) ÉTÉ!?\n\n42 naïve's e\u0301.\r\n"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _memoise_encoder(
    encode: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``encode`` with a cache so that it only receives distinct, uncached strings."""
    cached_strings, cached_ids = pa.array([], pa.large_string()), pa.array(
        [], _ID_LIST_TYPE
    )

    def encode_cached(strings: pa.Array) -> pa.Array:
        nonlocal cached_strings, cached_ids
        if len(cached_strings) > _WORDS_REMEMBERED:
            cached_strings, cached_ids = cached_strings[:0], cached_ids[:0]
        dict_encoded = strings.dictionary_encode()
        # Build the hash table on the batch's distinct strings rather than the larger cache, which is faster.
        batch_indices = (
            pc.index_in(cached_strings, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_strings) + np.arange(len(misses))
        cached_strings, cached_ids = pa.concat_arrays(
            [cached_strings, misses]
        ), pa.concat_arrays([cached_ids, encode(misses)])
        return cached_ids.take(cache_indices).take(dict_encoded.indices)

    return encode_cached


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    chunks = [pa.array([], _ID_LIST_TYPE)]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = (
            texts[start : start + _TEXTS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        chunks.append(pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE))
    return pa.concat_arrays(chunks)


def _concat_id_lists(id_lists: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive id lists in groups of the given sizes."""
    return pa.LargeListArray.from_arrays(
        id_lists.offsets.take(sizes_to_offsets(group_sizes)), id_lists.values
    )


def _build_word_encoder(
    tokenizer: Tokenizer, word_suffix: str
) -> Callable[[pa.Array], pa.Array]:
    """Build a cached encoder for a tokenizer that ignores case and whitespace and uses an end-of-word suffix."""
    is_word_end = np.zeros(tokenizer.get_vocab_size(), bool)
    is_word_end[
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(word_suffix)
        ]
    ] = True

    @_memoise_encoder
    def encode_letters(words: pa.Array) -> pa.Array:
        """Encode alphabetic words as joined lines (several times faster), then split on end-of-word tokens."""
        line_offsets = np.append(np.arange(0, len(words), _TEXTS_PER_CALL), len(words))
        lines = pc.binary_join(
            pa.LargeListArray.from_arrays(line_offsets, words),
            pa.scalar(" ", pa.large_string()),
        )
        ids = _encode_texts(tokenizer, lines).flatten()
        word_offsets = np.append(0, np.flatnonzero(is_word_end[ids.to_numpy()]) + 1)
        return pa.LargeListArray.from_arrays(
            word_offsets[sizes_to_offsets(pc.binary_length(words).to_numpy() > 0)], ids
        )

    encode_fallback = _memoise_encoder(partial(_encode_texts, tokenizer))

    @_memoise_encoder
    def encode_words(words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        parts = [
            encode_letters(pc.utf8_lower(letters).fill_null("")),
            encode_fallback(pc.coalesce(punctuation, words)),
        ]
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        return _concat_id_lists(
            pa.concat_arrays(parts).take(interleaved_indices), np.full(len(words), 2)
        )

    def encode(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        return _concat_id_lists(
            encode_words(words.flatten()), words.value_lengths().to_numpy()
        )

    return encode


class Encoder:
    """Encode texts as token ids without adding special tokens, truncating or padding.

    Uses a per-word cache if the tokenizer encodes words independently; otherwise encodes whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(_encode_texts, tokenizer)
        if word_suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            probes = pa.array(
                [
                    _PROBE_TEXT,
                    *(
                        token.content
                        for token in tokenizer.get_added_tokens_decoder().values()
                    ),
                ]
            )
            if (word_encoder := _build_word_encoder(tokenizer, word_suffix))(
                probes
            ) == self._encode(probes):
                self._encode = word_encoder

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        ids = self._encode(texts)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
