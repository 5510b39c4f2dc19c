"""Tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding words.

A byte-level BPE tokenizer never merges across certain boundaries, such as the start of a word.
Texts are split at those boundaries, only fragments missing from the worker's cache are encoded, and
the token ids are concatenated. This gives the same ids as encoding the full text in a fraction of
the time. Other tokenizer types, and texts containing a special token, use full-text encoding.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from reelkeep.llm.arrays import lengths_to_offsets, from_string_array, to_string_array

# Cache limit, enough for a million fragments or more. When full, the newer, rarer half is evicted.
_REMEMBERED_BYTES = 40 * 1024**2
_FRAGMENTS_PER_CALL = 256

_OTHER, _BLANK, _PERHAPS_BLANK, _ALPHANUMERIC, _PUNCTUATION = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
# Control characters, and the UTF-8 lead bytes of all non-ASCII whitespace.
_BYTE_CLASSES[[*range(32), 0xC2, 0xE1, 0xE2, 0xE3]] = _PERHAPS_BLANK
_BYTE_CLASSES[list(b" \n")] = _BLANK
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where a token must start, with an extra entry for the end."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)
    current, following = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current)] = (
        (current == _BLANK) & (following != _BLANK) & (following != _PERHAPS_BLANK)
    )
    is_boundary[1 : len(classes)] |= (current == _ALPHANUMERIC) & (
        following == _PUNCTUATION
    )
    return is_boundary


class Encoder:
    """A caching tokenizer built from a JSON string, with truncation and padding disabled."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        self._can_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, appending ``end_id`` to each. Return the flat ids and per-text offsets."""
        needs_fallback = np.full(len(texts), not self._can_cut)
        for special_token in self._specials:
            needs_fallback |= pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        ids, offsets = self._encode_in_fragments(pc.if_else(needs_fallback, "", texts))
        documents = np.split(ids, offsets[1:-1])
        for row in np.flatnonzero(needs_fallback):
            encoding = self._tokenizer.encode(
                texts[row].as_py(), add_special_tokens=False
            )
            documents[row] = np.array(encoding.ids, self.id_type)
        end_token = np.array([end_id], self.id_type)
        flat_ids = np.concatenate(
            [part for document in documents for part in (document, end_token)]
        )
        return flat_ids, lengths_to_offsets(
            np.array([len(document) + 1 for document in documents])
        )

    def _encode_in_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_string_array(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_string_array(data, boundaries).dictionary_encode()
        packed_ids = self._ids_of(fragments.dictionary)
        ids, offsets = from_string_array(
            packed_ids.take(fragments.indices).view(pa.string())
        )
        offsets = offsets[np.searchsorted(boundaries, text_offsets)]
        return ids.view(self.id_type), offsets // self.id_type.itemsize

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct fragments, encoding and caching any misses."""
        cache_keys = self._known
        cache_values = self._known_ids
        while cache_keys.nbytes + cache_values.nbytes > _REMEMBERED_BYTES:
            cache_keys, cache_values = (
                cache_keys[: len(cache_keys) // 2],
                cache_values[: len(cache_keys) // 2],
            )
        # Build the hash table on the batch, since it is the smaller side.
        batch_indices = pc.index_in(cache_keys, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache_keys) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays([cache_values, self._ask_library(misses)])
        self._known = pa.concat_arrays([cache_keys, misses])
        return self._known_ids.take(cache_indices)

    def _ask_library(self, fragments: pa.Array) -> pa.Array:
        fragment_list = fragments.to_numpy(zero_copy_only=False).tolist()
        id_list = []
        for start in range(0, len(fragment_list), _FRAGMENTS_PER_CALL):
            chunk = fragment_list[start : start + _FRAGMENTS_PER_CALL]
            [encoding] = self._tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )
            id_list += encoding.ids
        ids = np.array(id_list, self.id_type)
        # Byte-level tokens have one character per byte, so token lengths give the fragment offsets.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), from_string_array(fragments)[1]
        )
        return to_string_array(ids.view(np.uint8), offsets * ids.itemsize).view(
            pa.binary()
        )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Only the driver needs the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, which is reused across tasks."""
    # Spark allocates one core per task, so disable the library's own threading by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
