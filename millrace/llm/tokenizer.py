"""Batch-encode texts, without truncation, using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Iterable
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millrace.llm.arrays import to_binary_array, counts_to_offsets, flatten_bytes
from millrace.llm.text import LINE_FEED, SPACE

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

ENCODING_BYTES = 4 << 20
PIECES_PER_CALL = 128
REMEMBERED_BYTES = 16 << 20


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. The default file is read from the ``TOKENIZER_DIR`` directory."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class TokenSpans(NamedTuple):
    """Each token's character offsets into the concatenated texts of a batch, and the token count per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``. Null texts are treated as empty.

    A plain byte-level BPE never merges across the start of a word, so texts are split into pieces at those boundaries.
    Each distinct piece is encoded once and reused while it stays cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_pieces = _is_plain_byte_level(config)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if self._by_pieces:
            vocabulary = config["model"]["vocab"]
            self._byte_lengths = np.zeros(
                max([*vocabulary.values(), *self._added.values()]) + 1, np.int32
            )
            self._byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
            self._byte_lengths[list(self._added.values())] = [
                len(token.encode()) for token in self._added
            ]
            # Pieces are deduplicated before encoding, so the model's own cache would only add overhead.
            self._tokenizer.model._resize_cache(0)
            self._forget()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        texts = texts.fill_null("")
        if not self._by_pieces:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return _joined(enc.ids for enc in encodings), np.array(
                [len(enc) for enc in encodings], np.int64
            )

        data, bounds = flatten_bytes(texts)
        splits = self._cuts(texts, data, bounds)
        pieces = (
            to_binary_array(data, np.diff(splits)).view(pa.string()).dictionary_encode()
        )
        cache_idx = self._learn(pieces.dictionary)[pieces.indices.to_numpy()]
        ids = pa.ListArray.from_arrays(self._firsts, self._ids).take(cache_idx)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(splits, bounds)]
        ).astype(np.int64)

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return each token's character span. Tokens that split a multi-byte character each span all of it."""
        texts = texts.fill_null("")
        if not self._by_pieces:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            counts = np.array([len(enc) for enc in encodings], np.int64)
            offsets = _joined(span for enc in encodings for span in enc.offsets)
            text_starts = np.repeat(
                counts_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], counts
            )
            return TokenSpans(
                offsets[::2] + text_starts, offsets[1::2] + text_starts, counts
            )

        ids, counts = self.ids(texts)
        lengths = self._byte_lengths[ids]
        byte_ends = np.cumsum(lengths, dtype=np.int32)
        cumulative_chars = np.cumsum(
            flatten_bytes(texts)[0] >> 6 != 0b10, dtype=np.int32
        )
        return TokenSpans(
            cumulative_chars[byte_ends - lengths] - 1,
            cumulative_chars[byte_ends - 1],
            counts,
        )

    def _forget(self) -> None:
        self._pieces, self._ids, self._firsts = (
            pa.array([], pa.string()),
            np.zeros(0, np.int32),
            np.zeros(1, np.int32),
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``pieces``, encoding and caching any that are missing."""
        if self._pieces.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_idx = np.full(len(pieces) + 1, -1, np.int32)
        cache_idx[
            pc.index_in(self._pieces, pieces).fill_null(len(pieces)).to_numpy()
        ] = np.arange(len(self._pieces))
        cache_misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))

        new_pieces = pieces.take(cache_misses)
        ids = _joined(
            self._tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for chunk in map(
                list,
                batched(new_pieces.to_numpy(zero_copy_only=False), PIECES_PER_CALL),
            )
        )
        ends = np.searchsorted(
            counts_to_offsets(self._byte_lengths[ids]), flatten_bytes(new_pieces)[1][1:]
        )
        self._firsts = np.concatenate(
            [self._firsts, len(self._ids) + ends], dtype=np.int32
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), np.concatenate([self._ids, ids])
        return cache_idx[:-1]

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that no token can span. Split only between ASCII bytes, never inside an added token."""
        is_visible = (data > SPACE) & (data <= ord("~"))
        is_lowercase = (data >= ord("a")) & (data <= ord("z"))
        is_space = data == SPACE
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = is_visible[:-1] & (is_space | (data == LINE_FEED))[1:]
        split_mask[1:-1] |= (
            is_lowercase[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
        )
        split_mask[:-2] |= is_space[:-1] & is_visible[1:]
        split_mask[bounds[1:] - 1] = False
        for token in self._added:
            for row in np.flatnonzero(
                pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
            ):
                split_mask[bounds[row] : bounds[row + 1]] = False
        split_mask[bounds] = True
        return np.flatnonzero(split_mask)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _joined(sequences: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(sequences), np.int32)
