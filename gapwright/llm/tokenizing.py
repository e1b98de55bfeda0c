"""Text encoding with a pretrained tokenizer, cached per word when that gives identical ids."""

import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gapwright.llm.arrays import split_by_weight

# Per-word encoding is used only if it gives the same ids as whole-text encoding for this text.
_PROBE_TEXT = " It's  a Test,\tin 2 LINES:\n\nÉtés, Über (x) ending. \r\n"

# Input bytes per tokenizer call, limited because it uses far more memory than its input size.
_ENCODE_CALL_BYTES = 2**12


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def distribute_encoder(
    spark: SparkSession, path: str | Path
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get their encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    # Python workers reuse broadcast values across tasks, which also preserves the word cache.
    return lambda: broadcast.value.setdefault(
        "encoder", Encoder(broadcast.value["definition"])
    )


class Encoder:
    """A tokenizer that caches the first ``max_words`` distinct words, covering frequent ones."""

    def __init__(self, definition: str, max_words: int = 1_500_000):
        self._definition = definition
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        encoded = (
            self._by_words(texts)
            if self._goes_by_words
            else _encode_texts(texts, self._text_ids)
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalise_words(words), self._remembered),
        )

    def _remembered(self, distinct_words: pa.Array) -> pa.ListArray:
        # Probe with the cached words so that the hash table is built on the shorter list.
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached))
        word_ids = pa.concat_arrays(
            [self._word_ids, _encode_texts(uncached, self._single_word_ids)]
        )
        if len(word_ids) <= self._max_words and word_ids.nbytes <= 40 * self._max_words:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached]),
                word_ids,
            )
        return word_ids.take(cache_idx)

    def _single_word_ids(self, words: list[str]) -> list[list[int]]:
        """Encode each word, skipping normalisation and pre-tokenization for words of only a-z."""
        plain_mask = [
            word.isascii() and word.isalpha() and word.islower() for word in words
        ]
        fallback_ids = iter(
            self._text_ids(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(word)] if is_plain else next(fallback_ids)
            for word, is_plain in zip(words, plain_mask)
        ]

    def _text_ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        """Whether per-word encoding is safe for this tokenizer.

        It must ignore spacing and case, and have no added token that could be mistaken for a word.
        """
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        ids_match = self._by_words(
            pa.array([_PROBE_TEXT])
        ).to_pylist() == self._text_ids([_PROBE_TEXT])
        return ids_match and all(
            re.fullmatch(r"[<[]\S+", token.content) for token in added_tokens
        )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct word once and assemble the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.values.dictionary_encode()
    encoded = encode_distinct(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(word_lists.offsets), encoded.values
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in alphabetic words and split off a trailing period or comma.

    This reduces the number of distinct forms by a third.
    """
    normalised = pc.ascii_lower(words)
    for punctuation in ".,":
        normalised = pc.replace_substring(normalised, punctuation, f" {punctuation}")
    return pc.if_else(
        pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"), normalised, words
    )


def _encode_texts(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    chunks = [pa.array([], pa.list_(pa.uint32()))]
    for start, stop in split_by_weight(
        pc.binary_length(texts).to_numpy(), _ENCODE_CALL_BYTES
    ):
        batch = texts[start:stop].to_numpy(zero_copy_only=False).tolist()
        chunks.append(pa.array(encode(batch), chunks[0].type))
    return pa.concat_arrays(chunks)
