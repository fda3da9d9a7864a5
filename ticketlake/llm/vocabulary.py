"""Run public tokenizers inside Spark tasks, encoding only the words missing from the worker's cache."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ticketlake.llm.texts import from_arrow, span_hashes

# Batch size for cache lookups. A word occurs about four times in this much text.
PORTION_BYTES = 2 << 20
_REMEMBERED_WORDS = 700_000
_WORDS_PER_CALL = 5_000

# Returns one value per word, such as its token ids.
Encoder = Callable[[list[str]], pa.Array]


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


class WordEncoder:
    """Broadcasts vocabulary files and encodes words on the executors, using the encoder built by ``load_encoder``.

    Most words in a text are repeats, and a cache lookup is 50x cheaper than tokenizing. A Python worker retains
    broadcast values across tasks, so the encoder and a bounded word cache are stored in the broadcast value.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[Path],
        load_encoder: Callable[..., Encoder],
    ):
        self._shared = spark.sparkContext.broadcast(
            {"files": [file.read_bytes() for file in files]}
        )
        self._load = load_encoder

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the encoded value of each word. Words must be valid UTF-8 bytes."""
        state = self._shared.value
        if "memory" not in state:
            state["memory"] = _WordCache(self._load(*state["files"]))
        dict_encoded = words.dictionary_encode()
        return (
            state["memory"]
            .values_of(dict_encoded.dictionary)
            .take(dict_encoded.indices)
        )


class _WordCache:
    """Hash-indexed cache of encoded words. It never evicts: the first words a worker sees include the frequent ones."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        # A sentinel entry with the maximum hash keeps every binary search result in bounds.
        self._words = pa.array([b"a"])
        self._values = encode(["a"])
        self._hashes = np.array([np.iinfo(np.uint64).max])
        self._places = np.zeros(1, np.int32)

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value of each word, encoding only the cache misses. ``words`` must be distinct."""
        data, offsets = from_arrow(words)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = pc.not_equal(
            self._words.take(self._places[positions]), words
        ).to_numpy(zero_copy_only=False)

        misses = words.filter(is_miss)
        batches = (
            misses.slice(start, _WORDS_PER_CALL).cast(pa.string())
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_values = [
            self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        values = pa.concat_arrays(
            [self._values.take(self._places[positions[~is_miss]]), *new_values]
        )
        if len(self._words) + len(misses) <= _REMEMBERED_WORDS:
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
            self._places = np.insert(
                self._places,
                positions[is_miss],
                len(self._words) + np.arange(len(misses)),
            )
            self._words, self._values = pa.concat_arrays(
                [self._words, misses]
            ), pa.concat_arrays([self._values, *new_values])
        return values.take(
            np.argsort(np.concatenate([order[~is_miss], order[is_miss]]))
        )
