"""Tokenizer loading and per-word result caching."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

WordFunction = Callable[[str], object]

# Together these limit a cache to about 50 MB.
_MEMO_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 32
_MISSES_PER_CACHE_RESET = 16 * _MEMO_WORDS


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class WordCache(dict):
    """A bounded cache that memoizes a per-word function.

    Frequent words tend to appear first, so a full cache stops accepting entries. It is cleared
    after many misses, in case the language of the input has changed.
    """

    def __init__(self, compute: WordFunction):
        super().__init__()
        self._compute = compute
        self._misses = 0

    def __missing__(self, word: str) -> object:
        value = self._compute(word)
        self._misses += 1
        if self._misses % _MISSES_PER_CACHE_RESET == 0:
            self.clear()
        if len(self) < _MEMO_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = value
        return value


class SharedWordCache:
    """Maps arrays of words through a :class:`WordCache` shared by all tasks of a Python worker.

    A worker unpickles a broadcast variable only once, so state stored in it persists across tasks.
    Losing a worker only costs recomputation.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[[], WordFunction], kind: pa.DataType
    ):
        self._slot: Broadcast = spark.sparkContext.broadcast(
            {"build": cloudpickle.dumps(build)}
        )
        self._kind = kind

    def __call__(self, words: pa.Array) -> pa.Array:
        worker_state = self._slot.value
        if "memo" not in worker_state:
            worker_state["memo"] = WordCache(cloudpickle.loads(worker_state["build"])())
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        values = pa.array(
            list(map(worker_state["memo"].__getitem__, distinct_words)), self._kind
        )
        return values.take(encoded.indices)
