"""Column functions that process whole texts in size-bounded batches with per-word caching."""

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from trisketch.llm.arrays import to_binary_array, bounded_slices, flatten_bytes
from trisketch.llm.vocabularies import ID_TYPE

BATCH_BYTES = 4 << 20
MEMO_BYTES = 48 << 20
TASK_BYTES = 128 << 20

Kernel = Callable[[pa.Array], pa.Array]

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_WHITESPACE_START = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle to improve each task's word cache hit rate.

    Targets two partitions per core or one per ``TASK_BYTES`` of input, whichever is greater.
    """
    sources = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    num_partitions = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism, input_bytes // TASK_BYTES
    )
    return docs.coalesce(min(num_partitions, 2**31 - 1))


def map_texts(
    texts: Column | str, make_kernel: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel to a string or binary column in batches of a few megabytes.

    Nulls are treated as empty. Each non-empty task creates one kernel, which may hold state such as
    a vocabulary or cache.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            batch = batch.fill_null("") if batch.null_count else batch
            for row_slice in bounded_slices(flatten_bytes(batch)[1], BATCH_BYTES):
                yield kernel(batch[row_slice])
        # The worker outlives the task and may sit idle, so release memory for other workers.
        del kernel
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply_kernel, return_type)(texts)


def encode_texts(texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
    """Encode each text and return the token ids as a binary array."""
    ids, offsets = array("I"), array("q", [0])
    for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False):
        ids.fromlist(encode(text.decode(errors="replace")))
        offsets.append(len(ids))
    return to_binary_array(np.asarray(ids, ID_TYPE), offsets)


class WordMemo:
    """A cache of one computed value per distinct word, cleared when it exceeds its size limit."""

    def __init__(self, compute: Kernel, limit_bytes: int = MEMO_BYTES) -> None:
        self._compute = compute
        self._limit_bytes = limit_bytes
        self._forget()

    def index(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Cache a binary array of words and return their cache indices and all cached values."""
        if self._words.nbytes + self._values.nbytes > self._limit_bytes:
            self._forget()
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch's distinct words rather than on the much larger cache.
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_idx = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_idx[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        new_words = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return cache_idx[dict_encoded.indices.to_numpy()], self._values

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._values = self._compute(self._words)


def make_word_kernel(encode_words: Kernel) -> Kernel:
    """Build a kernel that splits texts into words, encodes distinct words and joins the results."""
    cache = WordMemo(encode_words)

    def encode(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        cache_idx, cached_values = cache.index(to_binary_array(data, boundaries))
        encoded, encoded_offsets = flatten_bytes(cached_values.take(cache_idx))
        return to_binary_array(
            encoded, encoded_offsets[np.searchsorted(boundaries, offsets)]
        )

    return encode


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which texts can be split without splitting a token.

    Assumes that each token is a word, punctuation or whitespace, with at most one leading space.
    Splits before a space or newline that precedes a visible character, also after such a newline,
    and between an ASCII letter and a period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    whitespace_idx = whitespace_idx[_IS_NON_WHITESPACE_START[data[whitespace_idx + 1]]]
    is_boundary[whitespace_idx] = True
    is_boundary[whitespace_idx[data[whitespace_idx] == ord("\n")] + 1] = True
    before_punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punct_idx[_IS_LETTER[data[before_punct_idx]]] + 1] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
