"""Byte-level BPE by dynamic programming over prefixes, with decoding and incremental re-encoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes. Each prefix of a text therefore has one valid last token: the one that is
compatible with the last token of the preceding prefix. Appending bytes only extends the table of
these tokens, and the entries before an edit remain valid.
"""

import math
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from trisketch.llm.arrays import to_binary_array, flatten_bytes
from trisketch.llm.texts import Kernel, encode_texts, map_texts, make_word_kernel
from trisketch.llm.vocabularies import ID_BYTES, ID_TYPE, read_ranks

# Pre-tokenization: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_START = regex.compile(rb" [!-~]")
_LAST_WORD_START = regex.compile(rb"(?r) [!-~]")
_PAIR_CACHE_SIZE = 1 << 18


def split_pattern() -> str:
    """Adapt ``SPLIT_PATTERN`` so that the ``regex`` package matches tiktoken's behavior.

    ``regex`` adopts new Unicode versions earlier, and tiktoken treats letters and numbers that it
    does not yet recognize as symbols.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pattern = SPLIT_PATTERN
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for category in (r"\p{L}", r"\p{N}"):
        regex_chars = "".join(regex.findall(f"{category}+", all_chars))
        encoding = tiktoken.Encoding(
            category, pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = bytes(encoding.encode_ordinary(regex_chars)).decode()
        if unsupported := sorted(map(ord, set(regex_chars) - set(tiktoken_chars))):
            runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
            excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            pattern = pattern.replace(category, f"[{category}--[{excluded_ranges}]]")
    return f"(?V1){pattern}"


class ByteBPE:
    """BPE column functions for a rank file's vocabulary. Special tokens are treated as plain text.

    Token ids are packed into binary values as little-endian unsigned 32-bit integers. Null texts
    and null ids are treated as empty. Rows are processed independently, so duplicate rows and other
    columns do not affect the result.
    """

    def __init__(self, ranks_path: str) -> None:
        self._ranks = read_ranks(ranks_path)
        self._pattern = split_pattern()
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text into token ids."""
        return map_texts(text, self._encoder, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids into bytes. Out-of-vocabulary ids decode to U+FFFD."""
        return map_texts(ids, self._decoder, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Return ``struct(ids, decoded)``, running ``encode`` and ``decode`` in a single worker."""

        def make_kernel() -> Kernel:
            encode, decode = self._encoder(), self._decoder()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return map_texts(text, make_kernel, "ids binary, decoded binary")

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Return the token ids after appending ``text`` to the encoded text."""
        return self.edit(ids, lit(None).cast("long"), lit(0), text)

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        length: Column | str,
        text: Column | str,
    ) -> Column:
        """Return the token ids after replacing ``length`` characters at ``start`` with ``text``.

        Only the words around the edit are re-encoded. ``start`` is zero-based, and null means the
        end of the text. A null ``length`` means 0. Out-of-range positions are clamped to the text.
        """

        def apply_edits(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            table = PrefixTable(self._ranks, self._pattern)
            tokens = self._tokens()
            for batch in batches:
                rows = zip(*(column.to_pylist() for column in batch))
                yield pa.array(
                    [_retokenize_edit(table, tokens, *row) for row in rows], pa.binary()
                )

        return arrow_udf(apply_edits, "binary")(ids, start, length, text)

    def _encoder(self) -> Kernel:
        table = PrefixTable(self._ranks, self._pattern)

        def encode_words(words: pa.Array) -> pa.Array:
            # Sort so that consecutive words share prefixes and most of the table can be reused.
            order = pc.sort_indices(words)
            return encode_texts(words.take(order), table.encode).take(
                pc.sort_indices(order)
            )

        return make_word_kernel(encode_words)

    def _decoder(self) -> Kernel:
        tokens = self._tokens()

        def decode(ids: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(ids)
            text, token_offsets = _lookup_token_bytes(tokens, data.view(ID_TYPE))
            return to_binary_array(text, token_offsets[offsets // ID_BYTES])

        return decode

    def _tokens(self) -> pa.Array:
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self._ranks.values()) + 2
        )
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.binary())


class PrefixTable:
    """A table of the valid last token for each prefix of the most recently encoded piece."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern).findall
        self._history = lru_cache(None)(self._merge_history)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)
        self._piece, self._last = b"", [b""]

    def encode(self, text: str) -> list[int]:
        """Encode text into token ids. A piece that is already in the vocabulary is never split."""
        ids, ranks = [], self._ranks
        for piece in map(str.encode, self._split(text)):
            if piece in ranks:
                ids.append(ranks[piece])
            else:
                ids += self.encode_piece(piece)
        return ids

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a piece, reusing the entries for the prefix it shares with the previous piece."""
        ranks = self._ranks
        last_tokens = self._last
        is_compatible = self._may_follow
        common_prefix_len = 0
        for old_byte, new_byte in zip(self._piece, piece):
            if old_byte != new_byte:
                break
            common_prefix_len += 1
        del last_tokens[common_prefix_len + 1 :]
        self._piece = piece
        for end in range(common_prefix_len + 1, len(piece) + 1):
            start = end - 1
            while (token := piece[start:end]) not in ranks or not is_compatible(
                last_tokens[start], token
            ):
                start -= 1
            last_tokens.append(token)
        ids, end = [], len(piece)
        while end:
            ids.append(ranks[last_tokens[end]])
            end -= len(last_tokens[end])
        return ids[::-1]

    def _compatible(self, left: bytes, right: bytes) -> bool:
        """Check whether both tokens are fully merged before any merge crosses their boundary."""
        if self._history(right)[-1][1] != right:
            return False
        if not left:
            return True
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_history), next(
            right_history
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_history)
            elif left_rank < math.inf:
                left_rank, _, tail = next(left_history)
            else:
                return True

    def _merge_history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return ``(next merge rank, first part, last part)`` for each merge step of a token."""
        parts = [bytes([byte]) for byte in token]
        history = []
        while True:
            pair_ranks = [self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
            rank = min(pair_ranks, default=math.inf)
            history.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return history
            merge_idx = pair_ranks.index(rank)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]


def _lookup_token_bytes(
    tokens: pa.Array, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(tokens.take(np.minimum(ids, len(tokens) - 1)))


def _retokenize_edit(
    table: PrefixTable,
    tokens: pa.Array,
    ids: bytes | None,
    start: int | None,
    length: int | None,
    text: str | None,
) -> bytes:
    old_ids = np.frombuffer(ids or b"", ID_TYPE)
    data, token_offsets = _lookup_token_bytes(tokens, old_ids)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    start = len(data) if start is None else max(start, 0)
    edit_start, edit_end = (
        int(char_offsets[min(char_idx, len(char_offsets) - 1)])
        for char_idx in (start, start + max(length or 0, 0))
    )
    old_bytes = data.tobytes()
    prev_word = _LAST_WORD_START.search(old_bytes, 0, edit_start)
    next_word = _WORD_START.search(old_bytes, edit_end)
    span_start = prev_word.start() if prev_word else 0
    span_end = next_word.start() if next_word else len(old_bytes)
    edited_span = (
        old_bytes[span_start:edit_start]
        + (text or "").encode()
        + old_bytes[edit_end:span_end]
    )
    new_ids = np.array(table.encode(edited_span.decode(errors="replace")), ID_TYPE)
    token_start, token_end = np.searchsorted(token_offsets, [span_start, span_end])
    return np.concatenate(
        [old_ids[:token_start], new_ids, old_ids[token_end:]]
    ).tobytes()
