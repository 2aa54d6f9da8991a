"""Tokenize text columns using a Hugging Face ``tokenizers`` file."""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from trisketch.llm.texts import Kernel, encode_texts, map_texts, make_word_kernel
from trisketch.llm.vocabularies import ID_TYPE

# Latin-1 letters.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_LOWER = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(f" ?[{_UPPER}]?[{_LOWER}]+")


def token_ids(
    text: Column | str,
    tokenizer_path: str,
    end_id: int | None = None,
    by_word: bool = True,
) -> Column:
    """Return each text's token ids as little-endian uint32 values, appending ``end_id`` if given.

    Nulls are treated as empty. Special tokens are not added automatically, but are recognized if
    they appear literally in the text. With ``by_word``, results are cached per word within each
    task, which is many times faster. Disable it for tokenizers that add a leading space or whose
    tokens span multiple words.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_bytes = b"" if end_id is None else np.array(end_id, ID_TYPE).tobytes()

    def make_kernel() -> Kernel:
        encode = _encoder(Tokenizer.from_str(tokenizer_json))

        def encode_batch(texts: pa.Array) -> pa.Array:
            return encode_texts(texts, encode)

        kernel = make_word_kernel(encode_batch) if by_word else encode_batch
        return lambda texts: pc.binary_join_element_wise(kernel(texts), end_bytes, b"")

    return map_texts(text, make_kernel, "binary")


def _encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build an encoder that skips preprocessing, the library's main cost, for plain words."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    char_map = _build_plain_char_map(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if char_map and _PLAIN_WORD.fullmatch(text):
            return [token.id for token in tokenize(text.translate(char_map))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word character to its normalized, pre-tokenized form.

    Returns an empty dict if a per-character mapping cannot safely replace preprocessing.
    """

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    char_map = {ord(letter): "".join(preprocess(letter)) for letter in _UPPER + _LOWER}
    char_map[ord(" ")] = "".join(preprocess(" a")).removesuffix(char_map[ord("a")])
    probes = [
        space + first + _LOWER for space in ("", " ") for first in _UPPER + _LOWER
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    is_consistent = all(
        preprocess(word) == [word.translate(char_map)] for word in probes
    )
    return (
        char_map
        if is_consistent and all(set(map(ord, t)) - set(char_map) for t in added_tokens)
        else {}
    )
