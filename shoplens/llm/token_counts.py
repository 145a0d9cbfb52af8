"""Count the tokens of texts without encoding them.

Most pre-tokens (words with the space before them, numbers, marks) are a single
entry of the vocabulary.  Which entries encode alone as one token is proven once,
before the job starts, by encoding the whole vocabulary.  Tasks then only look
pre-tokens up, and merge those that are not among the proven ones.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE files of this kind cut a text into pre-tokens.
_PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A pre-token always begins at a single space between two other characters.
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
_BLOCK_CHARS = 1 << 20

# Merged pre-tokens that a task remembers, and the longest of them.
_REMEMBERED = 200_000
_REMEMBERED_CHARS = 64


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a byte-level BPE file, without cutting or padding."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    settings = json.loads(content)
    cut = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE file")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's texts that encode alone as one token.

    Some entries never come out of merging, and some are parts of a character;
    neither encodes back to itself.
    """
    ids = range(tokenizer.get_vocab_size())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, tokens in zip(ids, texts, encoded) if tokens.ids == [i]]


class TokenCounter(dict):
    """Number of tokens of each pre-token met so far, and of whole texts."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self._tokenizer, self._whole = tokenizer, whole
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        count = self._merged(piece)
        if len(piece) <= _REMEMBERED_CHARS:
            if len(self) > len(self._whole) + _REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self._whole, 1))
            self[piece] = count
        return count

    def _merged(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        """Tokens of ``text`` as the tokenizer itself gives them, special strings included."""
        # The libraries know characters of different Unicode versions, so only
        # the tokenizer can tell what a character without a name is to it.
        unnamed = not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))
        if unnamed or self._special.search(text):
            return self._merged(text)
        total = start = 0
        while start < len(text):
            cut = _SAFE_CUT.search(text, start + _BLOCK_CHARS)
            end = cut.start() if cut else len(text)
            total += sum(map(self.__getitem__, _PRE_TOKEN.findall(text[start:end])))
            start = end
        return total


def token_counter(path: str) -> Callable[[Column], Column]:
    """A column function that counts the tokens of a text column.

    ``path`` names a byte-level BPE file that every executor can read.  Counts
    are those of the ``tokenizers`` library without added special tokens; a
    special string inside a text is one token, as it is for the library by
    default.  Null and empty texts have none.
    """
    whole = whole_tokens(load_tokenizer(path))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(load_tokenizer(path), whole)
        for texts in batches:
            yield pd.Series([counter.count(text or "") for text in texts], dtype="int64")

    counted = F.pandas_udf(count, "long")
    return lambda text: counted(F.coalesce(text, F.lit("")))
