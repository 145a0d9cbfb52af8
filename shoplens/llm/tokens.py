"""Token ids of many texts, encoding each distinct word once per task.

Byte-level BPE never joins the end of a word with the white space after it, so a
text's ids are those of its words, each with the white space before it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm.words import BLANKS, Texts, find_words, span_hashes

# How byte-level BPE files of this kind cut a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space beyond ASCII, in UTF-8.
_WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"


def _byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class _Known:
    """Ids of pieces, found by the pieces' hashes, which are sorted."""

    def __init__(self, hashes=np.empty(0, np.uint64), ids=np.empty(0, np.uint32), lengths=np.empty(0, np.int64)):
        self.hashes, self.ids, self.lengths = hashes, ids, lengths
        self.starts = np.cumsum(lengths) - lengths

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        return self.starts[at], self.lengths[at]

    def joined(self, other: _Known) -> _Known:
        hashes = np.concatenate([self.hashes, other.hashes])
        starts = np.concatenate([self.starts, other.starts + len(self.ids)])
        lengths = np.concatenate([self.lengths, other.lengths])
        order = np.argsort(hashes)
        ids = np.concatenate([self.ids, other.ids])[_spread(starts[order], lengths[order])]
        return _Known(hashes[order], ids, lengths[order])


class WordTokenizer:
    """Ids as ``tokenizers`` gives them for a byte-level BPE file, special tokens included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        self._whole = Tokenizer.from_str(content)
        content = json.loads(content)
        special = [x["content"] for x in content["added_tokens"]]
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
        self._words = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._unusual = re.compile(b"|".join([_WIDE_SPACE, *(re.escape(x.encode()) for x in special)]))
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, k in ranks.items():
            self._sizes[k] = len(token)
        self._old, self._recent = _Known(), _Known()

    def _ids_of(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and how many each piece has."""
        # Pieces of white space and a word can follow one another in one text
        # without changing each other's ids; the sizes of the tokens part them again.
        plain = np.array([p[0] in BLANKS and p[-1] not in BLANKS for p in pieces])
        chosen = [p for p, x in zip(pieces, plain) if x]
        joined = np.array(self._words.encode_ordinary(b"".join(chosen).decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self._sizes[joined]), np.cumsum([len(p) for p in chosen])) + 1
        others = [np.array(self._words.encode_ordinary(p.decode()), np.uint32) for p, x in zip(pieces, plain) if not x]
        lengths = np.zeros(len(pieces), np.int64)
        lengths[plain] = np.diff(np.append(0, ends)) if len(chosen) else 0
        lengths[~plain] = [len(x) for x in others]
        ids = np.concatenate([joined, *others])
        starts = np.zeros(len(pieces), np.int64)
        for some, first in ((plain, 0), (~plain, len(joined))):
            starts[some] = first + np.cumsum(lengths[some]) - lengths[some]
        return ids[_spread(starts, lengths)], lengths

    def encode(self, texts: Texts) -> Iterator[np.ndarray]:
        """The ids of each text."""
        words = find_words(texts)
        # A piece runs from the end of the word before it; white space at the end of a text is one more.
        starts = np.concatenate([texts.offsets[:-1], words.ends])
        ends = np.concatenate([words.ends, texts.offsets[1:]])
        rows = np.concatenate([np.arange(len(texts)), words.row])
        starts, rows = starts[order := np.lexsort((starts, rows))], rows[order]
        ends = ends[np.lexsort((ends, np.concatenate([words.row, np.arange(len(texts))])))]
        filled = ends > starts
        starts, ends, rows = starts[filled], ends[filled], rows[filled]
        hashes = span_hashes(texts.data, starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~(self._old.has(distinct) | self._recent.has(distinct))
        if new.any():
            pieces = [texts.data[a:b].tobytes() for a, b in zip(starts[first[new]], ends[first[new]])]
            self._recent = self._recent.joined(_Known(distinct[new], *self._ids_of(pieces)))
            # The large table is sorted anew only after it has grown by half.
            if 2 * len(self._recent.hashes) > len(self._old.hashes):
                self._old, self._recent = self._old.joined(self._recent), _Known()
        old = self._old.has(distinct)
        first_id, n_ids = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        first_id[old], n_ids[old] = self._old.find(distinct[old])
        first_id[~old], n_ids[~old] = self._recent.find(distinct[~old])
        first_id[~old] += len(self._old.ids)
        every = np.concatenate([self._old.ids, self._recent.ids])
        lengths = n_ids[which]
        ids = every[_spread(first_id[which], lengths)]
        bounds = np.append(0, np.cumsum(lengths))[np.searchsorted(rows, np.arange(len(texts) + 1))]
        unusual = self._unusual.search(texts.data.tobytes()) is not None
        for i in range(len(texts)):
            if unusual:
                data = texts.data[texts.offsets[i]: texts.offsets[i + 1]].tobytes()
                if self._unusual.search(data):
                    yield np.array(self._whole.encode(data.decode(), add_special_tokens=False).ids, np.uint32)
                    continue
            yield ids[bounds[i]: bounds[i + 1]]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one range after another."""
    before = np.append(0, np.cumsum(lengths))[:-1]
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
