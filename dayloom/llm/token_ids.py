"""Token ids of whole texts, with a memory of the words seen before.

A byte-level tokenizer cuts a text before every space that follows a visible
character, and never merges across such a cut. So a text's ids are those of its
space-led words in a row, and each distinct word is tokenized once per worker.
Ordinary words go through a faster merger with the same vocabulary; words with
unusual spacing or special tokens go through the tokenizer itself.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

KNOWN_BYTES = 80 << 20  # size of the words kept per worker; beyond it the memory starts afresh
WORD_BYTES = 180  # what a kept word takes besides its characters and ids
RUN_WORDS = 2000  # unknown words encoded together
# How byte-level vocabularies cut text into pieces before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Byte-level vocabularies write visible Latin-1 bytes as themselves and the rest from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = sorted(set(range(256)).difference(_VISIBLE))
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(256 + n): b for n, b in enumerate(_HIDDEN)}


def as_bytes(piece: str) -> bytes:
    """The text bytes that a vocabulary entry stands for."""
    return bytes(_BYTE_OF[c] for c in piece)


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._words: dict[str, bytes] = {}
        self._size = 0
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        ranks = {as_bytes(piece): i for piece, i in self._tokenizer.get_vocab(False).items()
                 if piece not in self._special}
        self._leads = np.zeros(max(ranks.values()) + 1, bool)  # ids whose text starts with a space
        self._leads[[i for piece, i in ranks.items() if piece[:1] == b" "]] = True
        self._merger = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [b"".join([i.to_bytes(4, "little") for i in x.ids]) for x in found]

    def words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of space-led words, given without that space; ordinary ones are encoded in long runs."""
        odd = [w for w in words if not w or " " in w or w[-1].isspace()
               or any(mark in w for mark in self._special)]
        found = dict(zip(odd, self._encode([" " + word for word in odd])))
        plain = list(set(words).difference(odd))
        for begin in range(0, len(plain), RUN_WORDS):
            run = plain[begin:begin + RUN_WORDS]
            ids = np.array(self._merger.encode_ordinary(" " + " ".join(run)), "<u4")
            starts = 4 * np.flatnonzero(self._leads[ids])
            data = ids.tobytes()
            found.update(zip(run, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]))
        return found

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if self._size > KNOWN_BYTES:
            self._words, self._size = {}, 0
        known = self._words
        cut = [(_CUT.split(t) if _SPACE_AFTER_SPACE.search(t) else t.split(" "))
               for t in (t or "" for t in texts)]
        heads = self._encode([parts[0] for parts in cut])
        new = self.words(list(set().union(*cut).difference(known)))
        known.update(new)
        self._size += sum(len(word) + len(ids) + WORD_BYTES for word, ids in new.items())
        return [head + b"".join([known[word] for word in parts[1:]])
                for head, parts in zip(heads, cut)]


@functools.cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file; later tasks find its words already known."""
    return Encoder(path)
