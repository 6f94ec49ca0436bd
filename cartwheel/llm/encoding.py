"""Texts to token ids, fast on long corpora: each distinct word is encoded once per worker.

A byte-pair tokenizer first cuts a text into words, and never joins characters of two of them.
Texts of Latin letters are therefore cut here by the same rule, and the ids of frequent words are
remembered.  Other words go straight to the tokenizer's model, which need not cut them again.  All
other texts go through the tokenizer whole.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from functools import cached_property, lru_cache

import numpy as np

#: Letters, and further characters, on which Python and the tokenizers agree.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
UNCOMMON = re.compile(r"[^\x00-\x1b -\x84\x86-\xa9\xab-\xb1\xb6-\xb8\xbb\xbf-įı-ɏ]|<\|")
#: How each kind of tokenizer cuts a text into words: with the space before a word, or without white space.
SPACED = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
UNSPACED = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+")
#: Remembered words, about 200 bytes each, after which a Python worker forgets those not met since the last time.
REMEMBERED = 150_000
#: Texts encoded at a time: the tokenizer takes many times their memory while it works.
TEXTS_AT_ONCE = 50
#: The characters that stand for the 256 bytes in a vocabulary: visible ones for themselves, the others from U+0100 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTES = "".join(chr(256 + HIDDEN.index(b) if b in HIDDEN else b) for b in range(256))
#: How a tokenizer turns its words into those characters.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}


def uncommon(text: str) -> bool:
    """Whether a text has characters, or the start of a special token, that only the tokenizer itself may cut."""
    if text.isascii():  # a few searches for one character are faster than a pattern
        return any(c in text for c in ("<|", "\x1c", "\x1d", "\x1e", "\x1f"))
    return UNCOMMON.search(text) is not None


class Words(dict):
    """Remembered words and their ids.  An unknown word gets an empty slot, which ``new`` keeps until it's filled.

    Most words of a corpus are rare.  Those of ``before`` therefore stay only if they are met again.
    """

    def __init__(self, before: dict[str, bytes]):
        self.new: dict[str, bytearray] = {}
        self.before = before

    def __missing__(self, word: str) -> bytes | bytearray:
        if word in self.before:
            self[word] = self.before.pop(word)
            return self[word]
        return self.new.setdefault(word, bytearray())


class Encoder:
    """Texts to token ids as little-endian 32-bit numbers."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(file), Words({})
        normalizer, cutter = (json.loads(x.__getstate__()) if x else None for x in (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer))
        self.lower = normalizer is not None
        spaced = not normalizer and cutter == BYTE_LEVEL | {"use_regex": True}
        kinds = [x["type"] for x in (normalizer or {}).get("normalizers", [])]
        unspaced = kinds == ["NFC", "Replace", "Lowercase"] and (cutter or {}).get("pretokenizers", [])[1:] == [BYTE_LEVEL | {"use_regex": False}]
        self.words = SPACED if spaced else UNSPACED if unspaced else None

    @cached_property
    def largest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return [ids for i in range(0, len(texts), TEXTS_AT_ONCE) for ids in self._encode(texts[i : i + TEXTS_AT_ONCE])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        plain = [self.words is not None and not uncommon(t) for t in texts]
        ids_of, new = self.known.__getitem__, self.known.new
        cut = [list(map(ids_of, self.words.findall(t.lower() if self.lower else t))) if p else () for t, p in zip(texts, plain)]
        for word, ids in self._fresh(list(new)).items():
            new[word] += ids
            self.known[word] = ids
        new.clear()
        if len(self.known) >= REMEMBERED:
            self.known = Words(dict(self.known))
        whole = iter(self._whole([t for t, p in zip(texts, plain) if not p]))
        return [b"".join(ids) if p else next(whole) for ids, p in zip(cut, plain)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _fresh(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words, from the tokenizer's model alone."""
        tokenize, ids, ends = self.tokenizer.model.tokenize, [], []
        for word in words:
            ids += [token.id for token in tokenize(charmap_decode(word.encode(), "strict", BYTES)[0])]
            ends.append(4 * len(ids))
        data = np.array(ids, dtype="<u4").tobytes()
        return {word: data[start:end] for word, start, end in zip(words, [0, *ends], ends)}


@lru_cache(maxsize=2)
def encoder(file: str) -> Encoder:
    """The encoder of a tokenizer file, made once in each Python worker."""
    return Encoder(file)
