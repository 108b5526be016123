"""Byte-level BPE vocabularies: the file, its pieces of text, and which tokens may stand side by side."""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from dataclasses import dataclass, field
from functools import cache, cached_property
from heapq import heapify, heappop, heappush

import regex
from tokenizers.pre_tokenizers import ByteLevel

#: Splits text into the pieces that are encoded by themselves; fixed by this kind of vocabulary.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The same split in Python's own, faster expressions, which agree for texts without UNUSUAL characters:
#: those are all but Latin, Greek and Cyrillic script and common marks, and also fractions, raised digits and the separators 1C to 1F.
QUICK_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
UNUSUAL = re.compile(r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0527\u2010-\u2027]")


@cache
def recent_letters() -> re.Pattern:
    """Letters and digits of so late a Unicode version that libraries may not agree on them."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    recent = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    first = [c for c, before in zip(recent, [-1, *recent]) if c != before + 1]
    last = [c for c, after in zip(recent, [*recent[1:], -1]) if c != after - 1]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(first, last)) + "]" if recent else r"(?!)")


def pieces(text: str) -> list[str]:
    """Split ``text`` by PIECE, as the tokenizers library does with its own Unicode tables."""
    if not UNUSUAL.search(text):
        return QUICK_PIECE.findall(text)
    if not recent_letters().search(text):
        return PIECE.findall(text)
    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Vocabulary:
    """Tokens as bytes, the merges in order, and the strings that are tokens wherever they occur."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a tokenizer's JSON file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            told = json.load(file)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        special = {x["content"]: x["id"] for x in told["added_tokens"]}
        read = cls(
            {to_bytes(t): i for t, i in told["model"]["vocab"].items() if t not in special},
            [(to_bytes(a), to_bytes(b)) for a, b in (m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"])],
            special,
        )
        read.whole  # worked out here once, and then sent to the tasks with the rest
        return read

    @cached_property
    def rank(self) -> dict[tuple[bytes, bytes], int]:
        """When each pair of tokens merges."""
        return {pair: i for i, pair in enumerate(self.merges)}

    @cached_property
    def halves(self) -> dict[bytes, tuple[int, bytes, bytes]]:
        """Of each merged token, when it is made and from what."""
        return {a + b: (i, a, b) for i, (a, b) in reversed(list(enumerate(self.merges)))}

    def side_by_side(self, left: bytes, right: bytes, before: int | None = None) -> bool:
        """Whether encoding ``left + right`` gives these two tokens (or did so until merge number ``before``).

        Seen backwards in time, the token at the border that was made last falls apart
        first.  The tokens stay apart if no pair that met at the border merged
        before one of its two was used up.
        """
        rank, halves = self.rank, self.halves
        limit = len(self.merges) if before is None else before
        while True:
            if rank.get((left, right), limit) < limit:
                return False
            made_left, made_right = halves.get(left), halves.get(right)
            if made_left is None and made_right is None:
                return True
            # Until the younger token was made, its nearer half stood at the border.  Of equal
            # merges the leftmost goes first, so there the border wins over the right token.
            if made_right is None or (made_left is not None and made_left[0] > made_right[0]):
                limit, left = made_left[0], made_left[2]
            else:
                limit, right = made_right[0] + 1, made_right[1]

    @cached_property
    def whole(self) -> dict[bytes, int]:
        """The tokens that encode, taken alone, as themselves: each byte, and each merge of two
        such tokens that stand side by side until this very merge."""
        out = {t: i for t, i in self.ids.items() if len(t) == 1}
        for i, (a, b) in enumerate(self.merges):
            if a in out and b in out and a + b not in out and self.side_by_side(a, b, i):
                out[a + b] = self.ids[a + b]
        return out

    def merge(self, piece: bytes) -> list[int]:
        """Encode one piece by merging its bytes, earliest merge first and the leftmost of equal ones.

        Possible merges wait in a heap, so time grows with the piece's length and hardly faster.
        """
        rank, end = self.rank, len(piece)
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(end)]
        before, after = list(range(-1, end)), list(range(1, end + 2))
        open_ = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank.get(pair)) is not None]
        heapify(open_)
        while open_:
            r, i = heappop(open_)
            j = after[i]
            if parts[i] is None or j >= end or rank.get((parts[i], parts[j])) != r:
                continue  # one of the two has merged with another since
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = k = after[j]
            before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < end and (r := rank.get((parts[a], parts[b]))) is not None:
                    heappush(open_, (r, a))
        return [self.ids[p] for p in parts if p is not None]

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; special strings stay whole."""
        if not any(s in text for s in self.special):
            return pieces(text)
        out: list[str] = []
        for i, part in enumerate(regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)):
            out += [part] if i % 2 else pieces(part)
        return out
