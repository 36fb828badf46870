"""Token ids of whole texts, with the pieces between spaces encoded once per worker.

A byte-level BPE vocabulary never merges across the start of a space-led word,
so a text's ids are the ids of its space-led pieces, one after another.  Each
Python worker keeps the ids of pieces it has met; only new ones are encoded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

MAX_CACHED = 600_000  # pieces kept per worker, about 150 MB
AT_ONCE = 256         # texts split into pieces at a time
_WORD_STARTS = re.compile(r"(?= \S)")
# A word of letters and the marks after it: two tokens' worth of text that never merge.
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_CHARACTERS = _byte_characters()
_SPACE = chr(_BYTE_CHARACTERS[ord(" ")])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts with a tokenizer definition (JSON); special-token strings are ordinary text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        pre = parts.get("pre_tokenizer") or {}
        self.by_piece = (parts.get("normalizer") is None and parts["model"]["type"] == "BPE"
                         and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                         and not pre.get("add_prefix_space"))
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        # A byte-level token has one character for each of its bytes.
        self.widths = np.zeros(self.size, np.int64)
        self.widths[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.known: dict[str, bytes | None] = {}
        self.marks: dict[str, bytes] = {"": b""}
        # Takes words already written in the vocabulary's characters, which is faster.
        self.words = Tokenizer.from_str(definition)
        self.words.encode_special_tokens = True
        self.words.pre_tokenizer = pre_tokenizers.Split(_SPACE, "merged_with_next")

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words of letters once, whatever marks follow them."""
        marked, other, words = [], [], set()
        for piece in pieces:
            if found := _WORD_AND_MARKS.fullmatch(piece):
                word, marks = found.groups()
                words.add(word)
                if marks:
                    marked.append((piece, word, marks))
            else:
                other.append(piece)
        self._keep([w for w in words if w not in self.known], self._spelled)
        self._keep(other, self._plain)
        for piece, word, marks in marked:
            if marks not in self.marks:
                if len(self.marks) > MAX_CACHED // 10:
                    self.marks = {"": b""}
                self.marks[marks] = self._plain([marks])[0]
            self.known[piece] = self.known[word] + self.marks[marks]

    def _spelled(self, texts: list[str]) -> list[bytes]:
        """The ids of texts of space-led words of letters."""
        spelled = [t.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for t in texts]
        found = self.words.encode_batch_fast(spelled, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _keep(self, pieces: list[str], encode: Callable[[list[str]], list[bytes]]) -> None:
        """Encode pieces, many to a text, and cut the ids where the pieces end."""
        texts = [" " + " ".join(pieces[i:i + 64]) for i in range(0, len(pieces), 64)]
        ids = np.frombuffer(b"".join(encode(texts)), "<u4")
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
        raw, start = ids.tobytes(), 0
        for piece, cut in zip(pieces, (cuts * 4).tolist(), strict=True):
            self.known[piece] = raw[start:cut]
            start = cut

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        some = self._by_piece if self.by_piece else self._plain
        return [ids for i in range(0, len(texts), AT_ONCE) for ids in some(texts[i:i + AT_ONCE])]

    def _by_piece(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        split = [t.split(" ") for t in texts]
        new: set[str] = set()
        for pieces in split:
            new.update(pieces[1:])
        new = {p for p in new if p not in self.known}
        # White space after a space joins the piece before it, so such texts are cut otherwise.
        joined = {p for p in new if not p or p[0].isspace()}
        self.known.update(dict.fromkeys(joined))
        self._learn(list(new - joined))
        firsts = self._plain([pieces[0] for pieces in split])
        out = []
        for text, pieces, first in zip(texts, split, firsts, strict=True):
            try:
                out.append(first + b"".join(map(self.known.__getitem__, pieces[1:])))
            except TypeError:
                out.append(b"".join(self._plain(_WORD_STARTS.split(text))))
        return out


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder per worker and definition."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
