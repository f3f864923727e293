"""Token ids by tokenizer files.

``.json`` files belong to the tokenizers library and ``.model`` files to sentencepiece.  For
byte-level BPE files, tiktoken encodes with the vocabulary of the same file: the ids are the same and
take a quarter of the time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE tokenizers cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Between two words, where neither kind of tokenizer joins anything.
GAP = re.compile(r"[0-9A-Za-z](?= [0-9A-Za-z])")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _byte_letters() -> dict[str, int]:
    """Bytes by the characters that spell them in tokenizer files: printable Latin-1 characters stand
    for themselves, the characters from 256 on for the others."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable}
    return spelled | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}


class JsonTokens:
    """Ids as the tokenizers library gives them, without added begin or end tokens.

    The strings of special tokens inside a text become those tokens, or ordinary text if
    ``special`` is false.
    """

    def __init__(self, path: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special
        made = json.loads(self.tokenizer.to_str())
        split, self.model = made.get("pre_tokenizer") or {}, made["model"]
        self.added = made.get("added_tokens", [])
        self.encoding = None
        if (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space") and not made.get("normalizer")
                and self.model["type"] == "BPE" and all(self._is_plain(t) for t in self.added)):
            self.encoding = self._byte_encoding(special)

    @staticmethod
    def _is_plain(token: dict) -> bool:
        return (token["special"] and not re.search(r"\s", token["content"])
                and not any(token[k] for k in ("single_word", "lstrip", "rstrip", "normalized")))

    def _byte_encoding(self, special: bool) -> tiktoken.Encoding | None:
        """The vocabulary for tiktoken, if ids follow the order of merges."""
        vocabulary, letters = self.model["vocab"], _byte_letters()
        added = {t["content"]: t["id"] for t in self.added}
        words = {t: i for t, i in vocabulary.items() if t not in added}
        order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in self.model["merges"]]
        if order != sorted(order) or any(c not in letters for token in words for c in token):
            return None
        return tiktoken.Encoding("bytes", pat_str=WORDS, special_tokens=added if special else {},
                                 mergeable_ranks={bytes(letters[c] for c in t): i for t, i in words.items()})

    def ids(self, texts: list[str]) -> list[Sequence[int]]:
        if self.encoding:
            return [self.encoding.encode_to_numpy(t, allowed_special="all") for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def parts(self, text: str, size: int) -> list[str]:
        return _cut(text, size, 0) if self.encoding else [text]

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id of a byte-level vocabulary; special tokens are their own text."""
        letters, added = _byte_letters(), {t["content"]: t["id"] for t in self.added}
        out = [b""] * (max([*self.model["vocab"].values(), *added.values()]) + 1)
        for token, i in self.model["vocab"].items():
            out[i] = token.encode() if token in added else bytes(letters[c] for c in token)
        return out


class PieceTokens:
    """Ids as sentencepiece gives them, without begin or end tokens."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # A text can be cut before a space if no piece reaches across and spaces are kept as they are.
        self.cuts = (not any(re.search("[^▁]▁", p) for p in pieces)
                     and self.model.normalize("a  b") == "▁a▁▁b")

    def ids(self, texts: list[str]) -> list[Sequence[int]]:
        return self.model.encode(texts, num_threads=1)

    def parts(self, text: str, size: int) -> list[str]:
        # The model puts a space before each text, so the one at the cut is left out.
        return _cut(text, size, 1) if self.cuts else [text]

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id, with the space sign as a space."""
        out = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = BYTE_PIECE.fullmatch(piece) if self.model.is_byte(i) else None
            out.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        return out


def _cut(text: str, size: int, skipped: int) -> list[str]:
    """``text`` in parts of ``size`` characters or a little more; ``skipped`` characters go at a cut."""
    out, start = [], 0
    while len(text) - start > size:
        gap = GAP.search(text, start + size - 1)
        if not gap:
            break
        out.append(text[start:gap.end()])
        start = gap.end() + skipped
    return [*out, text[start:]]


_OPEN: dict[tuple[str, bool], JsonTokens | PieceTokens] = {}


def tokens_of(path: str, special: bool = True) -> JsonTokens | PieceTokens:
    """The tokenizer of a file, opened once in a Python worker, which serves many tasks.

    ``ids`` gives the ids of each of some texts; ``parts`` cuts a long text where the ids of the parts
    add up to those of the whole; ``token_bytes`` lists the bytes of each id.
    """
    if (path, special) not in _OPEN:
        _OPEN[path, special] = PieceTokens(path) if path.endswith(".model") else JsonTokens(path, special)
    return _OPEN[path, special]


def packed(ids: Sequence[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    return np.asarray(ids, "<u4").tobytes()
