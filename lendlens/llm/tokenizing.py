"""Encode texts with a tokenizer file, each distinct piece of text only once."""

import json
import os
import re
import struct
from functools import lru_cache
from string import ascii_letters

import numpy as np

#: Unicode white space, as tokenizer patterns understand it.
SPACE = r"\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
#: Latin letters but the dotted capital I, whose lower case ends in a mark that joins what follows.
LATIN = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
#: White space and the word after it. ASCII punctuation after a Latin word opens the next piece.
PIECE = re.compile(f"[{SPACE}]*+(?:[{LATIN}]++(?:(?=[!-/:-@[-`{{-~])|[^{SPACE}]*+)|[^{SPACE}]++)|[{SPACE}]+")
COARSE_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Distinct pieces that a task remembers before it starts anew.
REMEMBERED = 500_000


def tokenizer_path(folder: str | None, name: str) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _splits_before_spaces(spec: dict) -> bool:
    """Whether the tokenizer never lets a token reach from text into the white space after it.

    Holds for the usual word patterns, which also never join a letter or digit with
    the punctuation after it. A text then encodes to the encodings of its pieces.
    """
    steps = spec.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    by_pattern = any(s.get("type") == "ByteLevel" and s.get("use_regex") and not s.get("add_prefix_space") for s in steps)
    drops_space = any(s.get("type") == "Split" and s.get("behavior") == "Removed" and s.get("invert")
                      and r"\s" in s["pattern"].get("Regex", "") for s in steps)
    plain = all(not (t["lstrip"] or t["rstrip"] or re.search(f"[{SPACE}]", t["content"])) for t in spec["added_tokens"])
    return (by_pattern or drops_space) and plain and not spec.get("post_processor")


class KnownPieces(dict):
    """The ids of each piece met so far, as bytes of 32-bit numbers; a new piece is encoded when first asked for.

    A Latin word goes straight to the tokenizer's model: normalising and splitting can
    change nothing in it but its letters, one by one, as learnt here from the tokenizer.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.encode, self.model = tokenizer.encode, tokenizer.model
        self.letters, self.word, self.mark, self.ascii = {}, None, "", False
        if tokenizer.pre_tokenizer is None:
            return
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        for c in filter(str.isalpha, map(chr, range(0x250))):
            if len(normal(c)) == 1 and normal(c).isalpha():
                self.letters[ord(c)] = "".join(part for part, _ in split(normal(c)))
        self.mark = "".join(part for part, _ in split(normal(" a")))[:-1]
        self.word = re.compile(f" ?[{''.join(map(chr, self.letters))}]+").fullmatch
        self.ascii = all(ord(c) in self.letters for c in ascii_letters)

    def __missing__(self, piece: str) -> bytes:
        if piece[0] == "\n" and piece[1:2].isalpha():  # a word never joins the line break before it
            packed = self[piece] = self["\n"] + self[piece[1:]]
            return packed
        spaced = piece[0] == " "
        letters = piece[1:] if spaced else piece
        # Most words are ASCII letters, which need no search.
        if (self.ascii and letters.isascii() and letters.isalpha()) or (self.word and self.word(piece)):
            plain = letters.translate(self.letters)
            ids = [t.id for t in self.model.tokenize(self.mark + plain if spaced else plain)]
        else:
            ids = self.encode(piece, add_special_tokens=False).ids
        packed = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class PieceEncoder:
    """A tokenizer that remembers the ids of the pieces it has met."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        content = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = _splits_before_spaces(content)
        self.added = [t["content"] for t in content["added_tokens"]]
        self.known = KnownPieces(self.tokenizer)

    def _packed(self, text: str) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if not self.by_piece:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        # An added token holds letters and punctuation, so its text is cut at spaces only.
        pattern = COARSE_PIECE if any(a in text for a in self.added) else PIECE
        return b"".join(map(self.known.__getitem__, pattern.findall(text)))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without tokens that a template would add."""
        return [np.frombuffer(self._packed(t), dtype="<u4") for t in texts]

    def counts(self, texts: list[str]) -> list[int]:
        """The number of ids of each text."""
        return [len(self._packed(t)) // 4 for t in texts]


@lru_cache(maxsize=2)
def encoder(spec: str) -> PieceEncoder:
    """The encoder of a tokenizer file's content, kept for the next task of this worker."""
    return PieceEncoder(spec)
