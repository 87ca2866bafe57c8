"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

The vocabulary's own rules split a text into pieces (runs of letters, digits, runs of marks)
that are encoded one by one. The same words and pieces come again and again, so their ids are
remembered, up to a fixed number, and only new pieces go through the library. So do whole words
with characters that versions of Unicode take for different things.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, filterfalse

VOCABULARY = "word_bpe_49k.json"
CLOSING_MARKS = ".,;:!?"
REMEMBERED = 400_000
REMEMBERED_PIECES = 900_000
# Separators that count as white space here but as marks in the vocabulary's rules, and letters
# whose lower case depends on their neighbours or takes two characters.
ODD_CHARACTERS = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "İ")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the default vocabulary, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def is_settled(word: str) -> bool:
    """Whether every version of Unicode since 3.2 agrees on what the word's characters are.

    Pictographs were added later, but no version takes them for letters or digits.
    """
    return word.isascii() or all(map(is_settled_character, word))


@lru_cache(maxsize=1 << 16)
def is_settled_character(c: str) -> bool:
    return c < "\x80" or unicodedata.ucd_3_2_0.category(c) != "Cn" or "\U0001f000" <= c < "\U0001fb00"


def text_encoder(path: str) -> Callable[[str | None], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers.

    No special tokens are added, and their names in a text are ordinary text. A null text has
    no ids. The vocabulary must fold case, compose characters, drop white space and spell pieces by
    their bytes.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rules = json.loads(tokenizer.pre_tokenizer.__getstate__())["pretokenizers"]
    pieces_of = regex.compile(next(r["pattern"]["Regex"] for r in rules if r["type"] == "Split")).findall
    spelling, model = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), tokenizer.model
    words_known: dict[str, bytes] = {}
    pieces_known: dict[str, bytes] = {}

    def whole(text: str) -> bytes:
        return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    class Letters(dict):
        """Characters as the vocabulary spells their bytes, found when first asked for."""

        def __missing__(self, code: int) -> str:
            self[code] = "".join(part for part, _ in spelling.pre_tokenize_str(chr(code)))
            return self[code]

    letters = Letters()

    def learn_piece(piece: str) -> None:
        """The vocabulary's merges, without splitting and folding again what is split and folded."""
        if not (piece.isascii() and piece.isprintable()):
            ids = [t.id for t in model.tokenize(piece.translate(letters))]
        else:
            ids = [t.id for t in model.tokenize(piece)]
        pieces_known[piece] = pack_ids(ids)

    def ids_of(words: list[str]) -> dict[str, bytes]:
        """Ids of words that are not remembered, from those of their pieces."""
        split, found = [], {word: whole(word) for word in words if not is_settled(word)}
        words = [word for word in words if word not in found] if found else words
        for word in words:
            stem = word.rstrip(CLOSING_MARKS)
            if stem.isalpha():
                split.append((stem, word[len(stem) :]) if len(stem) < len(word) else (stem,))
            else:
                split.append(pieces_of(word))
        if len(pieces_known) > REMEMBERED_PIECES:
            pieces_known.clear()
        for piece in set(chain.from_iterable(split)).difference(pieces_known):
            learn_piece(piece)
        for word, pieces in zip(words, split, strict=True):
            found[word] = pieces_known[pieces[0]] if len(pieces) == 1 else b"".join(map(pieces_known.__getitem__, pieces))
        return found

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in ODD_CHARACTERS):
            return whole(text)
        words = unicodedata.normalize("NFC", text).lower().split()
        found = ids_of(list(set(filterfalse(words_known.__contains__, words))))
        words_known.update(found)
        out = b"".join(map(words_known.__getitem__, words))
        if len(words_known) > REMEMBERED:
            for word in found:
                del words_known[word]
        return out

    return encode


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Callable[[str | None], bytes]:
    """The ``text_encoder`` of this process: tasks that it runs one after the other share what was learnt."""
    return text_encoder(path)
