"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
_BATCH_CHARS = 1_000_000
_KNOWN_WORDS = 250_000


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task, as Python workers stay for other work."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it
    if trim:
        trim(0)


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the word tokenizer in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: How the tokenizer splits lower-case Latin text into the pieces that it encodes one by one.
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
#: The tokenizer's model takes bytes as characters: printable ones as in Latin-1, the others from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class Numbering(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts word by word and remembers the ids of about ``limit`` words.

    This fits the word tokenizer, which drops white space and never joins what
    it separates, so the ids of a text are those of its words in a row.  Latin
    words are split further, and their pieces go straight to the
    tokenizer's model.  A full memory is emptied, which changes no result.
    """

    def __init__(self, path: str, limit: int = _KNOWN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.known = Numbering()
        self.pieces: dict[str, list[int]] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, words: list[bytes]) -> None:
        """Append the ids of ``words``, the newest keys of ``known``, in their order."""
        pieces, model = self.pieces, self.tokenizer.model
        for raw in words:
            word = raw.decode()
            if _LATIN.fullmatch(word) and "<|" not in word:
                for piece in _PIECES.findall(word.lower()):
                    ids = pieces.get(piece)
                    if ids is None:
                        as_bytes = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                        ids = pieces[piece] = [t.id for t in model.tokenize(as_bytes)]
                    self.ids.extend(ids)
            else:
                self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            self.ends.append(len(self.ids))

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Yield the ids of each text as unsigned 32-bit integers; None counts as empty."""
        batch: list[list[bytes]] = []
        size = 0
        for text in texts:
            raw = (text or "").encode()
            # special tokens are written in lower case and matched before the text is lower-cased
            batch.append((raw if b"<|" in raw else raw.lower()).split())
            size += len(raw)
            if size >= _BATCH_CHARS:
                yield from self._encode_words(batch)
                batch, size = [], 0
        yield from self._encode_words(batch)

    def _encode_words(self, texts: list[list[bytes]]) -> Iterator[np.ndarray]:
        if len(self.known) > self.limit:
            self._forget()
        before = len(self.known)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64)
        self._learn(list(islice(self.known, before, None)))
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends)
        lengths = np.diff(ends)[codes]
        done = np.concatenate([[0], np.cumsum(lengths)])
        flat = ids[np.arange(done[-1]) + np.repeat(ends[codes] - done[:-1], lengths)]
        word = 0
        for words in texts:
            yield flat[done[word]:done[word + len(words)]]
            word += len(words)
