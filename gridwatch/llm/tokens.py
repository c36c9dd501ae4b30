"""Fast exact encoding of whole texts with a public BPE vocabulary.

A BPE vocabulary encodes each pre-token (a word with its leading space, a run of punctuation, ...) on its own, so
the ids of a text are the ids of its pieces joined, wherever it is cut between two pre-tokens.  Words repeat far
more often than texts do; each Python worker therefore keeps the ids of pieces it has seen and asks the tokenizer
only for new ones.  The result equals encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")

#: Pieces whose ids a worker keeps (about 250 bytes each); beyond it the worker forgets them all and starts again.
KEPT_PIECES = 800_000
#: Pieces longer than this are encoded but not kept.
KEPT_CHARS = 64

# A text may be cut before a space that stands between two visible characters: no pre-token spans that place.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_MARK = "\x00"
# A run of letters without marks of their own, with a space before it or not, is one pre-token.  ASCII signs other than an
# apostrophe are another one behind it.
_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿА-яЁё]+)([!-&(-/:-@\[-`{-~]*)")
# White space for Python that is not for the vocabularies.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Byte-level vocabularies write a byte that has no visible Latin-1 sign as one of the signs from code point 256 on.
_HIDDEN = [byte for byte in range(256) if byte < 33 or 126 < byte < 161 or byte == 173]
_SIGNS = {byte: 256 + at for at, byte in enumerate(_HIDDEN)}


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The JSON text of vocabulary ``name`` in ``folder`` (default: the folder named by ``TOKENIZER_DIR``).

    The text (1 to 2 MB) is read once by the caller and travels to the tasks with the function that uses it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _RepeatedSpace(Exception):
    """A piece touches white space beyond its own leading space, so its text must be cut more carefully."""


class PieceEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; as a dict it holds the ids of pieces already seen.

    As in the tokenizer itself, the string of an added token such as ``<|endoftext|>`` inside a text gives that token's id.
    The text is cut there first; pieces never hold one.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        added = {token.content: at for at, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._added = {token: array("I", [at]).tobytes() for token, at in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self._at_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._model = self._tokenizer.model
        self._newline = self._ids("\n")
        self._folds = self._ids(" A") == self._ids("a")  # the vocabulary ignores case and white space

    def __missing__(self, piece: str) -> bytes:
        if match := _WORD.fullmatch(piece):
            word, signs = match.groups()
            ids = self[word] + self[signs] if signs else self._ids_of_word(word)
            if len(piece) <= KEPT_CHARS:
                self[piece] = ids
            return ids
        if piece[-1:].isspace() or piece[1:2].isspace():
            raise _RepeatedSpace
        line, newline, rest = piece.partition("\n")
        if newline and not line[-1:].isspace() and not rest[:1].isspace():
            ids = self[line] + self._newline + self[rest]  # a single line break is a pre-token of its own
        elif piece[-1:] in (".", ",") and piece[-2:-1].lower().isalnum():
            ids = self[piece[:-1]] + self[piece[-1]]  # after a letter or digit it is a pre-token of its own
        else:
            ids = self._ids(piece)
        if len(piece) <= KEPT_CHARS:
            self[piece] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _ids_of_word(self, word: str) -> bytes:
        """As ``_ids``, without looking for pre-tokens first, which takes longer than the rest."""
        if self._folds:
            lowered = word.lstrip(" ").lower()
            if lowered != word:
                return self[lowered]
        signs = word.encode().decode("latin-1").translate(_SIGNS)
        return array("I", [token.id for token in self._model.tokenize(signs)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of the whole ``text``."""
        if len(self) > KEPT_PIECES:
            self.clear()
        parts = self._at_added.split(text)  # every second part is an added token
        return b"".join(self._added[part] if at % 2 else self._ids_of_text(part) for at, part in enumerate(parts))

    def _ids_of_text(self, text: str) -> bytes:
        if self._folds and not _SEPARATORS.search(text):
            return b"".join(map(self.__getitem__, text.split()))
        if _MARK not in text:
            try:
                return b"".join(map(self.__getitem__, text.replace(" ", "\x00 ").split(_MARK)))
            except _RepeatedSpace:
                pass
        return b"".join(map(self._ids_of_segment, _CUT.split(text)))

    def _ids_of_segment(self, segment: str) -> bytes:
        try:
            return self[segment]
        except _RepeatedSpace:
            return self._ids(segment)


def kept_in_worker(key: object, make: Callable[[], T]) -> T:
    """What ``make`` returned when this Python worker first asked for ``key``.

    Functions reach a worker anew with every task, so the results are kept under a module name of their own.
    """
    kept = sys.modules.setdefault("_kept_encoders", ModuleType("_kept_encoders"))
    name = f"encoder_{hash(key)}"
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def worker_encoder(vocabulary: str) -> PieceEncoder:
    """The Python worker's encoder for ``vocabulary``, with the pieces that its earlier tasks have met."""
    return kept_in_worker(vocabulary, lambda: PieceEncoder(vocabulary))
