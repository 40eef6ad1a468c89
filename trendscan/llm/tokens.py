"""Token ids of whole texts, encoding each distinct piece of text once.

Byte-pair encoding costs far more than looking a word up, and running text
repeats its words. A text is cut only where a pre-tokenizer that splits into
letters, digits, punctuation and leading spaces always cuts too: before white
space that follows another character, and before ASCII punctuation that
follows a letter. The ids of the pieces, joined, are then the ids of the text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = r"!-/:-@\[-`{-~"
_PIECE = re.compile(
    f"[{_SPACE}]*[^{_SPACE}{_LETTER}]*[{_LETTER}]+(?:[^{_SPACE}{_LETTER}{_PUNCTUATION}][^{_SPACE}]*)?"
    f"|[{_SPACE}]*[^{_SPACE}{_LETTER}]+|[{_SPACE}]+"
)
#: Byte-level pre-tokenizers leave such a piece whole and only write its space in
#: another way, so the model can have it directly, in a third of the time.
_WORD = re.compile(" ?[A-Za-z]+")
#: Pieces that a worker remembers before it starts anew, and the longest one
#: it keeps: at most about 300 MB.
REMEMBERED_PIECES = 1_200_000
LONGEST_REMEMBERED = 48


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids. Strings that name
    a special token are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        before, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        unchanged = isinstance(before, ByteLevel) and before.use_regex and not before.add_prefix_space
        self.whole_words = unchanged and self.tokenizer.normalizer is None and all(token.special for token in added)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        pieces = [_PIECE.findall(text or "") for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        known = self.known
        new = others = list(set().union(*pieces).difference(known))
        if self.whole_words:
            tokenize = self.tokenizer.model.tokenize
            known.update((word, array("I", [t.id for t in tokenize(word.replace(" ", "Ġ"))]).tobytes()) for word in filter(_WORD.fullmatch, new))
            others = [piece for piece in new if piece not in known]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((piece, array("I", e.ids).tobytes()) for piece, e in zip(others, encoded))
        out = [b"".join(map(known.__getitem__, text)) for text in pieces]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker process's encoder for a tokenizer file; reused by later tasks."""
    return Encoder(path)
