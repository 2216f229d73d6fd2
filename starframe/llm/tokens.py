"""Token ids of whole texts for tokenizers whose tokens never span white space."""

from __future__ import annotations

import os
from bisect import bisect_left
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Most words remembered per Python worker (about 150 bytes each), and the longest word worth remembering.
REMEMBERED_WORDS = 1_200_000
REMEMBERED_LENGTH = 64


def tokenizer_spec(path: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the tasks; by default the word BPE of $TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


class WordTokens:
    """Encodes texts word by word and remembers the ids of words seen before.

    Equal to encoding the whole text when the tokenizer drops white space
    before it forms tokens, as the word BPE does. At most ``remembered`` words
    are kept: whenever half as many were met, the words not met among them are
    forgotten, so frequent words stay.
    """

    def __init__(self, spec: str, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_str(spec)
        self.folds_case = '"Lowercase"' in spec
        self.half = remembered // 2
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word; one text of all words takes less time than a list of words."""
        texts = [w.decode("utf-8", "replace") for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = [start for start, _ in found.offsets]
        ids, cuts, end = np.array(found.ids, "<u4").tobytes(), [0], 0
        for text in texts:
            end += len(text) + 1
            cuts.append(4 * bisect_left(starts, end, cuts[-1] // 4))
        return [ids[a:b] for a, b in pairwise(cuts)]

    def ids(self, text: bytes) -> np.ndarray:
        if self.folds_case and b"<" not in text:  # special tokens keep their case
            text = text.lower()
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > self.half:
                self.known, self.older, new = {}, self.known, set(words)
            again = self.older.keys() & new
            self.known.update((w, self.older[w]) for w in again)
            new -= again
            ordered = list(new)
            self.known.update(zip(ordered, self._encode(ordered)))
        found = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
        return found


@lru_cache(maxsize=1)
def word_tokens(spec: str, remembered: int = REMEMBERED_WORDS) -> WordTokens:
    """The encoder of this worker process; later tasks find the words of earlier ones in it."""
    return WordTokens(spec, remembered)
