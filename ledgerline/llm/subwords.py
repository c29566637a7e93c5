"""Fast encoding of many texts with a byte-level BPE file of the tokenizers library.

A text is split where no token can span: before each single blank or line
break. The parts are mostly words, and few of them are new in a batch, so
only new ones go through the library, many at a time; the ids of the others
are looked up. Texts with other white space than single blanks and line
breaks are encoded whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space that the split below would not treat as the library does.
_IRREGULAR = (r"[ \n][ \n]|[\x00-\x09\x0b-\x1f\x7f-\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
              r"\x{3000}]")

#: Parts kept in memory; beyond it the table starts anew.
KNOWN_PARTS = 1_200_000

#: New parts that are encoded as one text, and texts encoded in one call: the
#: library's own results take far more memory than the ids.
JOINED = 500
TEXTS = 50


class SubwordEncoder:
    def __init__(self, tokenizer_file: str, known_parts: int = KNOWN_PARTS):
        self._limit = known_parts
        self._library = Tokenizer.from_file(tokenizer_file)
        self._library.encode_special_tokens = True  # their strings are ordinary text
        self.vocabulary = size = self._library.get_vocab_size()
        # In a byte-level vocabulary each character stands for one byte.
        self._token_bytes = np.array([len(self._library.id_to_token(i) or "") for i in range(size)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, np.int32) for at in range(0, len(texts), TEXTS)
                for one in self._library.encode_batch_fast(texts[at:at + TEXTS], add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts. Those that start with white space and end with none are joined first."""
        joinable = [part for part in parts if len(part) > 1 and part[0] in " \n"]
        alone = [part for part in parts if not (len(part) > 1 and part[0] in " \n")]
        ids, counts = [], []
        if joinable:
            encoded = self._whole(["".join(joinable[at:at + JOINED]) for at in range(0, len(joinable), JOINED)])
            joined = np.concatenate(encoded)
            part_ends = np.cumsum([len(part.encode()) for part in joinable])
            token_ends = np.cumsum(self._token_bytes[joined])
            ids.append(joined)
            counts.append(np.diff(np.searchsorted(token_ends, part_ends, "right"), prepend=0))
        if alone:
            encoded = self._whole(alone)
            ids += encoded
            counts.append(np.array([len(one) for one in encoded], np.int64))
        for part in joinable + alone:
            self._known[part] = len(self._known)
        self._ids = np.concatenate([self._ids, *ids])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as the library gives them, null as empty."""
        texts = pc.fill_null(texts, "")
        irregular = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        regular = texts.filter(pa.array(~irregular))
        found: list = [None] * len(texts)
        for at, ids in zip(np.flatnonzero(irregular), self._whole(texts.filter(pa.array(irregular)).to_pylist())):
            found[at] = ids
        if len(regular):
            marked = pc.replace_substring(pc.replace_substring(regular, " ", "\0 "), "\n", "\0\n")
            split = pc.split_pattern(marked, "\0")
            words = split.flatten().dictionary_encode()
            parts = words.dictionary.to_pylist()
            new = [part for part in parts if part not in self._known]
            if len(self._known) + len(new) > self._limit:
                self._forget()
                new = parts
            if new:
                self._learn(new)
            of_word = np.array([self._known[part] for part in parts], np.int64)[words.indices.to_numpy()]
            counts = (self._starts[1:] - self._starts[:-1])[of_word]
            ends = np.cumsum(counts)
            ids = self._ids[np.repeat(self._starts[of_word] - ends + counts, counts) + np.arange(ends[-1])]
            word_ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
            text_ends = np.concatenate([[0], ends])[word_ends]
            for at, one in zip(np.flatnonzero(~irregular), np.split(ids, text_ends[:-1])):
                found[at] = one
        return found


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str, known_parts: int = KNOWN_PARTS) -> SubwordEncoder:
    """One encoder per worker process, which keeps what it has learnt between tasks."""
    return SubwordEncoder(tokenizer_file, known_parts)
