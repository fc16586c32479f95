"""Token ids of whole columns of texts with a byte-level BPE tokenizer file.

Byte-level BPE never merges across the start of a white-space run, so a text is the
concatenation of pieces (white space, then the word behind it) that can be encoded on their
own. Each distinct piece of a task is encoded once and looked up afterwards. Texts with
white space outside ASCII, where that rule does not hold, are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopscope.llm.words import SPACED, mix, span_hashes, text_slices

#: Encoded pieces a task remembers; beyond it the memory starts afresh.
MAX_PIECES = 2_000_000
SLICE_BYTES = 4 << 20
#: Bytes of new pieces encoded as one text, and such texts encoded at once; the tokenizer's results
#: take far more memory than their ids.
JOINED_BYTES = 16 << 10
BATCH_TEXTS = 16

_EXACT = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_OTHER_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def default_tokenizer() -> str:
    """Path of the 50k byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all ranges ``starts[i] : starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class PieceEncoder:
    """Encodes text columns; one per Python worker and tokenizer file.

    A special token's name in a text becomes that token, or with ``spell_special`` the tokens of its letters.
    """

    def __init__(self, path: str, spell_special: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = spell_special
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte as one character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[np.ndarray] = []
        for k in range(0, len(texts), BATCH_TEXTS):
            found.extend(np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts[k : k + BATCH_TEXTS], add_special_tokens=False))
        return np.concatenate([*found, np.zeros(0, np.uint32)]), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_joined(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each piece of ``data``; all pieces begin with white space and end with a word."""
        ends = np.cumsum(sizes)
        cuts = np.unique(ends[np.searchsorted(ends, np.arange(JOINED_BYTES, len(data), JOINED_BYTES))])
        ids, _ = self._encode([part.tobytes().decode() for part in np.split(data, cuts) if len(part)])
        return ids, np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1, prepend=0)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        # Without white space around it, a piece would run into its neighbours.
        alone = SPACED[data[starts]] | ~SPACED[data[ends - 1]]
        order = np.argsort(alone, kind="stable")
        keys, starts, ends = keys[order], starts[order], ends[order]
        n = len(keys) - int(alone.sum())
        joined, counts = self._encode_joined(data[ragged(starts[:n], ends[:n] - starts[:n])], ends[:n] - starts[:n])
        single, single_counts = self._encode([data[a:b].tobytes().decode() for a, b in zip(starts[n:], ends[n:])])
        lengths = np.concatenate([counts, single_counts])
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.starts = np.concatenate([self.starts, begins])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.ids = np.concatenate([self.ids, joined, single])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Per slice of rows: their token ids joined, and where each row's ids begin and end."""
        for rows, data, bounds in text_slices(texts, SLICE_BYTES):
            ids, first = self._slice(data, bounds)
            odd = np.flatnonzero(pc.match_substring_regex(texts[rows].cast(pa.large_string()).fill_null(""), _OTHER_SPACE).to_numpy(zero_copy_only=False))
            if len(odd):
                whole = {int(i): self._encode([texts[rows.start + int(i)].as_py()])[0] for i in odd}
                parts = [whole.get(i, ids[first[i] : first[i + 1]]) for i in range(len(first) - 1)]
                first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
                ids = np.concatenate(parts)
            yield rows, ids, first

    def _slice(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = np.ones(len(data) + 1, bool)
        space[1:] = ~SPACED[data]
        begins = space[1:] & ~space[:-1]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        keys, sample, inverse = np.unique(span_hashes(data, starts, ends, _EXACT), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > MAX_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            self._learn(keys[new], data, starts[sample[new]], ends[sample[new]])
            at = np.searchsorted(self.keys, keys)
        lengths = self.lengths[at][inverse]
        ids = self.ids[ragged(self.starts[at][inverse], lengths)]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return ids, totals[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def encoder(path: str, spell_special: bool = False) -> PieceEncoder:
    # A Spark task has one core; the tokenizer's own threads would take those of other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path, spell_special)
