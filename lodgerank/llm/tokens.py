"""Token ids of whole texts, word by word.

The tokenizer's merges never cross white space, so the ids of a text are the
ids of its words one after the other.  Each process keeps the ids of the words it
has met and only new words reach the tokenizer, several times faster than
encoding every text from scratch.  Words are told apart by a 64-bit hash, which
keeps the store at some 30 bytes a word; that any two of ``KEPT_WORDS`` words
share one has a chance of about one in ten million.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lodgerank.llm.words import ranges, split_words, word_hashes

#: Words whose ids a process keeps; beyond it the store starts afresh.
KEPT_WORDS = 1_500_000


def id_type(tokenizer: Tokenizer) -> str:
    """The smaller of numpy's ``<u2`` and ``<u4`` that holds every id."""
    return "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path`` (no special tokens are
    added) and closes each with ``end_id``.  Ids are of the tokenizer's ``id_type``.

    The file must lower-case texts and split words at white space and between
    letters and marks, as byte-pair vocabularies with word ends do.
    """

    def __init__(self, path: str, end_id: int = 1) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id, self.type = end_id, id_type(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids = array("H" if self.type == "<u2" else "I")
        self.ends = array("i", [0])
        self.marks = dict(zip(".,", self._numbers(pa.array([".", ","]), self._pieces).tolist()))
        self.nothing, self.end = len(self.ends) - 1, len(self.ends)
        self._keep([[], [self.end_id]])

    def _keep(self, ids: list[list[int]]) -> None:
        self.ends.extend(list(accumulate(map(len, ids), initial=len(self.ids)))[1:])
        self.ids.extend(list(chain.from_iterable(ids)))

    def _pieces(self, units: list[str]) -> list[list[int]]:
        """The ids of each unit, whatever it consists of."""
        t, out = self.tokenizer, []
        for unit in units:
            if any(mark in unit for mark in self.special):
                out.append(t.encode(unit, add_special_tokens=False).ids)
            else:
                pieces = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(unit))
                out.append([x.id for piece, _ in pieces for x in t.model.tokenize(piece)])
        return out

    def _stems(self, units: list[str]) -> list[list[int]]:
        """The same for units of letters only: each is one piece, so that they
        can be prepared together."""
        t = self.tokenizer
        pieces = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(" ".join(units)))
        if len(pieces) != len(units):  # the tokenizer knows other letters than the search did
            return self._pieces(units)
        tokenize = t.model.tokenize
        return [[x.id for x in tokenize(piece)] for piece, _ in pieces]

    def _numbers(self, units: pa.StringArray, encode: Callable[[list[str]], list[list[int]]]) -> np.ndarray:
        """The number under which the ids of each of these distinct units are kept."""
        keys = word_hashes(units)
        order = np.argsort(keys)
        keys = keys[order]
        at = np.searchsorted(self.hashes, keys)
        known = np.append(self.hashes, np.uint64(0))[at] == keys
        known &= at < len(self.hashes)
        found = np.append(self.places, np.int32(0))[at]
        if not known.all():
            new = np.flatnonzero(~known)
            found[new] = np.arange(len(new)) + len(self.ends) - 1
            fresh = units.take(pa.array(order[new]))
            for start in range(0, len(fresh), 4096):
                self._keep(encode(fresh.slice(start, 4096).to_pylist()))
            self.hashes = np.insert(self.hashes, at[new], keys[new])
            self.places = np.insert(self.places, at[new], found[new])
        out = np.empty(len(units), np.int64)
        out[order] = found
        return out

    def texts(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and, for text ``i``, where they start and end."""
        if len(self.hashes) > KEPT_WORDS:
            self._forget()
        words = split_words(text)
        # Letters with at most one full stop or comma after them are the
        # lower-case stem and the mark, each with its own ids.
        plain = pc.match_substring_regex(words.values, r"^\p{L}+[.,]?$")
        letters = words.values.filter(plain)
        stems = pc.ascii_rtrim(pc.ascii_lower(letters), characters=".,").dictionary_encode()
        is_plain = plain.to_numpy(zero_copy_only=False)
        units = np.full((len(words.values) + 1, 2), self.nothing)
        units[:-1][is_plain, 0] = self._numbers(stems.dictionary, self._stems)[stems.indices.to_numpy()]
        marked = np.full(len(letters), self.nothing)
        for mark, number in self.marks.items():
            marked[pc.ends_with(letters, mark).to_numpy(zero_copy_only=False)] = number
        units[:-1][is_plain, 1] = marked
        units[:-1][~is_plain, 0] = self._numbers(words.values.filter(pc.invert(plain)), self._pieces)
        units[-1, 0] = self.end  # one more word after the last of each text
        ids, ends = np.frombuffer(self.ids, self.type), np.frombuffer(self.ends, np.int32)
        first, sizes = ends[:-1], np.diff(ends)
        ids = ids[ranges(first[units.ravel()], sizes[units.ravel()])]  # of each distinct word
        sizes = sizes[units].sum(1).astype(np.int32)
        first = np.cumsum(sizes) - sizes
        codes = np.insert(words.codes, words.starts[1:], len(words.values))
        each = sizes[codes]
        stops = np.append(0, np.cumsum(each))
        return ids[ranges(first[codes], each)], stops[words.starts + np.arange(len(words.starts))]


@lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int = 1) -> TextEncoder:
    """This process's encoder; later tasks of a worker find its words known."""
    return TextEncoder(path, end_id)
