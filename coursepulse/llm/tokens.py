"""Token ids of whole texts through the ``tokenizers`` library, each distinct word encoded once.

The supported tokenizers split a text into words before they merge characters,
so words can be encoded apart from each other. A block of texts is cut where
every such split cuts: before and after blanks, of which the last one of several,
if it is a space, stays with the word that follows, and between an ASCII letter and
ASCII punctuation. Texts with rarer blanks or with the string of a special token
are encoded whole instead.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursepulse.llm.text import blocks

#: Words that an encoder knows before it forgets the rarer half of them, and the longest that it remembers.
CACHE_WORDS = 400_000
LONGEST_WORD = 64
#: White space other than space, tab, line feed, form feed and carriage return.
RARE_BLANKS = r"[\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


class WordEncoder:
    """Encodes texts to the ids that the library gives for them without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder()
        self.whole = "|".join([RARE_BLANKS, *[re.escape(token.content) for token in special.values()]])
        self.mark_id = max(special)
        self.mark = special[self.mark_id].content
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.int64)

    def _forget_rare_words(self) -> None:
        """Keep the half of the words that was used most."""
        order = np.argsort(-self.uses, kind="stable")[:CACHE_WORDS // 2]
        words = np.array(list(self.known), dtype=object)[order]
        sizes = self.ends[order + 1] - self.ends[order]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.repeat(self.ends[order] - ends[:-1], sizes) + np.arange(ends[-1])]
        self.ends, self.uses = ends, self.uses[order] // 2
        self.known = dict(zip(words.tolist(), range(len(words))))

    def _forget_last(self, words: list[str]) -> None:
        """Forget the words learnt last, such as whole texts, which seldom come again."""
        for word in words:
            del self.known[word]
        self.ends, self.uses = self.ends[:len(self.known) + 1], self.uses[:len(self.known)]
        self.ids = self.ids[:self.ends[-1]].copy()

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one call, told apart by a special token after each."""
        joined = [self.mark.join([*words[i:i + 500], ""]) for i in range(0, len(words), 500)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in found]) if found else np.zeros(0, np.uint32)
        marks = ids == self.mark_id
        self._remember(words, ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1)

    def _learn_whole(self, texts: list[str]) -> None:
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._remember(texts, np.array([i for ids in lists for i in ids], np.uint32), np.array([len(x) for x in lists], np.int64))

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all ids, each text's followed by ``end_id``, and the offsets of the texts in them."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for row, end, data, offsets in blocks(column, 2 << 20):
            part, counts = self._encode_block(column.slice(row, end - row), data, offsets, end_id)
            ids.append(part)
            lengths.append(counts)
        return np.concatenate(ids), np.cumsum(np.concatenate(lengths))

    def _encode_block(self, column, data, offsets, end_id):
        whole = pc.fill_null(pc.match_substring_regex(column, self.whole), False).to_numpy(zero_copy_only=False)
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data):
            blank, before, here = _BLANK[data], data[:-1], data[1:]
            first = blank[1:] & ~blank[:-1]
            last = blank[:-1] & ~blank[1:]  # the next byte starts a word
            last[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
            cut[1:-1] = first | (_LETTER[before] & _PUNCTUATION[here]) | (last & (before != 0x20))
            cut[:-2] |= last
        for text in np.flatnonzero(whole):
            cut[offsets[text]:offsets[text + 1]] = False
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        text_of_edge = np.searchsorted(edges, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        pieces = pieces.dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHE_WORDS:
            self._forget_rare_words()
            new = [w for w in words if w not in self.known]
        long = [w for w in new if len(w) > LONGEST_WORD or self.mark in w]
        self._learn([w for w in new if len(w) <= LONGEST_WORD and self.mark not in w])
        self._learn_whole(long)
        slots = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        indices = pieces.indices.to_numpy()
        self.uses[slots] += np.bincount(indices, minlength=len(words))
        slots = slots[indices] if len(words) else np.zeros(0, np.int64)
        begins, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        before_piece = np.concatenate([[0], np.cumsum(sizes)])
        text_starts = before_piece[text_of_edge]
        source = np.repeat(begins - before_piece[:-1], sizes) + np.arange(before_piece[-1])
        counts = np.diff(text_starts)
        out = np.full(int(before_piece[-1]) + len(counts), end_id, dtype=np.uint32)
        keep = np.ones(len(out), dtype=bool)
        keep[text_starts[1:] + np.arange(len(counts))] = False
        out[keep] = self.ids[source]
        if long:
            self._forget_last(long)
        return out, counts + 1
