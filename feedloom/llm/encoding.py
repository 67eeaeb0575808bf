"""Exact token ids of whole texts, encoding each distinct word once per worker.

Byte-pair encoders cut a text into words before they merge anything. Where a
space stands between two characters that are no white space, the cut always
falls in front of that space, so a text's ids are the ids of its
space-separated parts in order. Encoding the distinct parts of a batch, and
keeping them for the next batch, gives the same ids as encoding every text,
for a fraction of the work. Texts with doubled spaces or other white space
beside a space are encoded whole.

This holds for tokenizer files whose pre-tokenizer splits at white space (as
byte-level and word-end encoders do).
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose ids are put in place at once; the places take more memory than the ids.
PLACED = 1 << 16


def tokenizer_json(path: str) -> str:
    """The content of a tokenizer file; it travels with the job, so executors need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer(name: str) -> str:
    """The path of the tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(content: str) -> TextEncoder:
    """One encoder per worker process and tokenizer, so that known words outlive a task."""
    return TextEncoder(content)


class TextEncoder:
    def __init__(self, content: str, most_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.most_words = most_words
        self.mark = self._find_mark()
        self.opens_word = self._ids_with_space()
        self._forget()

    def _find_mark(self) -> int | None:
        """The id of a NUL between spaces, if spaces leave no ids; it then tells words apart in one long text."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(["a", " a \0 a "], add_special_tokens=False)]
        return ids[1][1] if len(ids[1]) == 3 and ids[1][::2] == ids[0] * 2 else None

    def _ids_with_space(self) -> np.ndarray:
        """Which ids begin with a space; they tell words apart in one long text."""
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens
        found = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items() if space else ():
            found[i] = token.startswith(space[0])
        return found

    def _forget(self) -> None:
        # Entry 0 is the empty list of ids.
        self.after_space: dict[str, int] = {}
        self.opening: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.counts = np.zeros(1, np.int64)

    def _append(self, ids: np.ndarray, counts: np.ndarray) -> int:
        """Add entries with ``counts`` of ``ids`` each; return the number of the first one."""
        first = len(self.counts)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])
        return first

    def _ids(self, texts: list[str], at_once: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each has.

        ``at_once`` texts are encoded together: the tokenizer's own results take far more memory than the ids.
        """
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(texts), at_once):
            found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts[i : i + at_once], add_special_tokens=False)]
            ids.append(np.concatenate(found))
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, texts: list[str], at_once: int) -> int:
        return self._append(*self._ids(texts, at_once))

    def _encode_words(self, words: list[str]) -> int:
        """Like ``_encode`` for words without white space at their ends or a NUL, a few hundred to a text."""
        if self.mark is None:
            texts = [" ".join(["", *words[i : i + 500]]) for i in range(0, len(words), 500)]
        else:
            texts = [" \0 ".join([*words[i : i + 500], ""]) for i in range(0, len(words), 500)]
        ids, _ = self._ids(texts, at_once=16)
        if self.mark is None:
            return self._append(ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids)))
        marks = np.flatnonzero(ids == self.mark)
        return self._append(np.delete(ids, marks), np.diff(marks, prepend=-1) - 1)

    def _entries(self, words: list[str], lasting: np.ndarray, known: dict[str, int], before: str) -> np.ndarray:
        """Each word's entry when ``before`` stands in front of it; -1 if the word cannot be encoded by itself.

        New words are remembered if they are ``lasting``; the entries of the others come last.
        """
        entries = np.fromiter((known.get(w, -2) for w in words), np.int64, len(words))
        new = np.flatnonzero(entries == -2)
        new = np.concatenate([new[lasting[new]], new[~lasting[new]]])
        entries[new] = -1
        texts = [words[i] for i in new]
        fit = np.fromiter((w != "" and not w[0].isspace() and not w[-1].isspace() and "\0" not in w for w in texts), bool, len(new))
        alone = [w for w, is_fit in zip(texts, fit.tolist(), strict=True) if is_fit]
        together = self.mark is not None or (before and self.opens_word.any())
        first = self._encode_words(alone) if together else self._encode([before + w for w in alone], at_once=8192)
        entries[new[fit]] = np.arange(first, first + len(alone))
        many = int(np.count_nonzero(lasting[new]))
        known.update(zip(texts[:many], entries[new[:many]].tolist(), strict=True))
        self.lasting = first + int(np.count_nonzero(fit[:many]))
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row (uint32), and where each text's ids start and the last ones end.

        Words that occur more than once in ``texts`` are remembered for the next ones.
        """
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if len(self.after_space) > self.most_words:
            self._forget()
        parts = pc.split_pattern(texts.cast(pa.large_string()), " ")
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        words = parts.flatten().dictionary_encode()
        codes, vocabulary = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        firsts = bounds[:-1]

        opening, of = np.unique(codes[firsts], return_inverse=True)
        opening = self._entries([vocabulary[c] for c in opening], np.ones(len(opening), bool), self.opening, "")[of]
        entries = self._entries(vocabulary, np.bincount(codes) > 1, self.after_space, " ")[codes]
        entries[firsts] = opening
        whole = np.flatnonzero(np.minimum.reduceat(entries, firsts) < 0)
        if len(whole):
            at = self._encode(texts.take(pa.array(whole)).to_pylist(), at_once=16)
            for i, text in enumerate(whole):
                entries[bounds[text] : bounds[text + 1]] = 0
                entries[bounds[text]] = at + i

        counts = self.counts[entries]
        ends = np.cumsum(counts)
        ids = np.empty(int(ends[-1]), np.uint32)
        for i in range(0, len(entries), PLACED):
            own, until = counts[i : i + PLACED], ends[i : i + PLACED]
            first = until[0] - own[0]
            places = np.arange(first, until[-1])
            places += np.repeat(self.starts[entries[i : i + PLACED]] - (until - own), own)
            ids[first : until[-1]] = self.ids[places]
        self.starts, self.counts = self.starts[: self.lasting], self.counts[: self.lasting]
        self.ids = self.ids[: self.starts[-1] + self.counts[-1]]
        return ids, np.concatenate([[0], ends])[bounds]
