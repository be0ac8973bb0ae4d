"""Token ids of whole texts from a word-level tokenizer file."""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
ID = np.dtype("<u4")
# An apostrophe is not among them: it can join a word's last letters.
_MARKS = b'.,;:!?*$%&#|"()-'
# So many new words are encoded at once: the tokenizer keeps far more than the ids of each until it is done.
_AT_ONCE = 1 << 14


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts and remembers the ids of words it has met.

    For tokenizers that lower the case, drop white space and never join
    characters across it, the ids of a text are the ids of its blank-separated
    words in a row. Prose repeats its words, so most are looked up instead of
    encoded. The memory has two generations of at most ``remember`` words: when
    the young one is full it becomes the old one, and words still in use move
    back from there.
    """

    def __init__(self, path: str, remember: int = 400_000, longest: int = 48, block: int = 1 << 21):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remember, self.longest, self.block = remember, longest, block
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def _encode_each(self, words: list[bytes]) -> dict[bytes, bytes]:
        ids = {}
        for at in range(0, len(words), _AT_ONCE):
            part = words[at:at + _AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, encoded, strict=True))
        return ids

    def _encode_letters(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words of letters as one text, which is faster; the last token of each is marked as a word's end."""
        joined = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(self.closes_word[joined]) + 1 if joined else []
        if len(ends) != len(words):
            return self._encode_each(words)
        ids, ends = array("I", joined).tobytes(), [0, *(4 * np.asarray(ends)).tolist()]
        return {w: ids[a:b] for w, a, b in zip(words, ends, ends[1:], strict=False)}

    def _encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of new words. Marks after a word of letters are tokens of their own, so its letters are looked up."""
        letters, marked, other = set(), [], []
        for word in words:
            stem = word.rstrip(_MARKS)
            if not stem.decode().isalpha():
                other.append(word)
                continue
            if stem != word:
                marked.append((word, stem))
            if stem not in self.young and stem not in self.old:
                letters.add(stem)
        tails = {word[len(stem):] for word, stem in marked}
        ids = self._encode_each([*other, *tails])
        plain = list(letters)
        for at in range(0, len(plain), _AT_ONCE):
            ids |= self._encode_letters(plain[at:at + _AT_ONCE])
        for word, stem in marked:
            ids[word] = (ids.get(stem) or self.young.get(stem) or self.old[stem]) + ids[word[len(stem):]]
        return ids

    def _blocks(self, texts: Iterable[bytes]) -> Iterator[list[bytes]]:
        part, size = [], 0
        for text in texts:
            # Special tokens are written "<|...|>" and only match in their own case.
            part.append(text if b"<|" in text else text.lower())
            size += len(text)
            if size >= self.block:
                yield part
                part, size = [], 0
        if part:
            yield part

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Ids of different words."""
        if len(self.young) + len(words) > self.remember:
            self.young, self.old = {}, self.young
        ids = list(map(self.young.get, words))
        missing = [i for i, known in enumerate(ids) if known is None]
        if missing:
            again = {w: self.old[w] for w in (words[i] for i in missing) if w in self.old}
            self.young.update(again)
            new = self._encode_words({words[i] for i in missing}.difference(again))
            self.young.update(new)
            for i in missing:
                ids[i] = self.young[words[i]]
            for word in new:
                if len(word) > self.longest:
                    del self.young[word]
        return ids

    def forget(self) -> None:
        """Free the remembered words. Most words of another task are new anyway, and other work needs the room."""
        self.young, self.old = {}, {}
        pa.default_memory_pool().release_unused()

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Ids of each UTF-8 text, in order.

        A block of texts is split and its words are numbered by column; the ids of
        all its words are then gathered at once.
        """
        for part in self._blocks(texts):
            split = pc.ascii_split_whitespace(pa.array(part, pa.large_binary()).cast(pa.large_string()))
            words = split.flatten().dictionary_encode()
            found = self._look_up(words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist())
            lengths = np.fromiter(map(len, found), np.int64, len(found)) // ID.itemsize
            place, ids = words.indices.to_numpy(), np.frombuffer(b"".join(found), ID)
            sizes = lengths[place]
            ends = np.append(0, np.cumsum(sizes))
            first = (np.cumsum(lengths) - lengths)[place]
            ids = ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
            bounds = ends[split.offsets.to_numpy()].tolist()
            for start, end in zip(bounds, bounds[1:], strict=False):
                yield ids[start:end]
        # Arrow keeps what it frees; the next columns of texts need room of other sizes.
        pa.default_memory_pool().release_unused()


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
