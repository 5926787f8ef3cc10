"""Encoding whole texts with the ``tokenizers`` library, one call per distinct word.

Byte-pair merges never cross the pieces into which a tokenizer first splits a
text, and every tokenizer here splits before a lone space. So a text can be cut
at its spaces, each distinct piece encoded once, and the ids put together again:
the result is the library's own, at a fraction of its per-text cost, because
words repeat. Texts with a space beside other white space, where the split
depends on what surrounds it, go to the library whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker remembers about twice this many distinct pieces at most (some 200 bytes each).
CACHED_PIECES = 200_000
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 10_000_000
# Stands for a word that can't be encoded apart, having white space or nothing next to its space.
BESIDE_SPACE = b"?"
# Words of Western European letters, with or without marks after them, always split
# into letters and marks. Lower-casing and composing characters can't surprise there.
PLAIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
# An apostrophe is not among them, since it may belong to letters after it.
MARKS = string.punctuation.replace("'", "")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable ones stand for themselves, the rest are the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    ``keeps_spaces`` says whether a space belongs to the word after it, as in
    byte-level vocabularies, or is dropped, as in lower-case vocabularies with word ends.
    """

    def __init__(self, tokenizer: Tokenizer, keeps_spaces: bool, cached_pieces: int = CACHED_PIECES):
        # Marks such as <|endoftext|> are ordinary text when they occur in a document.
        tokenizer.encode_special_tokens = True
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.keeps_spaces, self.cached_pieces = keeps_spaces, cached_pieces
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def forget(self) -> None:
        """Free the remembered pieces; a task calls this at its end, since Spark keeps its worker for later ones."""
        self.known, self.before, self.marks = {}, {}, {"": b""}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + GROUP_CHARS)))
            yield from self._encode_group(texts.slice(start, stop - start))
            start = stop

    def after_space(self, words: list[str]) -> list[bytes]:
        """Ids of words with the space before them; ``BESIDE_SPACE`` for those that can't be encoded apart."""
        return self._of_words(words)

    def _encode_group(self, texts: pa.Array) -> Iterator[bytes]:
        if not self.keeps_spaces:
            # Such vocabularies are of lower case, so this only makes more words alike.
            texts = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        which = words.indices.to_numpy()
        bounds = bounds - bounds[0]
        ids = self._of_words(words.dictionary.to_pylist())
        if self.keeps_spaces:
            # A text's first word has no space before it.
            begin = which[bounds[:-1]]
            firsts = self._library(words.dictionary.take(pa.array(begin)).to_pylist())
            which = which.copy()
            which[bounds[:-1]] = len(ids) + np.arange(len(firsts))
            ids += [BESIDE_SPACE if ids[i] is BESIDE_SPACE else x for i, x in zip(begin.tolist(), firsts)]
        sizes = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        beside_space = sizes == len(BESIDE_SPACE)
        whole = np.zeros(len(texts), dtype=bool)
        if beside_space.any():
            whole = np.logical_or.reduceat(beside_space[which], bounds[:-1])
            sizes[beside_space] = 0
            ids = [b"" if x is BESIDE_SPACE else x for x in ids]
        sizes //= 4
        table = np.frombuffer(b"".join(ids), dtype="<u4")
        taken = sizes[which]
        upto = np.cumsum(taken, dtype=np.int32)
        skip = (np.cumsum(sizes, dtype=np.int32) - sizes)[which] - upto + taken
        flat = table[np.repeat(skip, taken) + np.arange(upto[-1], dtype=np.int32)]
        cuts = np.concatenate([[0], upto])[bounds].tolist()
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield self._library([texts[i].as_py()])[0] if whole[i] else flat[a:b].tobytes()

    def _of_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a space; BESIDE_SPACE for those that can't be encoded apart."""
        if len(self.known) > self.cached_pieces:
            # What is still in use moves over as it is asked for.
            self.before, self.known, self.marks = self.known, {}, {"": b""}
        known, before, marks, others = self.known, self.before, self.marks, []
        found = list(map(known.get, words))
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            ids = before.get(word)
            if ids is None:
                letters = word.rstrip(MARKS)
                if letters.isalpha() and (letters.isascii() or PLAIN_WORD.fullmatch(letters)):
                    ids = known.get(letters) or before.get(letters)
                    if ids is None:
                        ids = known[letters] = self._of_letters(letters)
                    after = word[len(letters):]
                    if after not in marks:
                        marks[after] = self._library([after])[0]
                    ids += marks[after]
                elif self.keeps_spaces and (not word or word[0].isspace() or word[-1].isspace()):
                    ids = BESIDE_SPACE
                else:
                    others.append(i)
                    continue
            found[i] = known[word] = ids
        pieces = [words[i] for i in others]
        for i, word, ids in zip(others, pieces, self._library([" " + w for w in pieces] if self.keeps_spaces else pieces)):
            found[i] = known[word] = ids
        return found

    def _of_letters(self, letters: str) -> bytes:
        """The library's merges for one word, without the steps that split texts into words."""
        word = letters if self.keeps_spaces else letters.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        characters = self.characters[ord(" ")] + word if self.keeps_spaces else word
        return array("I", [t.id for t in self.model.tokenize(characters)]).tobytes()

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a flat column list such as ``"doc_id bigint, ids binary"``."""
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
             "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])
