"""Exact byte-pair encoding without replaying merges.

The longest tokens that start at each place of a word come from one pass of an
Aho-Corasick automaton.  The encoder takes the longest one that is compatible
with the token before it, and steps back when none fits.  Two neighbours are
compatible when no merge would ever have crossed the border between them;
that is checked by undoing their merges, latest first.  The accepted sequence
is the one that merging in rank order gives.  Decoding gathers token texts
from one byte array by an offset table.

Words are encoded once and looked up afterwards: the tokenizer never joins
text across white space.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vitalgrid.llm.words import gather, hash_words, slices, split_words, text_bytes

VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 3_000_000    # words whose tokens a worker remembers; the memory starts anew beyond


class TokenTable:
    """Token ids of words, encoded on first sight.

    What is known lies in arrays sorted by word hash, some 25 bytes a word.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.uint32)
        self._ids = np.empty(0, "<u4")

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self._encode(words)
        lengths = np.fromiter(map(len, found), np.uint32, len(found))
        starts = len(self._ids) + np.cumsum(lengths, dtype=np.uint32) - lengths
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), "<u4", int(lengths.sum()))])
        every = np.concatenate([self._hashes, hashes])
        order = np.argsort(every, kind="stable")
        self._hashes = every[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._lengths = np.concatenate([self._lengths, lengths])[order]

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        # Case and the border between a letter and punctuation matter only for special tokens.
        simple = b"<|" not in text_bytes(texts)[0].tobytes()
        words = split_words(texts, lower=simple, pieces=simple)
        if not len(words.ids):
            return np.empty(0, "<u4"), np.zeros(len(texts), np.int64)
        if len(self._hashes) > KNOWN_WORDS:
            self._forget()
        hashes = hash_words(words.distinct)
        at = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[at] != hashes
        new |= at == len(self._hashes)
        if new.any():
            self._learn(hashes[new], [w.decode("utf-8", "replace") for w in words.distinct.filter(pa.array(new)).to_pylist()])
            at = np.searchsorted(self._hashes, hashes)
        place = at[words.ids]
        lengths = self._lengths[place].astype(np.int64)
        ends = np.cumsum(lengths)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._starts[place] - (ends - lengths), lengths)]
        return ids, np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(words.counts)])])


class SubwordCodec:
    """Encoder and decoder of a vocabulary file with ranked merges and marked word ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._pieces = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
        self._first_merge = min(vocab["".join(m)] for m in merges)
        self._parts = {vocab["".join(m)]: (vocab[m[0]], vocab[m[1]]) for m in merges}
        self._joined = {parts: token for token, parts in self._parts.items()}
        self._fits = functools.lru_cache(1 << 18)(self._compatible)

        # A word is a string of one symbol per byte; the last byte has symbols of its own.
        letter = {c: b for b, c in _byte_letters().items()}
        self._automaton = ahocorasick.Automaton()
        self._whole: dict[str, int] = {}
        self._length = [0] * len(vocab)
        for text, token in vocab.items():
            ends = text.endswith(suffix) and text != suffix
            body = [letter[c] for c in (text[:-len(suffix)] if ends else text)]
            if ends:
                body[-1] += 256
            symbols = "".join(map(chr, body))
            self._length[token] = len(symbols)
            self._automaton.add_word(symbols[::-1], token)
            if ends:
                self._whole[symbols] = token
        self._automaton.make_automaton()

        texts = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, token in [*vocab.items(), *self.special.items()]:
            texts[token] = b" " + text.encode()
        self._text = np.frombuffer(b"".join(texts), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging in rank order can leave these two tokens side by side."""
        undone = len(self._length)   # rank from which merges are already undone
        while True:
            across = self._joined.get((left, right))
            if across is not None and across < undone:
                return False    # this merge comes first and would have eaten into both
            if left > right:
                if left < self._first_merge:
                    return True
                undone, left = left, self._parts[left][1]
            else:
                if right < self._first_merge:
                    return True
                # Equal merges run from left to right, so one of this rank across the border comes first.
                undone, right = right + 1, self._parts[right][0]

    def _word(self, symbols: str) -> list[int]:
        """Tokens of one word by longest match with stepping back."""
        if symbols in self._whole:
            return [self._whole[symbols]]
        n = len(symbols)
        starting: list[list[int]] = [[] for _ in range(n)]   # longest first
        for end, token in self._automaton.iter(symbols[::-1]):
            starting[n - 1 - end].append(token)
        tokens: list[int] = []
        tried = [0] * (n + 1)      # at each place, how many candidates are used up
        dead = bytearray(n + 1)    # places from which no way leads on
        at = 0
        while at < n:
            options, k = starting[at], tried[at]
            while k < len(options):
                token = options[k]
                k += 1
                if not dead[at + self._length[token]] and (not tokens or self._fits(tokens[-1], token)):
                    tried[at] = k
                    tokens.append(token)
                    at += self._length[token]
                    tried[at] = 0
                    break
            else:
                dead[at] = 1
                at -= self._length[tokens.pop()]
        return tokens

    def _plain(self, text: str) -> list[int]:
        # Lower case letter by letter: the sigma at a word's end is no special case.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        out: list[int] = []
        for piece in self._pieces.findall(text):
            raw = piece.encode()
            out += self._word(raw[:-1].decode("latin-1") + chr(256 + raw[-1]))
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens are recognised wherever they stand."""
        if self._special is None or not self._special.search(text):
            return self._plain(text)
        out, at = [], 0
        for m in self._special.finditer(text):
            out += [*self._plain(text[at:m.start()]), self.special[m[0]]]
            at = m.end()
        return out + self._plain(text[at:])

    def decode(self, ids: np.ndarray) -> bytes:
        """Token texts joined by blanks, in UTF-8."""
        return gather(self._text, self._offsets, ids)[0][1:].tobytes()


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.lru_cache(1)
def _codec(path: str) -> tuple[SubwordCodec, TokenTable]:
    codec = SubwordCodec(path)
    return codec, TokenTable(lambda words: list(map(codec.encode, words)))


def encode_decode(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return digests of both.

    ``folder`` holds the vocabulary file on every executor (default: the
    environment variable TOKENIZER_DIR).  Returns ``id_col``, ``n_tokens``,
    ``ids_sha256`` (ids as little-endian 32-bit integers) and
    ``decoded_sha256``.  A null text counts as empty; an empty text has no
    tokens.  An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, table = _codec(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
        for part in slices(batches):
            ids, counts = table.tokens(part.column("text"))
            digests, at = [], 0
            for n in counts.tolist():
                own = ids[at:at + n]
                digests.append((hashlib.sha256(own.tobytes()).hexdigest(),
                                hashlib.sha256(codec.decode(own)).hexdigest()))
                at += n
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()),
                 pa.array([d[0] for d in digests], pa.string()), pa.array([d[1] for d in digests], pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                           ).withColumnRenamed("id", id_col)
