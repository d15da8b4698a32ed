"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of a piece of text is found without replaying its merges. For every prefix there
is exactly one token that its encoding ends with. An automaton over the vocabulary finds the
tokens that end at each place, and a pair test tells which of them may follow the last
token of the prefix before it. Following these last tokens back gives the ids.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What one worker holds, whatever the length of its texts
CACHED_PIECES = 200_000
CACHED_PAIRS = 500_000
BATCH_CHARS = 1_000_000
LEARNT_CHARS = 250_000  # characters of new pieces that are encoded together
DECODED_TOKENS = 250_000
NEVER = float("inf")


def _characters(category: str, below: int) -> str:
    """The characters of a general category, as ranges for a regular expression."""
    member = np.fromiter((unicodedata.category(chr(c))[0] == category for c in range(below)), bool, below)
    edges = np.flatnonzero(np.diff(member, prepend=False, append=False)).reshape(-1, 2)
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.tolist())


def piece_pattern(below: int = sys.maxunicode + 1) -> str:
    """How byte-level vocabularies cut a text before merging: contractions, runs of letters, of
    numbers and of other signs, each with a space before it, and white space. The pattern
    holds for texts of characters below ``below``; fewer characters make it faster."""
    letters, numbers = _characters("L", below), _characters("N", below)
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+|[{space}]+(?![^{space}])|[{space}]+"


def model_path(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the others by characters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The tokens of a byte-level vocabulary as bytes, laid end to end for decoding."""

    def __init__(self, spec: dict):
        letters = _byte_letters()
        self.words = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        self.words |= {i: text.encode() for text, i in self.special.items()}
        self.sizes = np.zeros(max(self.words) + 1, np.int64)
        self.sizes[list(self.words)] = list(map(len, self.words.values()))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.words[i] for i in sorted(self.words)), np.uint8)

    def decode(self, ids: bytes) -> str:
        tokens, out = np.frombuffer(ids, "<u4"), []
        for k in range(0, len(tokens), DECODED_TOKENS):
            some = tokens[k : k + DECODED_TOKENS]
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            out.append(self.bytes[np.repeat(self.starts[some] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class _Follows(dict):
    """Whether one token may follow another, by both ids in one number; worked out once."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: int) -> bool:
        left, right = pair >> 32, pair & 0xFFFFFFFF
        fits = self[pair] = self.encoder._stands(right) if left == START else self.encoder._meet(left, right)
        return fits


START = 0x7FFFFFFF  # stands for the beginning of a piece
UNKNOWN = -1


class Encoder(Vocabulary):
    """Encodes with one vocabulary and keeps the pieces it has seen, up to a number."""

    def __init__(self, spec: dict, patterns: tuple[str, str]):
        super().__init__(spec)
        ids = spec["model"]["vocab"]
        self.made, self.parts, self.merges = dict.fromkeys(self.words, -1), {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = ids[left + right]
            self.merges[ids[left], ids[right]] = rank
            self.made[whole], self.parts[whole] = rank, (ids[left], ids[right])
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in ids.values():
            self.matches.add_word(self.words[i].decode("latin-1"), i)
        self.matches.make_automaton()
        self.plain, self.full = map(re.compile, patterns)
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.follows, self.whole = _Follows(self), {}
        self.known: dict[str, bytes] = {text: i.to_bytes(4, "little") for text, i in self.special.items()}

    def _meet(self, left: int, right: int, until: float = NEVER) -> bool:
        """Whether two adjacent tokens both come about without a merge across their border.

        Goes back in time from the finished tokens to single bytes. Two neighbours at the
        border would merge if that merge ranks before those that use them up on their own
        sides; of equal merges the one further left comes first.
        """
        left_until = right_until = until
        while True:
            rank = self.merges.get((left, right), NEVER)
            if rank < left_until and rank <= right_until and rank < until:
                return False
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.parts[right][0]
            else:
                return True

    def _stands(self, token: int) -> bool:
        """Whether a token's own text is encoded as that token alone."""
        known = self.whole.get(token)
        if known is None:
            parts = self.parts.get(token)
            known = self.whole[token] = parts is None or (
                self._stands(parts[0]) and self._stands(parts[1]) and self._meet(*parts, until=self.made[token]))
        return known

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces together: the last token of every prefix, shortest prefixes first."""
        texts = [p.encode("utf-8", "replace").decode("latin-1") for p in pieces]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(lengths + 1) - lengths - 1
        # One pass over all pieces; the character between them is in no token.
        found = np.fromiter(chain.from_iterable(self.matches.iter("\u0100".join(texts))), np.int64).reshape(-1, 2)
        ends, tokens = found[:, 0] + 1, found[:, 1]
        begins = ends - self.sizes[tokens]
        last = np.full(int(starts[-1] + lengths[-1]) + 1, UNKNOWN, np.int64)
        last[starts] = START
        depth = ends - starts[np.searchsorted(starts, ends - 1, side="right") - 1]
        order = np.argsort(depth, kind="stable")
        ends, tokens, begins = ends[order], tokens[order], begins[order]
        bounds = np.flatnonzero(np.diff(depth[order], prepend=0, append=np.iinfo(np.int64).max))
        for a, b in zip(bounds[:-1], bounds[1:]):
            before = last[begins[a:b]]
            reached = before != UNKNOWN
            pairs = (before[reached] << 32 | tokens[a:b][reached]).tolist()
            fits = np.fromiter(map(self.follows.__getitem__, pairs), bool, len(pairs))
            last[ends[a:b][reached][fits]] = tokens[a:b][reached][fits]
        # Back from the end of every piece at once; a piece is done when it is at its start.
        at, piece, steps = starts + lengths, np.arange(len(texts)), []
        while len(at):
            steps.append((piece, last[at]))
            at = at - self.sizes[last[at]]
            more = at > starts[piece]
            at, piece = at[more], piece[more]
        piece, ids = (np.concatenate(x)[::-1] for x in zip(*steps))
        packed = ids[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        stops = np.cumsum(np.bincount(piece, minlength=len(texts))) * 4
        self.known |= {p: packed[a:b] for p, a, b in zip(pieces, [0, *stops[:-1].tolist()], stops.tolist())}

    def _learn_new(self, pieces: Iterable[str]) -> None:
        """Encode the pieces that are not known yet, a bounded number of characters at a time."""
        new, chars = [], 0
        for piece in chain(pieces, [None]):
            if new and (piece is None or chars > LEARNT_CHARS):
                self._learn(new)
                new, chars = [], 0
                if len(self.follows) > CACHED_PAIRS:
                    self.follows.clear()
            if piece is not None and piece not in self.known:
                new.append(piece)
                chars += len(piece)

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text. Special tokens written out in it are pieces of their own."""
        plain = len(text.encode("utf-16-le", "replace")) == 2 * len(text)
        pieces = (self.plain if plain else self.full).findall
        parts = self.cuts.split(text) if self.cuts else [text]
        if len(parts) == 1:
            return pieces(text)
        return [p for part in parts for p in ([part] if part in self.special else pieces(part))]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        waiting, chars = [], 0
        for text in chain(texts, [None]):
            if waiting and (text is None or chars > BATCH_CHARS):
                if len(self.known) > CACHED_PIECES:
                    self.known = {p: self.known[p] for p in self.special}
                self._learn_new(set().union(*waiting))
                yield from (b"".join(map(self.known.__getitem__, cut)) for cut in waiting)
                waiting, chars = [], 0
            if text is not None:
                waiting.append(self._cut(text))
                chars += len(text)


def encoded(text: Column, model: str) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit integers (BINARY).

    ``model`` is the content of a tokenizer file. NULL texts are empty and give no ids.
    """

    patterns = piece_pattern(1 << 16), piece_pattern()

    @F.pandas_udf(T.BinaryType())
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(json.loads(model), patterns)
        for texts in batches:
            yield pd.Series(list(encoder.encode(t or "" for t in texts)), dtype=object)

    return encode(text)


def decoded(ids: Column, model: str) -> Column:
    """Text of packed token ids, special tokens included."""

    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(json.loads(model))
        for packed in batches:
            yield pd.Series([vocabulary.decode(p or b"") for p in packed], dtype=object)

    return decode(ids)


def round_trip(text: Column, model: str) -> Column:
    """(ids, decoded): packed token ids of a text column and the text decoded from them, by one
    worker that holds the vocabulary once."""
    patterns = piece_pattern(1 << 16), piece_pattern()

    @F.pandas_udf(T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]))
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(json.loads(model), patterns)
        for texts in batches:
            ids = list(encoder.encode(t or "" for t in texts))
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(encoder.decode, ids), dtype=object)})

    return there_and_back(text)


def token_digests(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document's whole text."""
    tokens = docs.select("doc_id", round_trip(F.col("text"), model).alias("trip"))
    return tokens.select(
        "doc_id", (F.length("trip.ids") / 4).cast("long").alias("n_tokens"), F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("trip.decoded").cast("binary"), 256).alias("decoded_sha256"))
