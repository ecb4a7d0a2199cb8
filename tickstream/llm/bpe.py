"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs one after the other costs a pass over the word for every merge.
Here every prefix of a word stores one number: the last token of its encoding,
which is unique. An automaton over the vocabulary lists the tokens that end at
a position; the one that can stand beside the last token of the prefix before
it is the answer, and following these tokens back from the end of the word
gives the whole encoding.

Two tokens can stand side by side if merging their joined characters leaves
both whole. That is decided from the merges that built the two sides of the
border, without running the merges again.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstream.llm.text import free_memory, limit_batches

# Stands for the end-of-word suffix inside the automaton; byte-level
# alphabets spell the line feed with another character.
WORD_END = "\n"

# Encodings of chunks, and of pieces, kept per Python worker.
CACHED_CHUNKS = 150_000
# Pairs of tokens kept with whether they can stand side by side.
CACHED_PAIRS = 300_000
# Chunks and pieces of so many characters are not kept.
LONG = 100


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class _Recent(dict):
    """A bounded store of encodings that keeps those in use.

    An encoding is kept as the bytes of its 32-bit token ids. That takes half
    the room of a list, and the encodings of a text are joined in one go.
    Entries come in two halves. When the newer one is full, the older one goes;
    what is found there before moves to the newer one.
    """

    def __init__(self, size: int) -> None:
        self.half, self.older = size // 2, {}

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.older[key]
        return found

    def make_room(self) -> None:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()


class PrefixEncoder:
    """Encoder and decoder for one tokenizer file with a byte-level BPE model."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("only plain BPE models without dropout are supported")
        if model.get("continuing_subword_prefix"):
            raise ValueError("continuing subword prefixes are not supported")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.decoder = library.decoder
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        added = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.tokens = {i: t for t, i in {**self.ids, **added}.items()}
        self.added = added
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(longest_first) + ")") if added else None
        # All tables share one string for each token, and one tuple for each merge.
        own = {t: t for t in self.ids}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model.pop("merges"))
        pairs = [(own[a], own[b]) for a, b in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.halves = {own[pair[0] + pair[1]]: pair for pair in reversed(pairs)}
        self.borders: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.beside: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if token not in self.halves or self._first_merge(*self.halves[token]) == self.halves[token]:
                self.automaton.add_word(self._spelled(token), (len(self._spelled(token)), self.ids[token]))
        self.automaton.make_automaton()
        self.chunks, self.pieces = _Recent(CACHED_CHUNKS), _Recent(CACHED_CHUNKS)

    def _spelled(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix):
            return token[: -len(self.suffix)] + WORD_END
        return token

    def _border(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that lie at one end of ``token`` while it is built, from
        one symbol up, each with the rank of the merge that takes it up."""
        found = self.borders.get((token, side))
        if found is None:
            found, piece, rank = [], token, math.inf
            while True:
                found.append((piece, rank))
                if piece not in self.halves:
                    break
                rank = self.ranks[self.halves[piece]]
                piece = self.halves[piece][side]
            found.reverse()
            self.borders[token, side] = found
        return found

    def _first_merge(self, left: str, right: str) -> tuple[str, str] | None:
        """The first merge across the border of two tokens, or None."""
        a, b = self._border(left, 1), self._border(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.ranks.get((x, y), math.inf)
            # Of equal merges the leftmost comes first.
            if rank < x_until and rank <= y_until:
                return x, y
            if x_until == y_until == math.inf:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _can_follow(self, left: int, right: int) -> bool:
        if len(self.beside) > CACHED_PAIRS:
            self.beside.clear()
        found = self._first_merge(self.tokens[left], self.tokens[right]) is None
        self.beside[left << 32 | right] = found
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one pre-tokenized piece, spelled in the byte alphabet."""
        spelled = piece + WORD_END if self.suffix else piece
        # The last token of every prefix and where it starts; the empty prefix has none.
        last: list[int | None] = [None] * (len(spelled) + 1)
        start = [0] * (len(spelled) + 1)
        beside = self.beside
        for end, (length, token) in self.automaton.iter(spelled):
            end += 1
            if last[end] is None:
                before = end - length
                if before:
                    left = last[before]
                    if left is None:
                        continue
                    fits = beside.get(left << 32 | token)
                    if fits is None:
                        fits = self._can_follow(left, token)
                    if not fits:
                        continue
                last[end], start[end] = token, before
        ids, at = [], len(spelled)
        while at:
            ids.append(last[at])
            at = start[at]
        return ids[::-1]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The encoding of each piece; what is not in the store is encoded once."""
        known = self.pieces
        known.make_room()
        older = known.older
        new = [piece for piece in dict.fromkeys(pieces) if piece not in known and piece not in older]
        for piece in new:
            known[piece] = _packed(self.encode_piece(piece))
        found = list(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) >= LONG:
                del known[piece]
        return found

    def _encode_plain(self, text: str) -> bytes:
        """Token ids of a text without added tokens."""
        plain = self.normalizer.normalize_str(text) if self.normalizer else text
        return b"".join(self._encode_pieces([piece for piece, _ in self.splitter.pre_tokenize_str(plain)]))

    def _encode_all(self, chunks: list[str]) -> list[bytes]:
        """Token ids of chunks that white space separates, split into pieces in one go."""
        joined = " ".join(chunks)
        if joined.split() != chunks:  # other white space in a chunk, which would move the borders
            found = {chunk: self._encode_plain(chunk) for chunk in chunks if chunk.split() != [chunk]}
            rest = [chunk for chunk in chunks if chunk not in found]
            found.update(zip(rest, self._encode_all(rest)))
            return [found[chunk] for chunk in chunks]
        plain = self.normalizer.normalize_str(joined) if self.normalizer else joined
        ends = list(itertools.accumulate(len(part) + 1 for part in plain.split(" ")))
        if len(ends) != len(chunks):  # the normalizer itself makes or drops white space
            return [self._encode_plain(chunk) for chunk in chunks]
        cut = self.splitter.pre_tokenize_str(plain)
        pieces = self._encode_pieces([piece for piece, _ in cut])
        begins = [begin for _, (begin, _) in cut]
        firsts = np.searchsorted(begins, [0, *ends]).tolist()
        return [pieces[a] if b - a == 1 else b"".join(pieces[a:b]) for a, b in itertools.pairwise(firsts)]

    def _encode_chunk(self, chunk: str) -> bytes:
        parts = self.added_pattern.split(chunk) if self.added_pattern else [chunk]
        return b"".join(
            _packed([self.added[part]]) if part in self.added else self._encode_plain(part) for part in parts if part
        )

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null.

        Models that mark word ends drop white space, so their texts are
        encoded chunk by chunk and repeated chunks only once.
        """
        if not text:
            return np.empty(0, np.int32)
        if not self.suffix:
            return np.frombuffer(self._encode_chunk(text), np.int32)
        if self.added_pattern and self.added_pattern.search(text):
            encode = lambda new: [self._encode_chunk(chunk) for chunk in new]
        else:
            encode = self._encode_all
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        known = self.chunks
        known.make_room()
        known[""] = b""
        older = known.older
        new = [chunk for chunk in dict.fromkeys(chunks) if chunk not in known and chunk not in older]
        if new:
            known.update(zip(new, encode(new)))
        ids = np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32)
        for chunk in new:
            if len(chunk) >= LONG:
                del known[chunk]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of token ids, special tokens included."""
        spelled = list(map(self.tokens.__getitem__, ids.tolist()))
        return self.decoder.decode(spelled) if self.decoder else " ".join(spelled)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> PrefixEncoder:
    encoder = PrefixEncoder(definition)
    free_memory()  # the parsed file takes more than the encoder
    return encoder


def _values(texts: pa.Array) -> Iterator[str | None]:
    """The texts one by one, so that only one is held as a Python string."""
    return (text.as_py() for text in texts)


def _lists(rows: Iterable[np.ndarray]) -> pa.Array:
    """An Arrow array of lists, with the token ids of each text."""
    rows = list(rows)
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *rows]))


class BpeCodec:
    """Column functions ``encode`` and ``decode`` for the tokenizer file at a path.

    The driver reads the file once and broadcasts its text, a few megabytes
    whatever the data; every Python worker builds its own automaton from it.
    Null and empty texts give an empty array, a null or empty array an empty
    text.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        limit_batches(spark)
        with open(tokenizer_file, encoding="utf-8") as file:
            definition = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _lists(map(_encoder(definition.value).encode, _values(texts)))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            decode = _encoder(definition.value).decode
            return pa.array((decode(np.array(x.as_py() or [], np.int32)) for x in ids), pa.string())

        @F.arrow_udf("token_ids array<int>, decoded_text string")
        def roundtrip(texts: pa.Array) -> pa.Array:
            encoder = _encoder(definition.value)
            ids = [encoder.encode(text) for text in _values(texts)]
            decoded = pa.array(map(encoder.decode, ids), pa.string())
            return pa.StructArray.from_arrays([_lists(ids), decoded], ["token_ids", "decoded_text"])

        self._encode, self._decode, self._roundtrip = encode, decode, roundtrip

    def encode(self, text: Column) -> Column:
        return self._encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)

    def roundtrip(self, text: Column) -> Column:
        """A struct of ``token_ids`` and, decoded from these again, ``decoded_text``.

        One worker does both, so a task holds one automaton, not two.
        """
        return self._roundtrip(F.coalesce(text, F.lit("")))


def tokenize(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and, decoded from these again, ``decoded_text``."""
    codec = BpeCodec(docs.sparkSession, tokenizer_file)
    coded = docs.withColumn("_coded", codec.roundtrip(F.col(text)))
    parts = {name: F.col(f"_coded.{name}") for name in ("token_ids", "decoded_text")}
    return coded.withColumns(parts).drop("_coded")
