"""A language model of three words with interpolated modified Kneser-Ney smoothing.

Counting and storage use the same form: sorted arrays of keys with their
counts, cut into slices by hash. Every task sorts and counts what it reads and
sends each slice its part; one task per slice merges the parts and writes the
slice to the shared folder. Workers map the slices into memory and look words,
pairs and triples up by binary search, so no worker ever holds the model as a
whole, and texts are scored where they are read, without a shuffle.

A word's number is its place in the sorted vocabulary, so pairs of numbers
stand for pairs of words without collisions beyond those of 64-bit hashes. A
triple lies in the slice of its first two words, its history: each history has
a stretch of the numbers of the words after it, in order. Nearly every pair of
words is also a history, so both share one array of keys; only pairs that end
a text have keys of their own.

Only triples are counted in the texts. A pair counts as often as different
words stand before it, and a word likewise, as the smoothing asks for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.arrays import read_array, write_array
from tickstream.llm.text import limit_batches, word_hashes
from tickstream.session import scratch_path

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
SPREAD = np.uint64(0x9E3779B97F4A7C15)
LEAST_SLICES = 64
SLICE_TOKENS = 4_000_000
CHUNK_TOKENS = 1_000_000  # tokens worked on at once
UNKNOWN = np.int64(-1)
LOW = np.uint64(0xFFFFFFFF)

HELD_TRIPLES = 2_000_000  # distinct triples that a task holds before it sends them on

PART = "slice long, keys binary, counts binary"


def _slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return ((keys * SPREAD) >> np.uint64(65 - slices.bit_length())).astype(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, tokens, tokens per row) for parts of a batch; every text ends with END."""
    words = batch.column("words")
    values = words.values.to_numpy().view(np.uint64)
    offsets = words.offsets.to_numpy()
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_TOKENS, side="right")) - 1)
        ends = offsets[first + 1 : last + 1] - offsets[first]
        yield first, np.insert(values[offsets[first] : offsets[last]], ends, END), np.diff(offsets[first : last + 1]) + 1
        first = last


def _merged(keys: np.ndarray, counts: np.ndarray, *carried: np.ndarray, kind: str = "stable") -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the sums of their counts, and what goes with each key."""
    order = np.argsort(keys, kind=kind)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sums = np.add.reduceat(counts, starts, dtype=counts.dtype) if len(starts) else counts
    return keys[starts], sums, *(c[order[starts]] for c in carried)


def _packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.int64(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _parts(slices: int, keys: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """(slice, keys, columns) as bytes, for every slice that has keys."""
    own = _slice_of(keys, slices)
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.arange(slices + 1))
    keys, columns = keys[order], [c[order] for c in columns]
    return [(i, _steps(keys[a:b]), *(_planes(c[a:b]) for c in columns)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def _count_words(docs: DataFrame, slices: int) -> DataFrame:
    """Sorted words and their counts, per task and slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            for _, tokens, _ in _chunks(batch):
                new = np.unique(tokens, return_counts=True)
                held = _merged(*map(np.concatenate, zip(held, new)))
                if len(held[0]) > SLICE_TOKENS:
                    yield parts(*held)
                    held = held[0][:0], held[1][:0]
        yield parts(*held)

    def parts(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return _packed(_parts(slices, keys, counts.astype(np.uint32)), ["slice", "keys", "counts"])

    return docs.mapInArrow(count, PART)


def _count_triples(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Histories, the words after them and their counts, per task and slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint64), np.empty(0, np.uint32)
        held = none
        for batch in batches:
            for _, tokens, lengths in _chunks(batch):
                different, place = np.unique(tokens, return_inverse=True)
                numbers = model.word_numbers(different)[place]
                _, pairs, histories = _pairs(numbers, lengths, numbers[-1])  # every chunk ends with END
                words = numbers.astype(np.uint32)
                new = _merged(_mixed(histories, words), np.ones(len(words), np.uint32), histories, words, kind="quicksort")
                held = _merged(*map(np.concatenate, zip(held, new))) if len(held[0]) else new
                if len(held[0]) > HELD_TRIPLES:
                    yield parts(*held)
                    held = none
        yield parts(*held)

    def parts(_: np.ndarray, counts: np.ndarray, histories: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(histories)  # neighbours that are alike take less room in the shuffle
        rows = _parts(model.slices, histories[order], words[order], counts[order])
        return _packed(rows, ["slice", "keys", "words", "counts"])

    return docs.mapInArrow(count, "slice long, keys binary, words binary, counts binary")


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers, compressed: all first bytes, then all second bytes and so on, so that the many high zeros lie together."""
    planes = numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _steps(keys: np.ndarray) -> bytes:
    """Keys as the steps from one to the next, which are small where keys are in order."""
    return _planes(np.diff(keys, prepend=keys.dtype.type(0)))


def _plain(packed: bytes, dtype: type, columns: int = 1) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    width = np.dtype(dtype).itemsize * columns
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).ravel().view(dtype)


def _gathered(table: pa.Table, column: str, dtype: type, columns: int = 1) -> np.ndarray:
    return np.concatenate([_plain(x, dtype, columns) for x in table[column].to_pylist()])


def _gathered_keys(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.cumsum(_plain(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()])


def _write_counts(uri: str, counts: np.ndarray) -> None:
    """Store counts as single bytes; the few from 255 on stand in a second array, with their places."""
    counts = counts.ravel()
    write_array(uri, np.minimum(counts, 255).astype(np.uint8))
    large = np.flatnonzero(counts >= 255)
    if len(large):
        write_array(f"{uri}-large", np.concatenate([large, counts[large]]).astype(np.uint64))


def _read_counts(uri: str, rows: np.ndarray, columns: int = 1) -> np.ndarray:
    found = read_array(uri, "u1").reshape(-1, columns)[rows].astype(np.int64)
    at, column = np.nonzero(found == 255)
    if len(at):
        places, counts = read_array(f"{uri}-large", "u8").reshape(2, -1)
        found[at, column] = counts[np.searchsorted(places, (rows[at] * columns + column).astype(np.uint64))]
    return found


@dataclass(frozen=True)
class TrigramModel:
    """A stored model: its folder and the few numbers that all lookups need."""

    path: str
    slices: int
    offsets: np.ndarray  # number of the first word of each vocabulary slice
    tokens: int  # training tokens
    pairs: int  # distinct word pairs
    discounts: np.ndarray  # of words by 0, 1, 2, 3 or more words before them; the same of pairs; of triples by count
    spare: float  # probability mass that the word discounts free

    @property
    def words(self) -> int:
        return int(self.offsets[-1])

    def _slices(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        own = _slice_of(keys, self.slices).astype(np.min_scalar_type(self.slices))
        order = np.argsort(keys)
        order = order[np.argsort(own[order], kind="stable")]
        cuts = np.searchsorted(own[order], np.arange(self.slices + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                yield i, order[a:b]

    def _find(self, kind: str, i: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = read_array(f"{self.path}/{kind}-keys/{i}", "u8")
        if not len(known):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return at, known[at] == keys

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Places of words in the vocabulary, or UNKNOWN."""
        found = np.full(len(hashes), UNKNOWN)
        for i, rows in self._slices(hashes):
            at, known = self._find("words", i, hashes[rows])
            found[rows] = np.where(known, self.offsets[i] + at, UNKNOWN)
        return found

    def word_table(self, kind: str, numbers: np.ndarray, columns: int) -> np.ndarray:
        """Stored counts of words given by number; zeros for unknown ones."""
        found = np.zeros((len(numbers), columns), np.int64)
        order = np.argsort(numbers)
        cuts = np.searchsorted(numbers[order], self.offsets)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                rows = order[a:b]
                found[rows] = _read_counts(f"{self.path}/{kind}/{i}", numbers[rows] - self.offsets[i], columns)
        return found

    def longer_counts(
        self, pairs: np.ndarray, histories: np.ndarray, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the pair and of the triple that end at each word of texts in a row.

        With each triple's count come those of its history: words after it
        with count 1, 2 and more; their total. A word's history is the pair
        that ends before it, so one search finds both; only the histories of
        the words at ``starts``, the first of each text, are looked up apart.
        """
        size = len(pairs)
        of_pairs, of_triples = np.zeros(size, np.int64), np.zeros((size, 5), np.int64)
        keys = np.concatenate([pairs, histories[starts]])
        after = np.concatenate([np.arange(1, size + 1), starts])  # the word whose history a key is
        after[np.append(starts[1:], size) - 1] = -1
        for i, rows in self._slices(keys):
            at, known = self._find("histories", i, keys[rows])
            own = known & (rows < size)
            of_pairs[rows[own]] = _read_counts(f"{self.path}/histories-pairs/{i}", at[own])[:, 0]
            ending = rows[~known & (rows < size)]
            place, found = self._find("endings", i, keys[ending])
            of_pairs[ending[found]] = _read_counts(f"{self.path}/endings-pairs/{i}", place[found])[:, 0]
            known &= after[rows] >= 0
            rows, at = after[rows[known]], at[known]
            if len(rows):
                begins = read_array(f"{self.path}/histories-starts/{i}", "u4")
                low, high = begins[at].astype(np.int64), begins[at + 1].astype(np.int64)
                once, twice, total = _read_counts(f"{self.path}/histories/{i}", at, 3).T
                of_triples[rows, 1:] = np.stack([once, twice, high - low - once - twice, total], axis=1)
                at, known = _search(read_array(f"{self.path}/followers/{i}", "u4"), low, high, words[rows])
                of_triples[rows[known], 0] = _read_counts(f"{self.path}/followers-counts/{i}", at[known])[:, 0]
        return of_pairs, of_triples


def _search(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in its own stretch, from low to before high, and whether it stands there.

    Every stretch is in order and has at least one value.
    """
    place, last = low.copy(), high - 1
    left = np.flatnonzero(place < last)
    while len(left):
        middle = (place[left] + last[left]) >> 1
        less = values[middle] < wanted[left]
        place[left[less]] = middle[less] + 1
        last[left[~less]] = middle[~less]
        left = left[place[left] < last[left]]
    return place, values[place] == wanted


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key of two numbers below 2**32."""
    return (first.astype(np.uint64) << np.uint64(32)) | (second.astype(np.uint64) & LOW)


def _mixed(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each triple."""
    keys = (histories ^ (histories >> np.uint64(31))) * SPREAD
    keys = (keys ^ (keys >> np.uint64(29))) + words.astype(np.uint64) * END
    return (keys ^ (keys >> np.uint64(32))) * SPREAD


def _pairs(numbers: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word before each word, keys of both, and keys of the two words before; END stands before a text."""
    starts = np.cumsum(lengths) - lengths
    before = np.roll(numbers, 1)
    before[starts] = end
    pairs = _joined(before, numbers)
    histories = np.roll(pairs, 1)
    histories[starts] = _joined(end, end)
    return before, pairs, histories


def _followers(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each stretch of counts: how many are 1, 2 and more, and their total."""
    sums = [np.add.reduceat(x.astype(np.int64), starts) for x in (counts == 1, counts == 2, counts > 2, counts)]
    return np.stack(sums, axis=1)


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more.

    From how many entries have counts 1 to 4; where small data lack some, one
    half, one and one and a half.
    """
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, 0, [0, 1, 2, 3])


def _histogram(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def _summed(histograms: pa.ChunkedArray, size: int = 4) -> list[int]:
    return np.sum([[0] * size, *(x for x in histograms.to_pylist() if x)], axis=0).tolist()


def train(texts: DataFrame, path: str | None = None) -> TrigramModel:
    """Count word triples over all rows of ``texts`` (its column ``words``) and store the model.

    ``words`` has one hash for each word, as from ``word_hashes``. ``path``
    defaults to a new folder in the shared scratch area; it is the model, so
    it must stay while the model is in use.
    """
    path = path or scratch_path(texts.sparkSession, "trigrams")
    texts = texts.select("words")
    size = texts.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    slices = max(LEAST_SLICES, 1 << max(0, size // SLICE_TOKENS).bit_length())

    def store_words(part: pa.Table) -> pa.Table:
        i = part["slice"][0].as_py()
        keys, counts = _merged(_gathered_keys(part), _gathered(part, "counts", np.uint32).astype(np.int64))
        write_array(f"{path}/words-keys/{i}", keys)
        _write_counts(f"{path}/words-counts/{i}", counts)
        return pa.table({"slice": [i], "entries": [len(keys)], "total": [int(counts.sum())]})

    words = _count_words(texts, slices).groupBy("slice")
    rows = words.applyInArrow(store_words, "slice long, entries long, total long").toPandas()
    entries = np.zeros(slices, np.int64)
    entries[rows["slice"].to_numpy(dtype=np.int64)] = rows["entries"]
    offsets = np.r_[0, np.cumsum(entries)]
    tokens = int(rows["total"].sum())
    bare = TrigramModel(path, slices, offsets, tokens, 0, np.zeros((3, 4)), 1.0)
    if not tokens:
        return bare
    if offsets[-1] > LOW:
        raise ValueError(f"{offsets[-1]} different words; a key of two words has room for {LOW}")

    def store_triples(part: pa.Table) -> pa.Table:
        i = part["slice"][0].as_py()
        histories, words, counts = _gathered_keys(part), _gathered(part, "words", np.uint32), _gathered(part, "counts", np.uint32)
        known, places = np.unique(histories, return_inverse=True)
        keys, counts = _merged(_joined(places, words), counts.astype(np.int64), kind="quicksort")
        places = keys >> np.uint64(32)
        write_array(f"{path}/histories-keys/{i}", known)
        starts = np.searchsorted(places, np.arange(len(known) + 1, dtype=np.uint64))
        write_array(f"{path}/histories-starts/{i}", starts.astype(np.uint32))
        _write_counts(f"{path}/histories/{i}", _followers(counts, starts[:-1])[:, [0, 1, 3]])
        write_array(f"{path}/followers/{i}", keys.astype(np.uint32))
        _write_counts(f"{path}/followers-counts/{i}", counts)
        # How many of this slice's histories lead to each pair.
        pairs, before = np.unique(_joined(known[places.astype(np.int64)] & LOW, keys & LOW), return_counts=True)
        rows = _parts(slices, pairs, before.astype(np.uint32))
        own = [_histogram(counts)] + [None] * (len(rows) - 1)
        packed = pa.Table.from_batches([_packed(rows, ["slice", "keys", "counts"])])
        return packed.append_column("histogram", pa.array(own, pa.list_(pa.int64())))

    def store_pairs(part: pa.Table) -> pa.Table:
        i = part["slice"][0].as_py()
        keys, counts = _merged(_gathered_keys(part), _gathered(part, "counts", np.uint32).astype(np.int64))
        histories = read_array(f"{path}/histories-keys/{i}", "u8")
        shared = np.isin(keys, histories, assume_unique=True)
        of_histories = np.zeros(len(histories), np.int64)
        of_histories[np.searchsorted(histories, keys[shared])] = counts[shared]
        _write_counts(f"{path}/histories-pairs/{i}", of_histories)
        write_array(f"{path}/endings-keys/{i}", keys[~shared])
        _write_counts(f"{path}/endings-pairs/{i}", counts[~shared])
        # What this slice adds to each word: contexts before it; pairs after it with count 1, 2 and more; their total.
        after, contexts = np.unique(keys & LOW, return_counts=True)
        before, starts = np.unique(keys >> np.uint64(32), return_index=True)
        numbers = np.concatenate([after, before]).astype(np.int64)
        added = np.zeros((len(numbers), 5), np.uint32)
        added[: len(after), 0] = contexts
        added[len(after) :, 1:] = _followers(counts, starts)
        order = np.argsort(numbers, kind="stable")
        numbers, added = numbers[order], added[order]
        cuts = np.searchsorted(numbers, offsets)
        histogram = _summed(part["histogram"]) + _histogram(counts)  # of triples and of pairs
        found = [
            (j, _planes(numbers[a:b].astype(np.uint32)), _planes(added[a:b]), histogram if first else None)
            for first, (j, (a, b)) in zip([True] + [False] * slices, ((j, ab) for j, ab in enumerate(zip(cuts, cuts[1:])) if ab[1] > ab[0]))
        ]
        return pa.table(
            {
                "slice": pa.array([x[0] for x in found], pa.int64()),
                "numbers": pa.array([x[1] for x in found], pa.binary()),
                "added": pa.array([x[2] for x in found], pa.binary()),
                "histogram": pa.array([x[3] for x in found], pa.list_(pa.int64())),
            }
        )

    def store_tables(part: pa.Table) -> pa.Table:
        i = part["slice"][0].as_py()
        table = np.zeros((int(offsets[i + 1] - offsets[i]), 5), np.int64)
        at = _gathered(part, "numbers", np.uint32).astype(np.int64) - offsets[i]
        np.add.at(table, at, _gathered(part, "added", np.uint32, 5).reshape(-1, 5))
        _write_counts(f"{path}/contexts/{i}", table)
        longer = _summed(part["histogram"], 8)
        words = _histogram(table[:, 0]) + [int((table[:, 0] > 2).sum()), int(table[:, 0].sum())]
        return pa.table({"longer": [longer], "words": [words]})

    stats = (
        _count_triples(texts, bare)
        .groupBy("slice")
        .applyInArrow(store_triples, f"{PART}, histogram array<long>")
        .groupBy("slice")
        .applyInArrow(store_pairs, "slice long, numbers binary, added binary, histogram array<long>")
        .groupBy("slice")
        .applyInArrow(store_tables, "longer array<long>, words array<long>")
        .toPandas()
    )
    longer, of_words = (np.sum(np.vstack(stats[c].to_list()), axis=0) for c in ("longer", "words"))
    discounts = np.stack([_discounts(*of_words[:4]), _discounts(*longer[4:]), _discounts(*longer[:4])])
    distinct = int(of_words[5])
    spare = float(discounts[0, 1:] @ [of_words[0], of_words[1], of_words[4]]) / distinct
    return TrigramModel(path, slices, offsets, tokens, distinct, discounts, spare)


def _smoothed(counts: np.ndarray, followers: np.ndarray, discounts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of words after a context; what the discounts free is dealt by the chances after a shorter one."""
    total = followers[:, 3]
    chance = counts - discounts[np.minimum(counts, 3)] + (followers[:, :3] @ discounts[1:]) * shorter
    return np.where(total > 0, chance / np.maximum(total, 1), shorter)


def score(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """``docs`` with the log10 probability of each text, from its column ``words``.

    Replaces ``words`` by ``n_tokens`` (with the end of the text), ``n_known``
    (tokens seen in training), ``base_score`` (each token alone, 0.1 added to
    every count) and ``score`` (the model). Unknown words share one place in
    the vocabulary. Without training texts every token has probability 1.
    """
    kept = [f for f in docs.schema.fields if f.name != "words"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        places = model.words + 1
        for batch in batches:
            results = [np.zeros((0, 4))]
            for _, tokens, lengths in _chunks(batch):
                # Every different word is looked up once; ``place`` leads from a token to its word.
                words, place = np.unique(tokens, return_inverse=True)
                words = model.word_numbers(words)
                numbers = words[place]
                starts = np.cumsum(lengths) - lengths
                count = model.word_table("words-counts", words, 1)[:, 0]
                base = np.log10((count + 0.1) / (model.tokens + 0.1 * places))[place]
                if model.tokens:
                    _, pairs, histories = _pairs(numbers, lengths, numbers[-1])
                    contexts = model.word_table("contexts", words, 5)
                    own = contexts[place, 0]
                    before = np.roll(place, 1)
                    before[starts] = place[-1]  # END stands before a text
                    of_words, of_pairs, of_triples = model.discounts
                    word = (own - of_words[np.minimum(own, 3)]) / model.pairs + model.spare / places
                    both, triples = model.longer_counts(pairs, histories, numbers, starts)
                    chance = _smoothed(both, contexts[before, 1:], of_pairs, word)
                    chance = _smoothed(triples[:, 0], triples[:, 1:], of_triples, chance)
                else:
                    chance = np.ones(len(tokens))
                columns = [numbers >= 0, base, np.log10(chance)]
                sums = [np.add.reduceat(c.astype(float), starts) for c in columns]
                results.append(np.stack([lengths, *sums], axis=1))
            n, known, base, own = np.concatenate(results).T
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(own)]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "n_tokens", "n_known", "base_score", "score"])

    schema = docs.drop("words").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``words``: one hash for each word of the text, none for null."""
    limit_batches(docs.sparkSession)
    return docs.withColumn("words", word_hashes(F.col(text)))
