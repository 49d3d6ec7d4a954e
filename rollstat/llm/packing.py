"""Pack token pieces into as few training sequences of fixed length as possible."""

from __future__ import annotations

import functools
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollstat.llm.common import map_batches, python_ready, stored
from rollstat.llm.words import spaced_words

LARGE_SHARE = 8   # lengths over 1/8 of a sequence are planned, shorter ones fill the gaps
KNOWN_WORDS = 600_000
KNOWN_CHARS = 30_000_000
TOGETHER_CHARS = 1_000_000
GROUPS = 512      # groups of equally many large pieces; a group counts as its longest length


class ByteBpe:
    """Token ids of texts by the tokenizers library, remembered by word.

    New words are encoded together as one text.  A word without spaces inside
    has only the one before it, so each token that begins with a space begins a word.
    """

    SPACE = "Ġ"  # as byte-level vocabularies spell it

    def __init__(self, vocabulary_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.forget()
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[number for token, number in vocabulary.items() if token.startswith(self.SPACE)]] = True

    def encode(self, text: str) -> np.ndarray:
        encoded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, dtype="<u4")

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space; forget all others when there are too many."""
        if len(self.known) > KNOWN_WORDS or self.chars > KNOWN_CHARS:
            self.forget()
        new = words.difference(self.known)
        self.chars += sum(map(len, new))
        apart = [word for word in new if " " in word or word[-1:].isspace()]
        encoded = self.tokenizer.encode_batch_fast([" " + word for word in apart], add_special_tokens=False)
        for word, own in zip(apart, encoded, strict=True):
            self.known[word] = np.array(own.ids, dtype="<u4").tobytes()
        if plain := list(new.difference(apart)):
            ids = self.encode(" " + " ".join(plain))
            starts, packed = (4 * np.flatnonzero(self.opens_word[ids])).tolist(), ids.tobytes()
            for word, start, end in zip(plain, starts, [*starts[1:], len(packed)], strict=True):
                self.known[word] = packed[start:end]

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text, little-endian unsigned 32-bit."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(spaced_words(text or ""))
            size += len(text or "")
            if size > TOGETHER_CHARS:
                yield from self._joined(waiting)
                waiting, size = [], 0
        yield from self._joined(waiting)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        firsts = [words.pop(0) for words in texts]
        self._learn(set().union(*texts))
        for first, later in zip(firsts, texts, strict=True):
            yield self.encode(first).tobytes() + b"".join(map(self.known.__getitem__, later))


@functools.lru_cache(maxsize=2)
def load_tokenizer(vocabulary_file: str) -> ByteBpe:
    return ByteBpe(vocabulary_file)


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but the first, which takes the rest."""
    first = (length - 1) % capacity + 1
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(documents: DataFrame, vocabulary_file: str, end_id: int, capacity: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows ``(id_column, piece, start, length, token_ids)`` of every document's ids and a closing ``end_id``.

    Only documents longer than ``capacity`` are cut.  ``token_ids`` is binary,
    little-endian unsigned 32-bit integers.  Null and empty texts give one piece
    that holds ``end_id`` alone; null ids stay null and repeated rows repeat.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary_file)
        for batch in batches:
            source, piece, start, length, ids = [], [], [], [], []
            for row, packed in enumerate(tokenizer.ids(text.as_py() for text in batch.column(1))):
                packed += end
                for number, (begin, size) in enumerate(piece_bounds(len(packed) // 4, capacity)):
                    source.append(row)
                    piece.append(number)
                    start.append(begin)
                    length.append(size)
                    ids.append(packed[4 * begin:4 * (begin + size)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                [id_column, "piece", "start", "length", "token_ids"])
        tokenizer.forget()

    rows = documents.select(id_column, text_column)
    return map_batches(rows, cut, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, "
                                "piece int, start bigint, length bigint, token_ids binary")


class SequencePlan:
    """Sequences for a histogram of piece lengths.

    Equal sequences are kept as one entry ``(fill, copies)``, where fill lists
    ``(length, times)``; the plan's size follows the number of different
    lengths, not the number of pieces.
    """

    def __init__(self, histogram: dict[int, int], capacity: int, groups: int = GROUPS, fullest: bool = True) -> None:
        self.capacity, self.fullest = capacity, fullest
        self.by_space: dict[int, list] = defaultdict(list)  # free tokens -> [(fill, copies)]
        large = {size: n for size, n in histogram.items() if size > capacity // LARGE_SHARE}
        self._place_large(large, groups)
        for size in sorted(histogram.keys() - large.keys(), reverse=True):
            self._fill_best(size, histogram[size])

    def _add(self, fill: tuple, copies: int) -> None:
        if copies:
            self.by_space[self.capacity - sum(size * times for size, times in fill)].append((fill, copies))

    def _place_large(self, large: dict[int, int], groups: int) -> None:
        # Linear grouping: cut the sorted pieces into groups of equally many and round up within each.
        share = max(1, -(-sum(large.values()) // groups))
        members: dict[int, deque] = defaultdict(deque)  # rounded length -> its real lengths and counts
        run: list[tuple[int, int]] = []
        room = share
        for size in sorted(large, reverse=True):
            left = large[size]
            while left:
                taken = min(left, room)
                run.append((size, taken))
                left, room = left - taken, room - taken
                if not room:
                    members[run[0][0]].extend(run)
                    run, room = [], share
        if run:
            members[run[0][0]].extend(run)
        counts = {size: sum(n for _, n in runs) for size, runs in members.items()}
        while counts:
            pattern = Counter(self._configuration(counts))
            copies = min(counts[size] // times for size, times in pattern.items())
            for size, times in pattern.items():
                counts[size] -= copies * times
                if not counts[size]:
                    del counts[size]
            self._substitute([members[size] for size in pattern.elements()], copies)

    def _configuration(self, counts: dict[int, int]) -> list[int]:
        """The longest length left, and others to go with it.

        These are either the fewest that fill the sequence best, or again and
        again the longest that fits.
        """
        longest = max(counts)
        space = self.capacity - longest
        if not self.fullest:
            chosen, left = [], Counter(counts)
            space = self.capacity
            while fitting := [size for size, n in left.items() if n and size <= space]:
                chosen.append(max(fitting))
                left[chosen[-1]] -= 1
                space -= chosen[-1]
            return chosen
        sizes = np.array([size for size in counts if size <= space], dtype=np.int64)
        sums = [np.zeros(space + 1, dtype=bool)]
        sums[0][0] = True
        while len(sizes) and not sums[-1][space]:
            more = np.zeros(space + 1, dtype=bool)
            for size in sizes:
                more[size:] |= sums[-1][:space + 1 - size]
            if not more.any():
                break
            sums.append(more)
        total, number = max((int(np.flatnonzero(reached)[-1]), -k) for k, reached in enumerate(sums))
        chosen, left = [longest], Counter(counts)
        left[longest] -= 1
        for k in range(-number, 0, -1):
            size = next(int(size) for size in sizes if size <= total and sums[k - 1][total - size])
            total -= size
            if left[size]:
                chosen.append(size)
                left[size] -= 1
        return chosen

    def _substitute(self, slots: list[deque], copies: int) -> None:
        """Put real lengths in the places of a configuration, in runs of equal sequences."""
        taken = [deque() for _ in slots]
        for runs, own in zip(slots, taken, strict=True):
            need = copies
            while need:
                size, n = runs.popleft()
                own.append((size, min(n, need)))
                if n > need:
                    runs.appendleft((size, n - need))
                need -= min(n, need)
        while copies:
            same = min(own[0][1] for own in taken)
            self._add(tuple((own[0][0], 1) for own in taken), same)
            copies -= same
            for own in taken:
                size, n = own.popleft()
                if n > same:
                    own.appendleft((size, n - same))

    def _fill_best(self, size: int, n: int) -> None:
        """Put ``n`` short pieces where the least space is left that holds them."""
        while n:
            space = min((free for free, bins in self.by_space.items() if free >= size and bins), default=None)
            fill, copies = self.by_space[space].pop() if space is not None else ((), n)
            times = (self.capacity if space is None else space) // size
            full = min(copies, n // times)
            self._add((*fill, (size, times)), full)
            n -= full * times
            if full < copies and n:
                self._add((*fill, (size, n)), 1)
                full, n = full + 1, 0
            if fill:
                self._add(fill, copies - full)

    def n_sequences(self) -> int:
        return sum(copies for bins in self.by_space.values() for _, copies in bins)

    def places(self) -> pd.DataFrame:
        """Where the pieces of each length go, by their rank among pieces of that length.

        From rank ``first`` on, each sequence from ``sequence`` on takes ``times``
        pieces in a row, beginning at ``offset``.
        """
        rows, ranks, sequence = [], Counter(), 0
        for bins in self.by_space.values():
            for fill, copies in bins:
                offset = 0
                for size, times in fill:
                    rows.append((size, ranks[size], times, sequence, offset))
                    ranks[size] += copies * times
                    offset += size * times
                sequence += copies
        return pd.DataFrame(rows, columns=["length", "first", "times", "sequence", "offset"]) \
            .sort_values(["length", "first"], ignore_index=True)


def best_plan(histogram: dict[int, int], capacity: int) -> SequencePlan:
    """The plan with the fewest sequences, over both ways to build configurations and several numbers of groups."""
    plans = (SequencePlan(histogram, capacity, groups, fullest)
             for groups in (GROUPS, 8 * GROUPS, 64 * GROUPS) for fullest in (True, False))
    return min(plans, key=SequencePlan.n_sequences)


def pack(pieces: DataFrame, capacity: int = 1024, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, in as few sequences as the plan finds.

    The driver sees a histogram of at most ``capacity`` lengths.  Each piece then
    finds its place by its rank among the pieces of its length; ranks are
    counted per slice of the input, so that a length shared by very many pieces
    is numbered by many tasks.  Pieces whose length is null, below 1 or above
    ``capacity`` get nulls.  Columns that already have the new names are replaced.
    """
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*(F.col(f"`{name}`") for name in kept)).alias("piece"),
                                F.col(length_column).cast("long").alias("length"),
                                F.spark_partition_id().alias("slice"),
                                F.monotonically_increasing_id().alias("row")), "pieces")
    fits = F.col("length").between(1, capacity)
    counts = rows.where(fits).groupBy("slice", "length").agg(F.count("*").alias("n"))
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = best_plan(histogram, capacity).places()
    length, first, times, sequence, offset = (places[name].to_numpy(np.int64) for name in places.columns)
    keys = length << 48 | first

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, size.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64), side="right") - 1
        copy, turn = np.divmod(rank.to_numpy(np.int64) - first[at], times[at])
        return pd.DataFrame({"sequence_id": sequence[at] + copy, "offset": offset[at] + turn * length[at]})

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("slice", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = rows.where(fits).withColumn(
        "rank", F.row_number().over(Window.partitionBy("slice", "length").orderBy("row")) - 1)
    placed = ranked.join(bases, ["slice", "length"]).select(
        "piece.*", place("length", F.col("base") + F.col("rank")).alias("place")).select(
        *(F.col(f"`{name}`") for name in kept), "place.sequence_id", "place.offset")
    misfits = rows.where(~fits | F.col("length").isNull()).select(
        "piece.*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    return placed.unionByName(misfits)
