"""Finds stretches of text that repeat the same words over and over, and cuts them to one turn.

A run is a stretch of words with a period: words that far apart are equal, and neither
neighbour continues it. Runs are found through the squares they hold, a square being
the same words twice in a row.

The suffixes of a text are sorted, with the number of words that neighbours share (LCP).
Each boundary between neighbours parts an LCP interval in two. Two suffixes on different
sides share exactly the boundary's ``depth`` words, so if they also start ``depth`` words
apart, a square ends there and nowhere later. For each suffix of the smaller side, the
inverse suffix array tells whether the one ``depth`` words before or after it lies on the
other side. Every run has one such last square for its period. Rotating it to the left
as long as the words agree gives the whole run; squares over several turns of the same
run are merged into it.

All texts of a slice are handled together. Words of different texts never count as equal,
so no match crosses from one text to the next.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.llm.text_batches import map_texts

LEAST_WORDS = 6
LEAST_TURNS = 4


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse, by prefix doubling over the suffixes still tied.
    Each text ends in a symbol of its own."""
    order = np.argsort(symbols, kind="stable")
    place = np.empty(len(order), np.int64)
    slots, key, known = np.arange(len(order)), symbols[order], 0
    while len(slots):
        new = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        sizes = np.diff(np.append(new, len(key)))
        place[order[slots]] = np.repeat(slots[new], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        known = 2 * known or 1
        tied = order[slots]
        key = place[tied] * len(order) + place[tied + known]
        again = np.argsort(key, kind="stable")
        order[slots], key = tied[again], key[again]
    return order, place


def common_lengths(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` and ``b`` on are equal; the array never ends in a match."""
    lengths, live = np.zeros(len(a), np.int64), np.arange(len(a))
    for step in range(16):
        live = live[symbols[a[live] + step] == symbols[b[live] + step]]
        lengths[live] += 1
        if not len(live):
            return lengths
    for i in live.tolist():
        x, y, width = int(a[i]) + 16, int(b[i]) + 16, 64
        while True:
            stop = min(width, len(symbols) - max(x, y))
            differ = symbols[x:x + stop] != symbols[y:y + stop]
            first = int(differ.argmax())
            if differ[first]:
                lengths[i] = x + first - a[i]
                break
            x, y, width = x + stop, y + stop, 2 * width
    return lengths


def shared_prefixes(symbols: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """LCP of each suffix with the one before it in order. Where both are preceded by the
    same symbol, it is one less than that of the suffix one symbol earlier in the text."""
    before = order[np.maximum(place - 1, 0)]
    fresh = (symbols[before - 1] != symbols[np.arange(len(order)) - 1]) | (before == 0) | (place == 0)
    fresh[0] = True
    known = np.flatnonzero(fresh)
    length = np.zeros(len(known), np.int64)
    real = np.flatnonzero(place[known] > 0)
    length[real] = common_lengths(symbols, known[real], before[known[real]])
    carried = np.repeat(length + known, np.diff(np.append(known, len(order)))) - np.arange(len(order))
    return carried[order]


def _interval_sides(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each boundary with shared words: itself, the start of the suffixes on its left
    and the end of those on its right that share as many."""
    # Of the boundaries without shared words, those next to others are enough.
    some = np.flatnonzero((lcp > 0) | (np.append(0, lcp[:-1]) > 0) | (np.append(lcp[1:], 0) > 0))
    depths, places = lcp[some].tolist(), some.tolist()
    left, right, waiting = [0] * len(some), [len(lcp)] * len(some), []
    for k, depth in enumerate(depths):
        while waiting and depths[waiting[-1]] >= depth:
            right[waiting.pop()] = places[k]
        if waiting:
            left[k] = places[waiting[-1]]
        waiting.append(k)
    inside = lcp[some] > 0
    return some[inside], np.array(left, np.int64)[inside], np.array(right, np.int64)[inside]


def last_squares(order: np.ndarray, place: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not continue."""
    middle, left, right = _interval_sides(lcp)
    depth = lcp[middle]
    on_left = middle - left <= right - middle
    low, high = np.where(on_left, left, middle), np.where(on_left, middle, right)
    other_low, other_high = np.where(on_left, middle, left), np.where(on_left, right, middle)
    sizes = high - low
    owner = np.repeat(np.arange(len(middle)), sizes)
    suffix = order[np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]]
    starts, periods = [], []
    for sign in (1, -1):
        partner = suffix + sign * depth[owner]
        found = place[np.maximum(partner, 0)]
        hit = (partner >= 0) & (found >= other_low[owner]) & (found < other_high[owner])
        starts.append(np.minimum(suffix, partner)[hit])
        periods.append(depth[owner][hit])
    return np.concatenate(starts), np.concatenate(periods)


def merge_squares(symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) from the last squares of their periods, in text order."""
    ends = starts + 2 * periods
    by_end = np.lexsort((periods, ends))
    ends, periods = ends[by_end], periods[by_end]
    backwards, runs = symbols[::-1], [np.empty((0, 3), np.int64)]
    while len(ends):
        # The square with the shortest period of each end is the run's own; longer ones that
        # span whole turns within the run are merged into it, and the rest wait.
        first = np.flatnonzero(np.diff(ends, prepend=-1))
        end, period = ends[first], periods[first]
        length = period + common_lengths(backwards, len(symbols) - end, len(symbols) - end + period)
        runs.append(np.stack([end - length, length, period], 1))
        waiting = np.diff(np.append(first, len(ends)))
        inside = (periods % np.repeat(period, waiting) == 0) & (2 * periods <= np.repeat(length, waiting))
        ends, periods = ends[~inside], periods[~inside]
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(texts: list[list[bytes]], least_words: int = LEAST_WORDS, least_turns: float = LEAST_TURNS) -> list[np.ndarray]:
    """For each list of words, its runs as rows of start, length and period, with
    ``least_words`` words and ``least_turns`` periods at least (two or more)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = pa.array([w for words in texts for w in words], pa.large_binary()).dictionary_encode()
    known = len(words.dictionary) + 1
    text = np.repeat(np.arange(1, len(texts) + 1), sizes + 1)
    # Symbol 0 and the one after each text occur once, so no match reaches past them.
    symbols = np.append(0, text * known)
    ends = np.cumsum(sizes + 1)
    is_word = np.ones(len(symbols), bool)
    is_word[0] = is_word[ends] = False
    symbols[is_word] += words.indices.to_numpy() + 1
    order, place = sort_suffixes(symbols)
    runs = merge_squares(symbols, *last_squares(order, place, shared_prefixes(symbols, order, place)))
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_turns * runs[:, 2])]
    firsts = ends - sizes
    cuts = np.searchsorted(runs[:, 0], firsts[1:])
    return [part - [first, 0, 0] for part, first in zip(np.split(runs, cuts), firsts)]


def _one_turn(words: list[bytes], runs: np.ndarray) -> bytes:
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(w for w, drop in zip(words, np.cumsum(dropped).tolist()) if not drop)


def collapse_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
                  least_turns: float = LEAST_TURNS) -> DataFrame:
    """One row per row of ``docs``: its id, its ``runs`` by start and then period, and the
    text ``collapsed``: its words joined by spaces, without those that stand in a run
    after its first turn.

    Words are what ASCII white space parts, numbered from 0. A run has its smallest
    period, ``least_words`` words and ``least_turns`` periods at least. Runs may overlap.
    Null and empty texts have no words: no runs, and an empty collapsed text. Repeated
    rows are handled each on its own, other columns play no part, and an empty table
    gives an empty result. A worker holds one text, or a few megabytes of short ones.
    """
    if least_turns < 2:
        raise ValueError("a run holds two periods at least")

    def start() -> Callable[[list[bytes]], list]:
        def work(texts: list[bytes]) -> list:
            words = [x.split() for x in texts]
            found = find_runs(words, least_words, least_turns)
            table = np.concatenate(found)
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            fields = pa.StructArray.from_arrays([pa.array(c) for c in table.T], ["start", "length", "period"])
            kept = [_one_turn(w, r) if len(r) else b" ".join(w) for w, r in zip(words, found)]
            return [pa.ListArray.from_arrays(offsets, fields), pa.array(kept, pa.binary()).cast(pa.string())]

        return work

    return map_texts(docs, text_col, "runs array<struct<start:long,length:long,period:long>>, collapsed string", start, keep=[id_col])


def most_repeated(runs: Column) -> Column:
    """The run with the most turns; ties go to the first start, then the shortest period."""
    def further(a: Column, b: Column) -> Column:
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(ahead != 0, F.signum(ahead)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, further), F.lit(0))


def run_digests(collapsed: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``collapse_runs``: the number of runs, the most repeated one (nulls
    for none) and digests of the list of runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = collapsed.select("*", most_repeated(F.col("runs")).alias("best"))
    return best.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
