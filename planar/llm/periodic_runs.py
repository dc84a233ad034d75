"""Stretches of a text that repeat one phrase over and over, such as looping output or boilerplate.

A run is a stretch of words in which words q apart are the same, with q the smallest such
number; it is at least four phrases and six words long and cannot be made longer.

Runs are found by internal pattern matching. Take a run of period q and the largest power
of two L that is at most q. Some block of L words at a multiple of L lies in the run, and
the same L words occur again q words later, in the window that starts L words after the
block. All occurrences of a block in such a window are equally spaced, so the first two
and their number give every one. They are looked up for all blocks at once: suffixes that
start with the block stand together in suffix order, and a wavelet tree over that order
tells which of them comes next in the text. Each distance is a candidate period, and the
run around it reaches as far as the words q apart agree.

A word in a run occurs at least four times in its text, so only stretches of such words
take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from planar.llm.range_successor import SuffixOrder, WaveletTree
from planar.llm.textbatch import SPACES, SpanHasher, Texts, mix, pieces

MIN_PHRASES = 4
MIN_WORDS = 6


def _candidates(suffixes: SuffixOrder, tree: WaveletTree, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of 2^level words and distances from ``2^level`` to twice as far at which they occur again."""
    length, n = 1 << level, len(suffixes.order)
    blocks = np.arange(0, n - length + 1, length)
    low = suffixes.names[level][blocks]
    sizes = np.zeros(n, dtype=np.int64)
    sizes[np.cumsum(suffixes.sizes[level]) - suffixes.sizes[level]] = suffixes.sizes[level]
    blocks, low, high = (a[sizes[low] > 1] for a in (blocks, low, low + sizes[low]))
    before = tree.count_below(low, high, blocks + length)
    found = tree.count_below(low, high, blocks + 2 * length) - before
    blocks, low, high, before, found = (a[found > 0] for a in (blocks, low, high, before, found))
    first = tree.smallest(low, high, before)
    distance, apart = first - blocks, np.zeros(len(blocks), dtype=np.int64)
    many = np.flatnonzero(found > 1)
    apart[many] = tree.smallest(low[many], high[many], before[many] + 1) - first[many]
    # A block that overlaps itself has a shorter period. Distances within the stretch that keeps it are no smallest periods.
    reach = apart[many] + suffixes.common(blocks[many], blocks[many] + apart[many]) - length
    skipped = np.clip((reach - distance[many]) // apart[many] + 1, 0, found[many])
    distance[many] += skipped * apart[many]
    found[many] -= skipped
    nth = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return np.repeat(blocks, found), np.repeat(distance, found) + nth * np.repeat(apart, found)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence of numbers, by start and period."""
    none = np.zeros((0, 3), dtype=np.int64)
    if len(symbols) < MIN_WORDS:
        return none
    suffixes = SuffixOrder(symbols)
    tree = WaveletTree(suffixes.order)
    runs = [none]
    for level in range(len(suffixes.names) - 1):
        blocks, periods = _candidates(suffixes, tree, level)
        start = blocks - suffixes.common(blocks, blocks + periods, back=True)
        end = blocks + periods + suffixes.common(blocks, blocks + periods)
        long = end - start >= np.maximum(MIN_WORDS, MIN_PHRASES * periods)
        runs.append(np.unique(np.stack([start, end, periods], axis=1)[long], axis=0))
    # A run is also found by multiples of its period, with the same start and end.
    found = np.unique(np.concatenate(runs), axis=0)
    smallest = np.ones(len(found), dtype=bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_of_words(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Runs within each text, from a number for every word that also tells texts apart."""
    codes = pd.factorize(words)[0]
    frequent = np.bincount(codes, minlength=1)[codes] >= MIN_PHRASES
    begins = np.append(True, (row[1:] != row[:-1]) | (frequent[1:] != frequent[:-1]))[:len(words)]
    stretch = np.cumsum(begins) - 1
    place = np.flatnonzero(frequent & (np.bincount(stretch, minlength=1)[stretch] >= MIN_WORDS))
    # Put a symbol of its own between neighbouring stretches, so that no run crosses from one to the next.
    gaps = np.flatnonzero(np.diff(stretch[place])) + 1
    symbols = np.insert(codes[place], gaps, len(codes) + np.arange(len(gaps)))
    place = np.insert(place, gaps, -1)
    runs = find_runs(symbols)
    length = runs[:, 1] - runs[:, 0]
    first = place[runs[:, 0]]
    return np.stack([first, first + length, runs[:, 2]], axis=1)


def _kept_text(texts: Texts, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text joined by single spaces."""
    starts, ends, row = starts[kept], ends[kept], row[kept]
    followed = np.append(row[1:] == row[:-1], False)[:len(row)]
    data = np.append(texts.data, np.uint8(0x20))
    data[ends[followed]] = 0x20
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends + followed] -= 1
    inside = np.cumsum(edges[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(inside)])[texts.starts].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        texts = Texts(piece.column("text"))
        starts, ends = texts.runs(SPACES)
        row = texts.row_of(starts)
        words = mix(SpanHasher(texts.data)(starts, ends) + row.astype(np.uint64))
        runs = _runs_of_words(words, row)
        dropped = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 1], -1)
        kept = np.cumsum(dropped)[:-1] == 0
        n_words = np.bincount(row, minlength=len(texts))
        run_row = row[runs[:, 0]]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(run_row, minlength=len(texts)))]).astype(np.int32)
        first = np.cumsum(n_words) - n_words
        parts = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - first[run_row]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], names=["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(n_words), pa.ListArray.from_arrays(offsets, parts), _kept_text(texts, starts, ends, row, kept)],
            names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and its words with only the first phrase of each run left.

    Returns doc_id, ``n_words``, ``runs`` (start and length in words, period; by start, then
    period) and ``collapsed``, the words that are left joined by one space. Words are
    separated by spaces and the control characters tab to carriage return. A null, empty
    or blank text has no words and no runs, and collapses to an empty text. Repeated rows
    are handled each, other columns are ignored, and an empty table gives an empty result.
    Texts are worked on whole, in memory, some 2 MB at a time or one by one if longer.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
