"""Stretches of a text in which the same few words repeat over and over, and texts without the repeats.

A run is a stretch of words whose smallest period is ``q`` (words ``q`` apart are equal), that spans
at least ``EXPONENT`` periods and ``SHORTEST`` words, and that no neighbouring word extends. All runs
are found exactly, in time that grows with the text's length:

1. A word of a run stands in it at least ``EXPONENT`` times, so rarer words cut a text into stretches
   that can be searched alone. Ordinary prose leaves next to nothing to search.
2. Ukkonen's algorithm builds the suffix trees of a stretch and of its reversal. The tour of a tree,
   with a table of range minima over it, gives the lowest common ancestor of two leaves in constant
   time, and with it how far two places of the text agree.
3. Every run holds a Lyndon word of its period's length that is the longest one from its place, under
   one of two orders of the words. Each place therefore gives two candidates, which are extended to
   both sides as far as the period holds.

Words are parted by ASCII white space. Odd rows: a text that is null, empty or blank has no run and an
empty collapsed text. Rows that repeat an id are searched one by one, a null id is kept, and other columns
are ignored. A very long text is searched whole: memory is some hundred bytes for each word of its stretches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPONENT, SHORTEST = 4, 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """The suffix tree of a sequence of numbers from 1 on; 0 ends it."""

    def __init__(self, sequence: Sequence[int]):
        self.text = [*sequence, 0]
        self.width = max(self.text) + 1
        self.start, self.end, self.children = self._grow()

    def _grow(self) -> tuple[list[int], list[int], dict[int, int]]:
        """First and last place of each node's edge, and the nodes by parent and first number of the edge."""
        text, width, size = self.text, self.width, len(self.text)
        start, end, link, children = [0], [0], [0], {}
        node = edge = depth = pending = 0
        for i, number in enumerate(text):
            pending += 1
            fresh = 0
            while pending:
                if not depth:
                    edge = i
                key = node * width + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(start)
                    start.append(i)
                    end.append(size)
                    link.append(0)
                    link[fresh], fresh = node if fresh else 0, 0
                else:
                    span = min(end[child], i + 1) - start[child]
                    if depth >= span:
                        node, edge, depth = child, edge + span, depth - span
                        continue
                    if text[start[child] + depth] == number:
                        depth += 1
                        link[fresh] = node if fresh else 0
                        break
                    middle = len(start)
                    start += [start[child], i]
                    end += [start[child] + depth, size]
                    link += [0, 0]
                    start[child] += depth
                    children[key] = middle
                    children[middle * width + number] = middle + 1
                    children[middle * width + text[start[child]]] = child
                    link[fresh], fresh = middle if fresh else 0, middle
                pending -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    edge = i - pending + 1
        return start, end, children

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the depth of the inner node that the tour passes before each.

        ``descending`` turns the order of the numbers round; a suffix still comes before its extensions.
        """
        keys = np.fromiter(self.children, np.int64, len(self.children))
        nodes = np.fromiter(self.children.values(), np.int64, len(keys))
        parent, number = np.divmod(keys, self.width)
        # What comes first is pushed last.
        order = np.lexsort((np.where(number > 0, number, self.width) if descending else -number, parent))
        nodes, first = nodes[order].tolist(), np.searchsorted(parent[order], np.arange(len(self.start) + 1)).tolist()
        start, end, size = self.start, self.end, len(self.text)
        suffixes, passed, stack, turned = [], [], [(0, 0)], True
        while stack:
            node, above = stack.pop()
            if turned:
                passed.append(above)
            depth = above + end[node] - start[node]
            below = nodes[first[node] : first[node + 1]]
            turned = not below
            if below:
                stack += [(child, depth) for child in below]
            else:
                suffixes.append(size - depth)
        return np.array(suffixes), np.array(passed)


class Extensions:
    """How many numbers two places of a sequence have in common from there on, in constant time."""

    def __init__(self, tree: SuffixTree):
        suffixes, passed = tree.tour()
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [passed.astype(np.int32)]
        while 2 ** len(self.least) <= len(passed):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        common = np.empty(len(a), np.int64)
        for i, least in enumerate(self.least):
            at = np.flatnonzero(level == i)
            common[at] = np.minimum(least[low[at]], least[high[at] - 2**i])
        return common


def lyndon_ends(rank: Sequence[int]) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next suffix that is smaller."""
    ends, open_places = [0] * (len(rank) - 1), []
    for i, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            ends[open_places.pop()] = i
        open_places.append(i)
    return np.array(ends)


def sequence_runs(sequence: Sequence[int], exponent: int = EXPONENT, shortest: int = SHORTEST) -> np.ndarray:
    """Start, length and period of each run of a sequence of numbers from 1 on, in this order."""
    tree, size = SuffixTree(sequence), len(sequence)
    ahead, behind = Extensions(tree), Extensions(SuffixTree(sequence[::-1]))
    other = np.empty(size + 1, np.int64)
    other[tree.tour(descending=True)[0]] = np.arange(size + 1)
    root = np.tile(np.arange(size), 2)
    end = np.concatenate([lyndon_ends(ahead.rank.tolist()), lyndon_ends(other.tolist())])
    start = root - behind(size - root, size - end)
    length = end + ahead(root, end) - start
    found = np.stack([start, length, end - root], axis=1)
    return np.unique(found[length >= np.maximum(shortest, exponent * (end - root))], axis=0)


def stretches(words: Sequence, at: int, exponent: int, shortest: int) -> Iterator[tuple[int, Sequence]]:
    """Place and words of the stretches in which every word stands at least ``exponent`` times."""
    waiting = [(at, words)]
    while waiting:
        at, words = waiting.pop()
        counts = Counter(words)
        rare = {word for word, n in counts.items() if n < exponent}
        if not rare:
            yield at, words
            continue
        cuts = np.flatnonzero(np.fromiter(map(rare.__contains__, words), bool, len(words)))
        edges = np.concatenate([[-1], cuts, [len(words)]])
        for i in np.flatnonzero(np.diff(edges) > shortest).tolist():
            low, high = int(edges[i]) + 1, int(edges[i + 1])
            waiting.append((at + low, words[low:high]))


def word_runs(words: Sequence, exponent: int = EXPONENT, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of words, by start, then period."""
    found = []
    for at, part in stretches(words, 0, exponent, shortest):
        if len(part) >= shortest:
            number = {word: i for i, word in enumerate(dict.fromkeys(part), start=1)}
            runs = sequence_runs([number[word] for word in part], exponent, shortest)
            found += [(at + start, length, period) for start, length, period in runs.tolist()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence[bytes], runs: Iterable[tuple[int, int, int]]) -> bytes:
    """The words with the first period of each run only, parted by one space."""
    kept, at = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, last)
    return b" ".join([*kept, *words[at:]])


def repeats(documents: DataFrame, exponent: int = EXPONENT, shortest: int = SHORTEST) -> DataFrame:
    """Per row of ``documents``: doc_id, the ``runs`` by start, then period, and the ``collapsed`` text."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"]:
                # White space is ASCII white space for bytes.
                words = (text.as_py() or "").encode().split()
                found = word_runs(words, exponent, shortest)
                runs.append([dict(zip(RUN.names, run, strict=True)) for run in found])
                collapsed.append(collapse(words, found).decode())
            columns = [batch["doc_id"], pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, schema)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per row: how many runs it has, its most repetitive one, and digests of all runs and of the collapsed text."""
    # A fraction is greater if its numerator times the other's denominator is; the first of equal ones stays.
    most = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return repeats(documents).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
