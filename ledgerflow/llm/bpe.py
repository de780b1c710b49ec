"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

1. One aggregation counts the words of all documents: a space and what follows up to the next.
2. The most frequent ones of ordinary length are encoded once and compiled into a minimal acyclic automaton:
   words that end alike share the states of their ends. Each edge holds how many words come
   before it, so that the sum along a word's path is its number, and the number leads to its
   ids. The automaton is one flat file in the cluster's shared folder, which Spark hands to
   every machine; the workers there map the same copy into memory.
3. The encoding pass looks words up in that file and merges those it lacks by the tokenizer's
   own merge ranks, exactly, in time near-linear in their length. Decoding goes from the ids
   back to bytes and text.

Odd rows: a null or empty text has no tokens and decodes to an empty text. Rows that repeat an
id are encoded one by one. Without documents the lexicon is empty.
"""

from __future__ import annotations

import hashlib
import heapq
import io
import json
import os
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored
from ledgerflow.session import fresh_store

TOKENIZER = "byte_bpe_50k.json"
#: How many of the most frequent words the lexicon holds.
LEXICON_WORDS = 50_000
#: Longer words, in bytes, stay out of it and are merged where they occur.
LEXICON_BYTES = 128
#: Entries of a worker's own caches before they start anew.
CACHE_WORDS = 400_000
#: Words up to this many bytes are merged by scanning them, longer ones through a heap.
SHORT = 64
#: Characters of text whose words are looked up together.
TOGETHER = 1_000_000
#: The rank of pairs that never merge.
NONE = 1 << 64
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


class Vocabulary:
    """A tokenizer file's ids, merge ranks and special tokens, in terms of bytes."""

    def __init__(self, text: str):
        spec = json.loads(text)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ids = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.letter = [0] * 256
        for letter, b in letters.items():
            self.letter[b] = ids[letter]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << 32 | ids[right]] = rank << 32 | ids[left + right]

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: the pair of lowest rank merges first, the leftmost of equals."""
        ids = [self.letter[b] for b in word]
        if len(ids) > SHORT:
            return self._merge_long(ids)
        ranks = [self.merges.get(a << 32 | b, NONE) for a, b in pairwise(ids)]
        while ranks and (best := min(ranks)) != NONE:
            i = ranks.index(best)
            ids[i] = merged = best & 0xFFFFFFFF
            del ids[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = self.merges.get(merged << 32 | ids[i + 1], NONE)
            if i:
                ranks[i - 1] = self.merges.get(ids[i - 1] << 32 | merged, NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ready: list[tuple[int, int, int]] = []

        def offer(i: int, j: int) -> None:
            pair = ids[i] << 32 | ids[j]
            if (rank := self.merges.get(pair, NONE)) != NONE:
                heapq.heappush(ready, (rank, i, pair))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while ready:
            rank, i, pair = heapq.heappop(ready)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or ids[i] << 32 | ids[j] != pair:
                continue
            ids[i], ids[j] = rank & 0xFFFFFFFF, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                offer(i, k)
            if before[i] >= 0:
                offer(before[i], i)
        return [i for i in ids if i >= 0]


def compile_lexicon(words: Iterable[tuple[bytes, list[int]]]) -> np.ndarray:
    """A lexicon as one flat array: sizes, edges, states and outputs."""
    entries = sorted(words)
    root: dict = {"final": False, "edges": {}}
    known: dict[tuple, dict] = {}

    def settled(state: dict) -> dict:
        """The state already made that accepts the same ends, or this one."""
        key = (state["final"], *((label, id(to)) for label, to in state["edges"].items()))
        return known.setdefault(key, state)

    path, last = [root], b""
    for word, _ in [*entries, (b"", [])]:
        same = len(os.path.commonprefix([word, last]))
        for depth in range(len(last), same, -1):
            path[depth - 1]["edges"][last[depth - 1]] = settled(path.pop())
        for b in word[same:]:
            path[-1]["edges"][b] = new = {"final": False, "edges": {}}
            path.append(new)
        path[-1]["final"] |= bool(word)
        last = word

    states, place = [], {}
    todo = [root]
    while todo:
        state = todo.pop()
        if id(state) not in place:
            place[id(state)] = len(states)
            states.append(state)
            todo += state["edges"].values()
    held: dict[int, int] = {}

    def words_below(state: dict) -> int:
        if id(state) not in held:
            held[id(state)] = state["final"] + sum(map(words_below, state["edges"].values()))
        return held[id(state)]

    edges = []
    for number, state in enumerate(states):
        passed = int(state["final"])
        for label, below in sorted(state["edges"].items()):
            edges.append((number << 8 | label, place[id(below)], passed))
            passed += words_below(below)
    keys, to, skip = np.array(edges, np.uint32).reshape(-1, 3).T
    final = [state["final"] for state in states]
    starts = np.cumsum([0, *(len(ids) for _, ids in entries)])
    outputs = np.array([i for _, ids in entries for i in ids])
    parts = [keys, to, skip, final, starts, outputs]
    return np.concatenate([[len(parts)], [len(part) for part in parts], *parts]).astype(np.uint32)


class Lexicon:
    """A compiled lexicon, looked up where it lies."""

    def __init__(self, data: np.ndarray):
        sizes = data[1 : data[0] + 1].astype(int)
        self.keys, self.to, self.skip, self.final, self.starts, self.outputs = np.split(data[data[0] + 1 :], np.cumsum(sizes)[:-1])

    def __call__(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None for those that the lexicon lacks."""
        size = np.array([len(word) for word in words], np.int64)
        letters, start = np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size
        state, number = np.zeros((2, len(words)), np.int64)
        alive, depth = np.flatnonzero(size * len(self.keys)), 0
        while len(alive):
            key = state[alive] << 8 | letters[start[alive] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key.astype(np.uint32)), len(self.keys) - 1)
            known = self.keys[edge] == key
            state[alive] = np.where(known, self.to[edge], 0)
            number[alive] += self.skip[edge]
            depth += 1
            alive = alive[known & (size[alive] > depth)]
        found = self.final[state] > 0
        ids = self.outputs.tobytes()
        return [
            ids[4 * self.starts[i] : 4 * self.starts[i + 1]] if ok else None for i, ok in zip(number.tolist(), found.tolist(), strict=True)
        ]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Coder:
    """Encodes texts to ids, as little-endian 32-bit numbers, and decodes them."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.split = regex.compile(SPLIT).findall
        self.space_after_space = regex.compile(r"\p{White_Space} ").search
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        #: Ids of the words met so far, without the space before them, and of the split's parts.
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _split_up(self, text: str) -> bytes:
        found = []
        for part in [text] if text[:1] == " " and text[1:].isalpha() else self.split(text):
            if part not in self.parts:
                self.parts[part] = _packed(self.vocabulary.merge(part.encode()))
            found.append(self.parts[part])
        return b"".join(found)

    def _learn(self, words: set[str]) -> None:
        """Looks up the words not met yet, and merges those that the lexicon lacks."""
        if len(self.words) > CACHE_WORDS or len(self.parts) > CACHE_WORDS:
            self.words, self.parts = {}, {}
        new = list(words - self.words.keys())
        for word, ids in zip(new, self.lexicon([f" {word}".encode() for word in new]), strict=True):
            self.words[word] = self._split_up(f" {word}") if ids is None else ids

    def _plain(self, text: str) -> bytes:
        """A space that follows none always starts a word; where spaces meet, the split decides."""
        if self.space_after_space(text):
            return self._split_up(text)
        first, *words = text.split(" ")
        return self._split_up(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the words of neighbouring texts are looked up together."""
        found, at = [], 0
        while at < len(texts):
            words, parts, size = set(), [], 0
            while at < len(texts) and size < TOGETHER:
                parts.append(self.special.split(texts[at]) if self.special else [texts[at]])
                for part in parts[-1][::2]:
                    words.update(part.split(" "))
                size += len(texts[at])
                at += 1
            self._learn(words)
            for text in parts:
                ids = [_packed([self.vocabulary.special[x]]) if i % 2 else self._plain(x) for i, x in enumerate(text)]
                found.append(b"".join(ids))
        return found

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.vocabulary.bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def frequent_words(documents: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """Frequent words of up to ``LEXICON_BYTES`` that follow a space, in all documents: ``most`` at the most.

    Counts are rounded down to 8 binary digits, which leaves few different ones however large the corpus. They tell
    from which count on the words are few enough, so only words of the answer reach the driver. Words that occur
    once are no help in a lexicon."""
    words = documents.select(F.explode(F.slice(F.split("text", " "), 2, 2**31 - 1)).alias("word")).where("word != ''")
    words = words.where(F.octet_length("word") <= LEXICON_BYTES)
    spare = F.greatest(F.length(F.bin("count")) - 8, F.lit(0))
    level = F.call_function("shiftleft", F.call_function("shiftright", F.col("count"), spare), spare)
    counted = stored(words.groupBy("word").count().where("count > 1").select("word", level.alias("level")), "word-counts")
    least, total = None, 0
    for row in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return [] if least is None else [row["word"] for row in counted.where(F.col("level") >= least).select("word").collect()]


def _shared_file(spark: SparkSession, data: bytes, name: str) -> str:
    """Writes ``data`` below the cluster's shared folder, hands it to all machines, returns its name there."""
    name = f"{name}-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{fresh_store(spark, 'files')}/{name}")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = system.create(path)
    out.write(data)
    out.close()
    spark.sparkContext.addFile(system.makeQualified(path).toString())
    return name


def round_trip(documents: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> DataFrame:
    """Per document: its ``ids`` as little-endian 32-bit numbers, and the text ``decoded`` from them."""
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    vocabulary = Vocabulary(spec)
    split = regex.compile(SPLIT).findall
    lexicon = compile_lexicon(
        (f" {word}".encode(), [i for part in split(f" {word}") for i in vocabulary.merge(part.encode())])
        for word in frequent_words(documents, most)
    )
    file = io.BytesIO()
    np.save(file, lexicon)
    name, shared = _shared_file(spark, file.getvalue(), "lexicon"), spark.sparkContext.broadcast(spec)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(Vocabulary(shared.value), Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")))
        for batch in batches:
            ids = coder.encode([text or "" for text in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": [coder.decode(x) for x in ids]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(coded, "doc_id long, ids binary, decoded string")


def token_digests(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens per document, and digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return digests(round_trip(read(spark, base, "documents", "doc_id", "text"), tokenizer))


def digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token counts and digests of the documents given."""
    return digests(round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
