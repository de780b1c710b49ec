"""Repeated runs, clusters and the secret ledger against plain versions. All texts and keys are made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from ledgerflow.llm import clusters, repeats, secret_scan

SCHEMA = "doc_id long, text string, start string, found int"


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    r = random.Random(3)
    for _ in range(1500):
        words = [r.choice("ab"[: r.randint(1, 2)] + "cd"[: r.randint(0, 2)]) for _ in range(r.randint(0, 12))]
        words = words * r.randint(1, 6) + [r.choice("abc") for _ in range(r.randint(0, 9))]
        words += words[-r.randint(1, 7) :] * r.randint(0, 7)
        assert repeats.word_runs(words) == plain_runs(words)


def test_collapsed_texts_and_odd_rows(spark):
    rows = [
        (1, "a b\ta b a  b a b c", "x", 1), (2, None, "x", 1), (3, " \n", None, None), (4, "é\x85é one", "x", 1), (4, "é\x85é one", "x", 1),
        (None, "no " * 6, "x", 1), (5, "ho " * 30_000 + "end", "x", 1),
    ]
    got = {(x.doc_id, x.collapsed): [tuple(run) for run in x.runs] for x in repeats.repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        (1, "a b c"): [(0, 8, 2)], (2, ""): [], (3, ""): [], (4, "é\x85é one"): [], (None, "no"): [(0, 6, 1)], (5, "ho end"): [(0, 30_000, 1)],
    }
    assert repeats.repeat_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_name_the_most_repetitive_run(spark):
    text = "x y x y x y x y x z a a a a a a b b b b b b"
    runs = plain_runs(text.split())
    start, length, period = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0]))
    rows = [(1, text, "", 1), (2, None, "", 1)]
    got = {x.doc_id: x for x in repeats.repeat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    assert tuple(got[1])[1:6] == (3, start, length, period, 1000 * length // period) == (3, 10, 6, 1, 6000)
    assert got[1].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"x y z a b").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2]) == (2, 0, None, None, None, None, empty, empty)


def plain_clusters(rows, width, count, rounds):
    points = {i: [int(64 * x // 1) for x in row] for i, row in rows if row is not None and len(row) == width and None not in row and all(abs(x) < 1e5 for x in row)}
    ids = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]
    centroids = [points[i] for i in ids]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for point in points.values():
            members.setdefault(nearest(point)[1], []).append(point)
        for k, group in members.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group, strict=True)]
    return {i: nearest(point)[::-1] for i, point in points.items()}, centroids


@pytest.mark.parametrize("n", [0, 3, 400])
def test_clusters_equal_plain_ones(spark, n):
    r = random.Random(n)
    rows = [(i, [r.gauss(i % 7, 0.6) for _ in range(12)]) for i in range(n)]
    rows += [(n + 1 + i, list(row)) for i, (_, row) in enumerate(rows[:40])]
    rows += [(-1, None), (-2, [1.0]), (-3, [None] * 12), (-4, [float("nan")] * 12), (-5, [float("inf")] + [0.0] * 11), (-6, [1e300] + [0.0] * 11)]
    frame = spark.createDataFrame([(i, row, 0) for i, row in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    table, centroids = clusters.clusters(frame, width=12, count=6)
    want, want_centroids = plain_clusters(rows, 12, 6, 3)
    assert {x.vec_id: (x.cluster, x.distance) for x in table.collect()} == want
    assert centroids.tolist() == want_centroids


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_secrets(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def test_secrets_equal_the_plain_patterns(spark, tmp_path):
    r = random.Random(8)
    parts = ["token", "Secret", "API_key", "=", ": ", '"', "=", "abcdefgh", "x1", "😀é", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef" * 2, "f", " ", "\n"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(800)]
    rows = [(i, text, "", 1) for i, text in enumerate(texts)]
    got = secret_scan.scan(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "ledger")).collect()
    assert {x.doc_id: [tuple(span) for span in x.found if span.rule < 3] for x in got} == {i: plain_secrets(text) for i, text in enumerate(texts)}


def test_secrets_are_counted_by_their_rule(spark, tmp_path):
    digits = "0123456789abcdef" * 2
    texts = [f"token={digits}", f"{digits} AKIA{'B' * 12} {digits}", None, f"AKIA{'C' * 12} secret: abcdefgh"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = secret_scan.secrets(spark, str(tmp_path), str(tmp_path / "ledger")).collect()
    want = {i: [sum(rule == k for _, rule, _ in plain_secrets(text or "")) for k in range(3)] for i, text in enumerate(texts)}
    assert {x.doc_id: [x.n_assign, x.n_access, x.n_hex] for x in got} == want


def test_later_scans_read_only_what_is_new(spark, tmp_path):
    ledger, key = str(tmp_path / "ledger"), "AKIA" + "B" * 12
    first = [(1, key, "", 1), (2, key, "", 1), (3, None, "", 1), (None, "", None, None), (1, "old " + key, "", 1)]

    def scanned(rows, rules):
        found = secret_scan.scan(spark.createDataFrame(rows, SCHEMA), ledger, rules).collect()
        entries = spark.read.parquet(f"{ledger}/scanned").collect()
        return sorted((x.doc_id or 0, len(x.found)) for x in found), sorted(len(x.versions) for x in entries)

    assert scanned(first, secret_scan.BASE) == ([(0, 0), (1, 1), (1, 1), (2, 1), (3, 0)], [3, 3, 3])
    # Only the text that is new is entered, and only the rule that is new.
    assert scanned([*first, (4, "more", "", 1)], secret_scan.BASE)[1] == [3, 3, 3, 3]
    extra = (*secret_scan.BASE, secret_scan.Rule("word", "more"))
    assert scanned([(4, "more", "", 1), (5, key, "", 1)], extra) == ([(4, 1), (5, 1)], [1, 1, 3, 3, 3, 3])
    assert scanned([], extra)[0] == []


def test_secrets_in_very_long_texts(spark, tmp_path):
    text = "é" * 5000 + (" token=abcdefgh" * 20_000)
    got = secret_scan.scan(spark.createDataFrame([(1, text, "", 1)], SCHEMA), str(tmp_path / "ledger")).first()
    assert [tuple(span) for span in got.found] == plain_secrets(text)
