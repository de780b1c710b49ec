"""Operators on texts against plain versions and exact round trips. All texts are made up for the tests."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, decontaminate, jaccard, licences, pii, toxicity

SCHEMA = "doc_id long, text string, gram string, n int"
ODD = [(1, None, "x", 1), (2, "", None, None), (3, " \n ", "x", 1), (None, "word", "y", 2), (4, "one two", "y", 2), (4, "one two", "y", 2)]


def brute_components(docs, width, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall("[^\x20\x09-\x0d]+", text.lower())
        size = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_equal_brute_force(spark, width, percent):
    r = random.Random(width)
    texts = [[r.choice("abcdefghijklmnop") * r.randint(1, 3) for _ in range(r.choice([2, 12, 60, 150]))] for _ in range(20)]
    texts += [[w if r.random() > 0.02 else "new" for w in r.choice(texts)] for _ in range(100)]
    docs = [(i, " ".join(words)) for i, words in enumerate(texts)]
    got = jaccard.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), width, percent, common=3).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == brute_components(docs, width, percent)


def test_jaccard_groups_of_odd_and_no_rows(spark):
    got = jaccard.similar_groups(spark.createDataFrame(ODD, SCHEMA)).collect()
    named = sorted((x.doc_id, x.n_shingles, x.component_id) for x in got if x.doc_id is not None)
    assert named == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4)]
    assert [(x.n_shingles, x.component_id) for x in got if x.doc_id is None] == [(1, None)]
    assert jaccard.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_emails_equal_the_plain_pattern():
    r = random.Random(5)
    for _ in range(3000):
        text = "".join(r.choice(["a", "b.", "@", "@c.d", ".", "-", "1", " "]) for _ in range(r.randint(0, 14)))
        assert [x[1:] for x in pii.identifiers(text) if x[0] == 0] == [m.span() for m in EMAIL.finditer(text)]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("mail john (at) example dot com now", ["email"]),
        ("call plus one two three four five six seven eight nine", ["phone"]),
        ("４１１１ １１１１ １１１１ １１１１", ["card"]),
        ("10 dot 0 dot 0 dot 1", ["ip"]),
        ("we met at the dot on the map", []),
        ("look at the dot in the middle", []),
        ("call plus 44 20 7946 0958", ["phone"]),
        ("jane at example dot nl", ["email"]),
        (None, []),
    ],
)
def test_disguised_identifiers(text, found):
    base, spans = pii.find(text)
    assert base == []
    assert [pii.KINDS[kind] for kind, *_ in spans] == found


@pytest.mark.parametrize(
    "text", ["a (at) b", "a [@] b", "a at b dot com", "a {dot} b", "a < . > b", "a dot b", "plus 4", "plus four", "seven", "a\u200bb", "a\u00adb"]
)
def test_every_disguise_leaves_a_trace(text):
    assert pii.DISGUISE.search(text) and pii.TRACE.search(text)


def test_personal_data_in_very_long_texts():
    """Made-up addresses and runs of spaces, so long that work growing with their square would never end."""
    addresses = " ".join(f"a{i}@b.com" for i in range(50_000))
    base, spans = pii.find(f"one{' ' * 500_000}{addresses} jane at example dot org")
    assert len(base) == 50_000 and len(spans) == 50_001
    assert pii.find("( dot " * 100_000) == ([], [])


def test_masks_and_odd_rows(spark):
    assert pii.mask("to a@b.co, +1 (555) 010-9999") == "to [EMAIL], [PHONE]"
    assert pii.scan(spark.createDataFrame(ODD, SCHEMA)).where("spans != ''").count() == 0


def test_bpe_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    r, library = random.Random(2), Tokenizer.from_file(path)
    letters = [*"aé \n\t'slt13½.!—😀漢　\x85\x1c", "<|endoftext|>", " the", "ing", "  "]
    docs = [(i, "".join(r.choice(letters) for _ in range(r.randint(0, 30)))) for i in range(600)]
    docs += [(1000, "ab" * 5000), (1001, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {x.doc_id: x for x in bpe.round_trip(frame, path, most=50).collect()}
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(got[doc_id].ids), "<u4").tolist() == ids
        assert got[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("most", [0, 5, 40, 1000])
def test_lexicon_takes_the_most_frequent_words(spark, most):
    counts = {f"w{i}": 1 + 2000 // (i + 1) for i in range(300)}
    texts = [(i, " " + " ".join([word] * count)) for i, (word, count) in enumerate(counts.items())]
    found = bpe.frequent_words(spark.createDataFrame([*texts, (-1, None), (-2, "")], "doc_id long, text string"), most)
    assert len(found) == len(set(found)) <= most
    if found:
        left_out = [0, *(count for word, count in counts.items() if word not in found)]
        # Counts are compared by their first 8 binary digits.
        assert min(counts[word] for word in found) * 129 >= max(left_out) * 128
        assert len(found) >= min(most, len(counts)) * 0.8
    assert bool(found) == (most > 0)


def test_bpe_of_repeated_long_words(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)
    text = f"see {'漢字' * 1000} and {'ab' * 2000}"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    got = bpe.round_trip(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"), path).collect()
    assert [np.frombuffer(bytes(x.ids), "<u4").tolist() for x in got] == [ids, ids]


def test_toxicity_is_learnt_from_parts_of_words():
    r = random.Random(4)
    clean = [" ".join(r.choice(["river", "stone", "cloud", "lamp"]) for _ in range(30)) for _ in range(120)]
    texts = clean + [f"{text} grumbl{r.choice(['er', 'ing', 'ed'])}" for text in clean]
    weights = toxicity.fit(texts, np.repeat([0, 1], 120))
    scores = toxicity.score_texts(["river stone", "stone grumbly lamp", ""], weights)
    assert scores[0] < 0.5 < scores[1] and 0 <= scores[2] <= 1


def test_leaks_survive_replaced_words(spark):
    r = random.Random(1)
    item = [f"w{r.randint(0, 500)}" for _ in range(30)]
    leak = [w if i not in (7, 19) else "other" for i, w in enumerate(item)]
    docs = [(1, " ".join(["x", *leak, "y"]), "", 1), (2, " ".join(item[:12]), "", 1), *ODD]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "a b")], "item_id long, text string")
    got = decontaminate.leaks(spark.createDataFrame(docs, SCHEMA), items).collect()
    assert [(x.doc_id, x.item_id, x.start_word, x.n_same) for x in got] == [(1, 7, 1, 28)]


def test_leaks_of_parts_and_of_short_items(spark):
    r = random.Random(3)
    item = [f"w{r.randint(0, 5000)}" for _ in range(59)]
    brief = item[:20]
    texts = [["x", *item[:45], "y"], item[30:], [*brief[:10], "added", *brief[10:]], [*"see one two three now".split()], ["one", "two"]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(brief)), (9, "One, two, three!")], "item_id long, text string")
    got = {(x.doc_id, x.item_id): (x.start_word, x.n_same) for x in decontaminate.leaks(docs, items).collect()}
    assert got == {(0, 7): (1, 45), (0, 8): (1, 20), (1, 7): (-30, 29), (2, 7): (0, 20), (2, 8): (0, 20), (3, 9): (1, 3)}


def test_licences_in_other_spellings(spark):
    texts = ["Some text\nReleased under the MIT Licence!\nmore", "Copyright 2020 A. Person\n\n" + "\n".join(licences.TEXTS["ISC"]), "under the bridge"]
    docs = [(i + 10, text, "", 1) for i, text in enumerate(texts)]
    got = licences.licences(spark.createDataFrame(docs + ODD, SCHEMA)).collect()
    assert sorted((x.doc_id, x.licence) for x in got) == [(10, "MIT"), (11, "ISC")]


def test_whole_licences(spark):
    whole = {file.stem: file.read_text() for file in licences.FILES.glob("*.txt")}
    assert whole.keys() == {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"}
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        text = "\n\n".join(licences.TEXTS[name]).replace("THE COPYRIGHT HOLDERS AND", "A. PERSON AND").replace("2. Re", "* Re")
        whole[name] = "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n" + textwrap.fill(text, 70, replace_whitespace=False)
    docs = spark.createDataFrame(list(enumerate(whole.values())), "doc_id long, text string")
    got = {(x.doc_id, x.licence) for x in licences.licences(docs).where("array_contains(parts, 'text')").collect()}
    assert got == set(enumerate(whole))
    assert licences.licences(docs).count() == len(whole)


def test_licences_do_not_depend_on_line_breaks(spark):
    whole = {file.stem: file.read_text() for file in licences.FILES.glob("*.txt")}
    texts = [(name, re.sub(r"(?<!\n)\n(?!\s*\n)\s*", " ", text)) for name, text in whole.items()]
    texts += [("MIT", f"{notice} {' '.join(licences.TEXTS['MIT'])}") for notice in ("Copyright (c) 2020 A. Person", "(c) 2020 A. Person. All rights reserved.")]
    texts.append((None, "Copyright (c) 2020 A. Person. All rights reserved."))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {x.doc_id: x.licence for x in licences.licences(docs).where("array_contains(parts, 'text')").collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts) if name}
    assert licences.licences(spark.createDataFrame([], SCHEMA)).count() == 0
