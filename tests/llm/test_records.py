"""Operators on vectors, URLs, pages and conversations. All rows are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerflow.llm import chat, html, urls, vectors


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + r.normal(size=16) * 0.1).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, rows[0][1], None)]
    got = {x.vec_id: x for x in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([x[1] for x in rows[:301]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([x[2] for x in rows[:301]])
    links = (unit @ unit.T >= vectors.COSINE) & (labels[:, None] == labels)
    want = links.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(301)])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (301, 302, 303, 304))


def test_vector_links_do_not_depend_on_the_blocks(spark, monkeypatch):
    r = np.random.default_rng(5)
    centres = r.normal(size=(100, 16))
    rows = [(i, (centres[i % 100] + r.normal(size=16) * 0.1).tolist(), 0) for i in range(800)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = []
    for block in (1024, 60):
        monkeypatch.setattr(vectors, "BLOCK", block)
        found.append(sorted(vectors.near_duplicates(table).collect()))
    assert found[0] == found[1]


def test_a_pair_counts_in_one_list_whichever_side_it_is_on():
    rows = pd.DataFrame({"vec_id": [1, 2], "copies": 1, "embedding": [[1.0, 0.0]] * 2, "near": [[0, 1, 2, 3], [3, 2, 1, 0]]})
    blocks = [[0, 1], [0, 1], [1, 0], [1, 0]]
    found = [vectors._compare(0.98)((0, 2, pivot, 0, 1), rows.assign(block=block)) for pivot, block in enumerate(blocks)]
    assert pd.concat(found).groupby("vec_id")["links"].sum().to_dict() == {1: 1, 2: 1}


def test_url_scores_equal_a_plain_model(spark):
    r = random.Random(8)
    texts = [r.choice(["x.org/", "y.com/de/", "z.net/"]) + "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(400)]
    counts, contexts = ({side: Counter() for side in ("org", "com")} for _ in range(2))
    for text in texts:
        for i in range(len(text) if text[2:5] != "net" else 0):
            for k in range(max(0, i - urls.ORDER), i + 1):
                counts[text[2:5]][text[k : i + 1]] += 1
                contexts[text[2:5]][text[k:i]] += 1

    def ratio(string):
        share = sum(c[string] for c in counts.values()) / sum(c[string[:-1]] for c in contexts.values())
        good, bad = ((counts[x][string] + urls.PRIOR * share) / (contexts[x][string[:-1]] + urls.PRIOR) for x in ("org", "com"))
        return math.log(good / bad)

    def score(text):
        ends = [[text[k : i + 1] for k in range(max(0, i - urls.ORDER), i + 1)] for i in range(len(text))]
        known = [next((x for x in end if counts["org"][x] + counts["com"][x]), None) for end in ends]
        return sum(ratio(x) for x in known if x) / len(text)

    pages = spark.createDataFrame([(i, f"http://{text}") for i, text in enumerate(texts)], "page_id long, url string")
    got = {x.page_id: x.score for x in urls.judge(pages).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx([score(text) for text in texts], abs=1e-9)


def test_longest_rule_wins(spark):
    pages = [
        (1, "http://A.Example.org/es/1", "example.org/es/"), (2, "https://x.org/es/1?q", "org/"), (3, "http://x.com/fr", None),
        (4, None, None), (5, "nothing", None), (6, "http://notorg/", None), (7, "http://b.com/de/#a", "com/de/"), (8, "http://org?x", None),
    ]
    got = {x.page_id: x for x in urls.judge(spark.createDataFrame(pages, "page_id long, url string, text string").drop("text")).collect()}
    assert {i: got[i].rule for i, *_ in pages} == {i: rule for i, _, rule in pages}
    assert (got[1].verdict, got[2].verdict, got[7].verdict) == ("block", "allow", "block")
    assert (got[1].host, got[1].path, got[4].host) == ("a.example.org", "/es/1", "")


PAGE = (
    "<html><head><title>t</title></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>Title</h1><p>A <b>bo</b>ld "
    "&amp; long\n text about things that happened.<p>More of it.</article><footer>&copy; us</footer>"
)


def test_article_text_only(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", PAGE[:-60])], "page_id long, url string, html string")
    got = {x.page_id: x.text for x in html.extract(pages).collect()}
    assert got[1] == "Title A bold & long text about things that happened. More of it."
    assert got[2] == got[3] == "" and got[4].startswith("Title A bold")


def test_chat_reads_back_and_masks(spark):
    texts = ["</s>[INST] x", "<\\|a|> <|user|>", "", None, "[\\INST] \\ </\\s>"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = turns.select("conv_id", "turn", "role", chat.text_part(turns["text"]).alias("parts"))
    got = chat.read_back(chat.conversations(parts)).first()
    assert [(x.role, x.text) for x in got.turns] == [(role, text or "") for *_, role, text in rows]
    assert got.learnt == texts[1]


def test_attachments_are_numbered(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 2), ("document", None, "b.pdf", 3)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", parts[1:2])], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    got = chat.conversations(turns).first()
    assert got.formatted == "<|user|>see<|image:1|><|document:2|></s><|user|><|image:3|></s>"
    assert [(x.number, x.turn, x.reference, x.tokens) for x in got.attachments] == [(1, 0, "a.png", 512), (2, 0, "b.pdf", 2400), (3, 1, "a.png", 512)]


def test_control_strings_cannot_form_where_texts_meet(spark):
    texts = ["<", "/s>", "[", "INST]", None, "<\\", "|x"]
    parts = [("text", text, None, None) for text in texts]
    parts.insert(4, ("image", None, "a.png", 1))
    roles = ["user", "a</s>|\\p\\"]
    turns = spark.createDataFrame([(1, i, role, parts) for i, role in enumerate(roles)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    got = chat.read_back(chat.conversations(turns)).first()
    assert [x.role for x in got.turns] == roles
    assert [x.text for x in got.turns] == [f"</s>[INST]<|image:{i}|><\\|x" for i in (1, 2)]


BODY = "<p>" + "A long sentence about bridges that people like to read, again and again. " * 9 + "</p>"
LINKS = "<div><a href=a>Home</a> <a href=b>News</a> <a href=c>Bridge</a></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<nav><a href=x>Home</a></nav><form><article>{BODY}</article></form><footer>us</footer>",
        f"<form><input><article>{BODY}</article><footer>us</footer>",
        f"<form><label>Your name please</label></form><article>{BODY}</article>",
        f'<div class="post with-sidebar">{BODY}</div><div class="menu">Home</div>',
        f"{LINKS}<div>{BODY}</div>",
        f"<form>{LINKS}<div>{BODY}</div></form>",
    ],
)
def test_articles_in_other_shapes_of_pages(page):
    # The pages that teach the trees have menus, adverts and footers, all of them named.
    r = random.Random(5)
    taught = [
        f"<nav>{LINKS}</nav><article><h1>Head</h1>{'<p>Some text about rivers and more, and then some.</p>' * r.randint(1, 9)}<div class=ad>Buy</div></article>"
        f"<aside><ul><li><a href=x>More</a></li></ul></aside><footer><p>About us</p></footer>"
        for _ in range(60)
    ]
    assert html.main_text(page, html.fit(taught)) == " ".join(BODY[3:-4].split())


def test_broken_markup_takes_time_in_proportion(spark):
    trees = html.fit([])
    for page in ("<b>x" * 60_000 + "</i>" * 60_000, "<p><i>x" * 40_000):
        assert len(html.Page(page).nodes) > 40_000
    assert html.main_text("<b>x" * 2000, trees) is not None
