"""Personal data in text: emails, IP addresses, card and phone numbers, disguised ones too.

Plain identifiers are found in the text as it stands. Then small transducers undo disguises:
look-alike letters and foreign digits become ASCII, spelled digits become digits, "(at)" and
"dot" become signs, invisible characters go. Each rewrite notes the source characters that it
stands for, so an identifier found in the rewritten text is reported by its place in the source.
Spans count code points; their ends are exclusive.

Odd rows: a null text counts as an empty one. Rows that repeat an id are scanned one by one.
Very long texts and runs of spaces, digits or letters take time in proportion to their length.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]

#: Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
    "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXovp",
)
#: Full-width forms stand at a fixed distance from ASCII; other dashes and spaces become plain.
LOOKALIKES |= {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)} | dict.fromkeys(range(0x2010, 0x2016), "-")
LOOKALIKES |= dict.fromkeys([0x2212], "-") | dict.fromkeys([0xA0, 0x2007, 0x2009, 0x202F, 0x3000], " ")
LOOKALIKES |= {code: str(unicodedata.digit(chr(code))) for code in range(0x660, 0xFF10) if unicodedata.category(chr(code)) == "Nd"}
LOOKALIKE = re.compile("[" + "".join(re.escape(chr(code)) for code in sorted(LOOKALIKES)) + "]")

DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())}
#: A whole run of spaces: tried from its first one only, so that long runs take time in proportion to their length.
SPACES = r"(?:(?<!\s)\s++)"
DOT = rf"(?:{SPACES}?+[\[({{<]\s*+(?:dot|\.)\s*+[\])}}>]\s*+|{SPACES}dot\s++)"
COUNTRIES = """
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg
    ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi
    gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw
    ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng
    ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn
    so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws
    ye yt za zm zw
""".split()
#: Ends of domains that tell a spelled address from a sentence.
ENDING = f"(?:com|org|net|edu|gov|info|biz|{'|'.join(COUNTRIES)})"
#: A dot that a sentence speaks of, as in "look at the dot in the middle": these endings are words too.
SPOKEN = r"(?:an?|the|this|that|each|every)\s+dot\s+(?:am|as|at|be|by|do|in|is|it|me|my|no|so|to|us)\b"
DISGUISE = re.compile(
    rf"""(?P<at>{SPACES}?+[\[({{<]\s*+(?:at|@)\s*+[\])}}>]\s*+|{SPACES}at\s++(?!{SPOKEN})(?=[a-z0-9-]+{DOT}(?:[a-z0-9-]+{DOT})?{ENDING}\b))
    |(?P<dot>{DOT})
    |(?P<plus>\bplus\s+(?=[0-9]|(?:{'|'.join(DIGITS)})\b))
    |\b(?P<digit>{'|'.join(DIGITS)})\b
    |(?P<gone>[­​-‍⁠﻿]+)""",
    re.VERBOSE | re.IGNORECASE,
)
#: What every disguise holds; most texts are done after looking for these.
TRACE = re.compile(rf"[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\bplus\s+[0-9]|\b(?:dot|{'|'.join(DIGITS)})\b|[­​-‍⁠﻿]", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Plain identifiers as (kind, start, end): leftmost matches, without overlaps in a kind."""
    spans, floor = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > floor and text[start - 1] in MAILBOX:
            start -= 1
        if start < match.start():
            spans.append((0, start, floor := match.end()))
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _luhn(digits):
            spans.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


def disguised(text: str) -> list[Span]:
    """Identifiers of the text without its disguises, by their place in ``text``."""
    plain = text if text.isascii() or not LOOKALIKE.search(text) else text.translate(LOOKALIKES)
    if plain is text and not TRACE.search(text):
        return []
    #: Where each copied or rewritten piece starts in the new text and in the source.
    parts, starts, sources, copied, size, last = [], [], [], [], 0, 0

    def add(piece: str, source: int, copy: bool) -> None:
        nonlocal size
        if piece:
            parts.append(piece)
            starts.append(size)
            sources.append(source)
            copied.append(copy)
            size += len(piece)

    for match in DISGUISE.finditer(plain):
        add(plain[last : match.start()], last, True)
        sign = {"at": "@", "dot": ".", "plus": "+", "gone": ""}.get(match.lastgroup)
        add(DIGITS[match[0].lower()] if sign is None else sign, match.start(), False)
        last = match.end()
    add(plain[last:], last, True)

    def source(place: int) -> int:
        part = bisect_right(starts, place) - 1
        return sources[part] + (place - starts[part]) * copied[part]

    ends = [*sources[1:], len(text)]
    found = []
    for kind, start, end in identifiers("".join(parts)):
        part = bisect_right(starts, end - 1) - 1
        found.append((kind, source(start), source(end - 1) + 1 if copied[part] else ends[part]))
    return found


def find(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain spans of a text, and those with the disguised ones that meet none of their kind."""
    if not text:
        return [], []
    base = identifiers(text)
    # Base spans of a kind stand in order and don't overlap, so only the last one that starts before the end can meet.
    starts = [[start for kind, start, _ in base if kind == k] for k in range(len(KINDS))]
    ends = [[end for kind, _, end in base if kind == k] for k in range(len(KINDS))]

    def met(kind: int, start: int, end: int) -> bool:
        last = bisect_left(starts[kind], end) - 1
        return last >= 0 and ends[kind][last] > start

    return base, sorted(base + [span for span in disguised(text) if not met(*span)])


def mask(text: str | None) -> str | None:
    """The text with the kind in square brackets in place of each identifier."""
    spans = sorted((start, end, kind) for kind, start, end in find(text)[1])
    parts, last = [], 0
    for start, end, kind in spans:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]]) if spans else text


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def scan(documents: DataFrame) -> DataFrame:
    """Per document: how many plain identifiers of each kind, their digest, all spans, the disguised ones' number."""
    columns = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_disguised"]

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                base, spans = find(text)
                counts = [sum(span[0] == kind for span in base) for kind in range(len(KINDS))]
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append((doc_id, *counts, digest, _written(spans), len(spans) - len(base)))
            yield pd.DataFrame(rows, columns=columns)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scanned, f"doc_id long, {counts}, base_sha256 string, spans string, n_disguised long"
    )


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return scan(read(spark, base, "documents", "doc_id", "text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their personal data masked and their lengths counted anew."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn("text", masked("text")).withColumn("n_chars", F.length("text").cast("long"))
