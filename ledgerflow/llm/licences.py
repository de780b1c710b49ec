"""Licence notices and texts in documents, found by the digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings are taken out of a text before it
is hashed, so "Released under the MIT License." and "Licensed under the MIT licence" are one.
The digests of a document as a whole, of its paragraphs and of its lines are joined with those
of the known licences, made by the same expressions. Short licences are also known by those of
their paragraphs that no other has.

Odd rows: a null or empty text holds no licence. Repeated rows with one id are reported once.
A null id isn't reported.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read

#: Short notices by which works name their licence, as "licensed under" and the name.
NOTICES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
}
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
]
BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: Long licences, a file each.
FILES = Path(__file__).with_name("licence_texts")
#: What may follow in such a file isn't part of the licence.
END = "END OF TERMS AND CONDITIONS"
#: Short whole licences, one paragraph a line.
TEXTS = {
    "BSD-2-Clause": [*BSD, BSD_DISCLAIMER],
    "BSD-3-Clause": [*BSD, BSD_NAMES, BSD_DISCLAIMER],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
}
#: First words of a licence that can follow a copyright notice in its line or paragraph.
OPENINGS = (
    r"everyone is permitted|permission (?:is|to)\b|redistribution and|"
    r"(?:this \w+ is )?(?:licen[sc]ed|released|distributed|published|available) under"
)
#: A notice begins a line, or has the word and the sign. It names years or a holder; sentences on copyright that a line happens to begin with aren't notices.
#: It ends with its paragraph or where the licence begins, so it doesn't matter where lines break.
COPYRIGHT = (
    r"(?ms)(?:^\W*|(?=[Cc]opyright\s+(?:\([Cc]\)|©)))(?:(?:[Cc]opyright|COPYRIGHT)(?=\W*(?:[0-9A-Z©]|\(c\)))"
    r"(?!(?i:\s+(?:notice|holder|owner|law|licen[sc]e|interest|statement|control|and|on|or|in|for|to|is|as)s?\b))"
    r"|©|\([Cc]\)(?=\s*(?:[0-9]|[Cc]opyright))|(?i:all rights reserved))"
    rf".*?(?=(?i:{OPENINGS})|\n\s*\n|\z)"
)
#: Letters that every text has whose canonical form is a known one; others needn't be hashed.
MARKS = ("under", "permission", "software")
#: Patterns in canonical text and what stands for them.
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\b(?:this \w+ is )?(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?", "licensed under "),
    (r"\bversion (?=[0-9])", ""),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bhttps\b", "http"),
    (r"\b[1-3] (?=redistributions |neither the name )", ""),
    (r"\bneither the name of .{1,2000}? nor the names of its contributors\b", "neither the name of the holder nor the names of its contributors"),
    (r"\bsoftware is provided by .{1,2000}? as is\b", "software is provided by the holder as is"),
    (r"\bin no event shall .{1,2000}? be liable\b", "in no event shall the holder be liable"),
]


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without copyright lines, in one spelling."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT, "")), r"[^\p{L}\p{N}]+", " "))
    for pattern, spelling in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, spelling)
    return F.trim(plain)


def known_digests(spark: SparkSession) -> DataFrame:
    """Digest, licence and whether it is of a notice, a paragraph or a whole text."""
    rows = [(name, "notice", f"licensed under {notice}") for name, notices in NOTICES.items() for notice in notices]
    shared = Counter(part for parts in TEXTS.values() for part in parts)
    rows += [(name, "paragraph", part) for name, parts in TEXTS.items() for part in parts if shared[part] == 1]
    rows += [(name, "text", f"{title}{' '.join(parts)}") for name, parts in TEXTS.items() for title in ("", f"{name} License ")]
    for file in sorted(FILES.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        rows += [(file.stem, "text", text), (file.stem, "text", text.partition(END)[0] + END)] if END in text else [(file.stem, "text", text)]
    known = spark.createDataFrame(rows, "licence string, part string, text string")
    return known.select("licence", "part", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def licences(documents: DataFrame) -> DataFrame:
    """Per document and licence found: which parts gave it away, and how many pieces of the text did."""
    text = F.col("text")
    pieces = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n")))
    pieces = documents.where("doc_id is not null").select("doc_id", F.explode(pieces).alias("piece"))
    pieces = pieces.where(reduce(Column.__or__, (F.contains(F.lower("piece"), F.lit(mark)) for mark in MARKS)))
    found = pieces.select("doc_id", F.sha2(canonical(F.col("piece")), 256).alias("digest")).join(
        # A few dozen rows at any size of the table of documents.
        F.broadcast(known_digests(documents.sparkSession)), "digest"
    )
    return found.groupBy("doc_id", "licence").agg(
        F.array_sort(F.collect_set("part")).alias("parts"), F.count_distinct("digest").alias("n_pieces")
    )


def licence_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licences named or quoted in documents."""
    return licences(read(spark, base, "documents", "doc_id", "text"))
