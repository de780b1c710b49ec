"""The pipeline over a small corpus. All texts, labels and addresses are made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import bpe
from ledgerflow.llm.tables import read


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    r = random.Random(11)
    words = ["".join(r.choices("aeiou", k=1) + r.choices("bdklmnprst", k=1) + r.choices("aeiou", k=2)) + "n" * (i % 2) for i in range(700)]

    def text(size=60):
        return [r.choice(words) for _ in range(size)]

    clean = {i: text() for i in range(150)}
    toxic = {1000 + i: [*text(), "grumbl" + r.choice(["er", "ing", "ed"]), "grumbly"] for i in range(150)}
    item, whole = text(40), text(150)
    special = {
        2000: whole, 2001: [*whole[:70], "changed", *whole[71:]], 2002: whole,  # one document and its copies
        2003: [*text(20), *item, *text(20)],  # holds a benchmark item
        2004: [*text(20), "grumbling", "grumbler", "grumbled"],  # toxic and not labelled
        2005: [*text(20), "a.person@example.org", *text(9)],
    }
    docs = [(i, " ".join(x), "en", "made up", len(" ".join(x))) for i, x in (clean | toxic | special).items()]
    docs += [(2006, None, None, None, None), (2007, "", "en", "made up", 0)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i >= 1000)) for i in clean | toxic], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, " ".join(item))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    kept, ids = read(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == columns, name
        ids.append({x.doc_id for x in kept.collect()})
    every = {x[0] for x in docs}
    assert ids[0] == every - toxic.keys() - {2004}
    assert ids[1] == ids[0] - {2001, 2002}
    assert ids[2] == ids[3] == ids[1] - {2003}
    masked = {x.doc_id: x.text for x in kept.collect()}
    assert "[EMAIL]" in masked[2005] and "@" not in masked[2005]

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))
    got = {x.doc_id: x.n_tokens for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in masked.items()}
