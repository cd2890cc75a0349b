"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def _corpus() -> list[tuple]:
    draw = random.Random(9)
    words = [f"word{k}" for k in range(2000)]
    make = lambda n: " ".join(draw.choices(words, k=n))
    footer, passage, long = "All rights reserved by the made-up press", make(60), make(300)
    texts = [f"{make(80)}\n{footer}" for _ in range(20)]
    texts += [long, f"{long} end", f"{make(50)} {passage} {make(50)}", f"{make(50)} {passage} {make(50)}", None, "", "123 456", make(3000)]
    return [(k, text, "en", "web") for k, text in enumerate(texts)]


@pytest.mark.parametrize("n_chars", [True, False])
def test_stages_clean_and_pack_every_document(spark, tmp_path, n_chars):
    rows = [(*row, len(row[1] or "")) for row in _corpus()]
    docs = spark.createDataFrame([*rows, rows[0], rows[0], rows[20]], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs if n_chars else docs.drop("n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stages, kept = [], docs
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), name)
        stages.append({r.doc_id: r.text for r in kept.collect()} if name != "packing" else kept.toPandas())
        assert name == "packing" or (kept.columns == docs.columns and kept.count() == len(stages[-1]))
    languages, lines, near, passages, packed = stages
    originals = {row[0]: row[1] for row in rows}
    assert set(languages) == set(originals) - {24, 25, 26} and all(languages[k] == originals[k] for k in languages)
    assert sum("All rights reserved" in text for text in lines.values()) == 1
    assert set(lines) - set(near) == {21}
    assert len(passages[22].split()) == 160 and len(passages[23].split()) == 100
    assert set(packed.doc_id) == set(passages) and packed.groupby("doc_id").length.sum().equals(packed.groupby("doc_id").doc_tokens.first())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(packed)
