"""Document operators against plain computations on small made-up texts, odd rows included."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from smogcast.llm import byte_pairs, languages, lines, near_documents, packing, shards, substrings

SCHEMA = "doc_id long, text string, rest string, n_words string"


def _texts() -> list[str | None]:
    """Random words with shared passages, copies, runs, and odd texts."""
    draw = random.Random(5)
    words = ["the", "of", "Zürich", "né", *(f"w{k}" for k in range(300))]
    make = lambda n: " ".join(draw.choices(words, k=n))
    shared, long = make(25), make(3000)
    texts = [make(60), f"{make(9)} {shared}\n{make(8)}", f"{shared} {make(30)}", long, None, "", "  \n\t ", "a " * 90, "x" * 5000, "one", long + " end", make(60)]
    texts += [texts[0], f"{make(5)}\n{shared}\t{shared}", "ab ab " * 30, "b " * 70 + "a " * 70, shared]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, text, "own", "clash") for k, text in enumerate(_texts())], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_a_scan_of_all_windows(docs):
    found = {r.doc_id: r for r in substrings.remove_repeats(docs, window=20).collect()}
    seen = set()
    for doc_id, text in enumerate(_texts()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert (row.text or "").encode().split() == [w for w, g in zip(words, gone) if not g]
        assert (row.text is None) == (text is None) and row.rest == "own"


def test_repeated_rows_keep_their_passages(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "a b"), (2, text), (2, "other")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(rows).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 40)]


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _least_linked(sets: list[set], percent: int) -> list[int]:
    """The smallest number that each set reaches by links between any two."""
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_equal_links_of_all_pairs(spark):
    draw = random.Random(3)
    base = [f"w{draw.randrange(900)}" for _ in range(400)]
    texts = _texts()
    for _ in range(30):
        copy = list(base)
        for _ in range(draw.randrange(1, 9)):
            copy[draw.randrange(400)] = "edited"
        texts.append(" ".join(copy))
    texts.append(" ".join(base))
    sets = [_shingles(t) for t in texts]
    root = _least_linked(sets, 85)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_documents.group_near_duplicates(rows, percent=85).orderBy("doc_id").collect()
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    assert [r.component_id for r in found] == root
    assert [r.kept for r in found] == [k == r for k, r in enumerate(root)]


def test_copies_are_linked_without_their_original(spark, monkeypatch):
    monkeypatch.setattr(near_documents, "BLOCK_ROWS", 50)
    draw = random.Random(4)
    base = [f"w{draw.randrange(9000)}" for _ in range(400)]
    texts = []
    for k in range(300):
        copy = list(base)
        for at in draw.sample(range(400), 4):
            copy[at] = f"edit{k}"
        texts.append(" ".join(copy))
    root = _least_linked([_shingles(t) for t in texts], 85)
    found = near_documents.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=85)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == root


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_repeated_lines_equal_comparison_with_all_earlier_ones(spark, edits):
    draw = random.Random(edits)
    base = ["".join(draw.choices("abcdé ", k=draw.randrange(1, 60))) for _ in range(25)]
    texts: list[str | None] = [None, "", "\n\n", "aa" * 20, "aa" * 20]
    for _ in range(60):
        own = []
        for line in draw.choices(base, k=4):
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(line) + 1)
                line = line[:at] + draw.choice(["", "x", "y"]) + line[at + draw.randrange(2) :]
            own.append(line)
        texts.append("\n".join(own))
    earlier: list[str] = []
    expected = []
    for text in texts:
        kept = []
        for line in [] if text is None else text.split("\n"):
            near = [e for e in earlier if line == e or (min(len(line), len(e)) >= 20 and lines.within_edits(line, e, edits))]
            if not line.strip() or not near:
                kept.append(line)
            earlier.append(line)
        expected.append(None if text is None else "\n".join(kept))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in lines.remove_repeated_lines(rows, edits=edits).orderBy("doc_id").collect()] == expected


def test_edit_distance_within_a_band():
    def distance(a: str, b: str) -> int:
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
            last = row
        return last[-1]

    draw = random.Random(1)
    for _ in range(2000):
        a, b = ("".join(draw.choices("ab", k=draw.randrange(8))) for _ in "ab")
        assert all(lines.within_edits(a, b, k) == (distance(a, b) <= k) for k in range(4))


@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_the_library_and_decode_to_the_text(docs, ranks):
    encoding = tiktoken.Encoding("own", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.encode_texts(docs, ranks)
    found = byte_pairs.decode_ids(coded, ranks).orderBy("doc_id").collect()
    for row, text in zip(found, _texts()):
        assert row.ids == encoding.encode_ordinary(text or "")
        assert bytes(row.decoded).decode() == (text or "")


@pytest.mark.parametrize("run_tokens", [1 << 22, 500])
def test_packing_keeps_every_id_once(docs, monkeypatch, run_tokens):
    monkeypatch.setattr(packing, "RUN_TOKENS", run_tokens)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack_documents(docs.repartition(3), size=64).toPandas()
    for doc_id, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = found[found.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert np.concatenate(own.ids.tolist()).tolist() == ids.tolist() and all(len(r.ids) == r.length for r in own.itertuples())
        assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in own.itertuples())
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert sorted(found.sequence_id.unique()) == list(range(found.sequence_id.nunique()))
    assert found.sequence_id.nunique() <= 1.1 * found.length.sum() / 64 + 3


def test_packs_are_nearly_full():
    histogram = {k: 1000 + k for k in range(1, 101)}
    slots, packs = packing.plan_packs(histogram, 100)
    assert sum(count for _, _, count, _, _ in slots) == sum(histogram.values())
    assert sum(k * n for k, n in histogram.items()) / (100 * packs) > 0.97


@pytest.mark.parametrize("histogram, most", [({300: 1000}, 334), ({900: 50, 300: 1000, 100: 80}, 384), ({1: 5000}, 5)])
def test_equal_short_pieces_share_packs(histogram, most):
    slots, packs = packing.plan_packs(histogram, 1024)
    assert packs == most
    filled = {}
    for length, _, count, first, offset in slots:
        for pack in range(first, first + count):
            assert filled.get(pack, 0) == offset
            filled[pack] = offset + length
    assert sorted(filled) == list(range(packs)) and max(filled.values()) <= 1024
    for length, wanted in histogram.items():
        assert sorted(rank + k for own, rank, count, _, _ in slots if own == length for k in range(count)) == list(range(wanted))


def test_shards_are_exact_and_random(spark):
    rows = spark.createDataFrame([(k if k % 50 else None, "same" if k % 3 else None) for k in range(1000)], "doc_id long, text string")
    found = shards.shuffle_into_shards(rows, shards=7).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 1000 and sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in found.groupby("shard"))
    first = found[found.doc_id < 500].groupby("shard").size()
    assert first.min() > 40 and first.max() < 100


def test_communication_matrix_sums():
    parts = [5, 0, 17, 3_000_000_000]
    matrix = shards.communication_matrix(parts, 3, seed=1)
    assert matrix.sum(axis=1).tolist() == parts and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_languages_of_held_out_texts(spark):
    words = {"en": "the thing was then other with where", "de": "der nicht und schon über wieder auch", "fr": "être là où déjà que les nous"}
    draw = random.Random(2)
    rows = [(" ".join(draw.choices(own.split(), k=12)), name) for name, own in words.items() for _ in range(40)]
    model = languages.train(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))
    asked = [(" ".join(draw.choices(own.split(), k=6)), name) for name, own in words.items() for _ in range(20)]
    asked += [(None, "und"), ("", "und"), ("12 — !?", "und")]
    found = languages.identify_languages(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)


def _plain_bits(learned: list[str], text: str) -> float:
    """Code length of a text, by looking through everything learned for each of its bytes."""
    pad = b" " * languages.ORDER
    seen = [(pad + t.encode())[k : k + languages.ORDER + 1] for t in learned for k in range(len(t.encode()))]
    data, bits = pad + text.encode(), 0.0
    for at in range(languages.ORDER, len(data)):
        for order in range(languages.ORDER, -1, -1):
            after = Counter(s[-1] for s in seen if s[-1 - order : -1] == data[at - order : at])
            total = after.total() + len(after)
            if data[at] in after:
                bits -= math.log2(after[data[at]] / total)
                break
            bits -= math.log2(len(after) / total) if after else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_plain_ones(spark):
    known = {"a": ["the thing", "then", "", "other"], "b": ["wörter über", "den", "x"]}
    model = languages.train(spark.createDataFrame([(t, name) for name, own in known.items() for t in own], "text string, lang string"))
    asked = ["then", "über den Wörtern", "x", "日本", "the  other\n"]
    for text in asked:
        codes, _ = languages._contexts(pa.record_batch({"text": ["before", text]}).slice(1))
        assert np.allclose(model.code_lengths(codes).sum(axis=0), [_plain_bits(known[name], text) for name in model.languages])
    found = languages.identify_languages(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    for row in found:
        bits = {name: _plain_bits(own, row.text) for name, own in known.items()}
        assert row.lang_pred == min(bits, key=bits.get) and row.score == pytest.approx(1 / sum(2 ** (min(bits.values()) - b) for b in bits.values()))


def test_close_languages_in_another_script(spark):
    words = {
        "ru": "и что это был его она как только когда если уже ещё большой человек время сказал был очень",
        "uk": "і що це був його вона як тільки коли якщо вже ще великий людина час сказав дуже",
        "bg": "и че това беше неговият тя как само когато ако вече още голям човек време каза много",
    }
    draw = random.Random(5)
    rows = [(" ".join(draw.choices(own.split(), k=15)), name) for name, own in words.items() for _ in range(60)]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"), sample_bytes=4000)
    asked = [(" ".join(draw.choices(own.split(), k=8)), name) for name, own in words.items() for _ in range(50)]
    found = languages.identify_languages(spark.createDataFrame(asked, "text string, lang string"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(asked)


@pytest.mark.parametrize("known, named", [(None, None), ("en", "en")])
def test_documents_stay_when_no_language_is_known(spark, known, named):
    rows = [(1, "some words", known), (2, "été", None), (3, "12 — !?", None), (4, None, None), (5, "", None)]
    found = corpus_pipeline.language_id(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted((r.doc_id, r.lang) for r in found.collect()) == [(1, named), (2, named)]


def test_empty_tables(none, ranks):
    results = [
        substrings.remove_repeats(none), near_documents.group_near_duplicates(none), lines.remove_repeated_lines(none), byte_pairs.encode_texts(none, ranks),
        packing.pack_documents(none), shards.shuffle_into_shards(none), languages.identify_languages(none, languages.train(none.withColumnRenamed("rest", "lang"))),
    ]
    assert all(r.count() == 0 for r in results)
