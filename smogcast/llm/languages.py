"""Identify the language of texts by how short each language's statistics can code them.

The statistics are trees of byte contexts of up to four bytes.  A byte is coded in the longest
context that was seen while learning.  Where that context never had this byte, an escape is
coded and the context loses its oldest byte, until the byte is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, restore
from smogcast.llm.words import slices

#: Bytes before each byte that its probability depends on, at most.
ORDER = 4
#: Bytes of text that a language is learned from, about, in whole texts drawn by their hash.
SAMPLE_BYTES = 8 << 20
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _contexts(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For every byte a number made of it (lowest) and those before it, and where each text begins."""
    texts = part.column("text").fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    codes = data.astype(np.int64)
    for back in range(1, ORDER + 1):
        earlier = np.full(len(data), ord(" "), dtype=np.int64)
        earlier[back:] = data[:-back]
        for k in range(back):  # a text begins as if after spaces
            at = offsets[:-1] + k
            earlier[at[at < offsets[1:]]] = ord(" ")
        codes |= earlier << (8 * back)
    return codes, offsets


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted table, or -1."""
    values = values.astype(table.dtype)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[place] == values, place, -1)


@dataclass
class Contexts:
    """One language's contexts of one length: code lengths of the bytes seen in them, and of an escape."""

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def learn(cls, codes: np.ndarray, times: np.ndarray, order: int) -> Contexts:
        """An escape is as likely as if it had been seen once for every distinct byte of the context."""
        strings, at = np.unique(codes & _mask(order), return_inverse=True)
        count = np.bincount(at, times)
        contexts, own = np.unique(strings >> 8, return_inverse=True)
        distinct = np.bincount(own)
        total = np.bincount(own, count) + distinct
        bits, escapes = -np.log2(count / total[own]), -np.log2(distinct / total)
        small = np.int64 if order > 3 else np.uint32  # four bytes fit into the smaller type
        return cls(strings.astype(small), bits.astype(np.float32), contexts.astype(np.uint32), escapes.astype(np.float32))


def _mask(order: int) -> int:
    return (1 << (8 * (order + 1))) - 1


@dataclass
class Model:
    """Each language's contexts, from those of no byte to those of ``ORDER`` bytes."""

    languages: list[str]
    trees: list[list[Contexts]]

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Bits that each language (column) needs for the last byte of each code in its context."""
        bits = np.zeros((len(codes), len(self.languages)), order="F")
        for language, tree in enumerate(self.trees):
            own, left = bits[:, language], np.arange(len(codes))
            for order in range(ORDER, -1, -1):
                strings = codes[left] & _mask(order)
                place = _find(tree[order].strings, strings)
                own[left[place >= 0]] += tree[order].bits[place[place >= 0]]
                left, strings = left[place < 0], strings[place < 0]
                place = _find(tree[order].contexts, strings >> 8)
                own[left[place >= 0]] += tree[order].escapes[place[place >= 0]]
            own[left] += 8  # never seen at all: one of 256
        return bits


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            codes, offsets = _contexts(part)
            names = np.array(part.column("lang").to_pylist(), dtype=object)
            for name in set(names):
                found, times = np.unique(codes[np.repeat(names == name, np.diff(offsets))], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(times)], names=["lang", "code", "times"])


def _sample(rows: DataFrame, size: int) -> DataFrame:
    """Whole texts of about ``size`` bytes for each language, at least one; all where there are no more."""
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    shares = rows.groupBy("lang").agg(F.greatest(F.lit(float(size)) / F.sum(F.octet_length("text") + 1), F.min(draw)).alias("share"))
    known = [F.lit(value) for row in shares.collect() for value in row]  # one entry for each language that the model will have
    return rows.where(draw <= F.try_element_at(F.create_map(*known), F.col("lang"))) if known else rows


def train(texts: DataFrame, text_column: str = "text", language_column: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Learn the contexts of each language from rows that have a text and a language.

    A language with more than ``sample_bytes`` of text is learned from a sample of about that size, which
    bounds what reaches the driver and every task.  Repeated rows count as often as they occur.  Without
    any row the model knows no language.
    """
    rows = texts.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").cast("string").alias("lang")).dropna()
    counts = _sample(rows, sample_bytes).mapInArrow(_count, "lang string, code long, times long").groupBy("lang", "code").agg(F.sum("times").alias("times"))
    found = counts.toArrow()
    model = Model(sorted(pc.unique(found["lang"]).to_pylist()), [])
    for name in model.languages:
        own = found.filter(pc.equal(found["lang"], name))
        codes, times = own["code"].to_numpy(), own["times"].to_numpy()
        model.trees.append([Contexts.learn(codes, times, order) for order in range(ORDER + 1)])
    return model


def _predict(model: Model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, offsets = _contexts(part)
                names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                filled = np.flatnonzero(np.diff(offsets))
                if len(filled) and model.languages:
                    distinct, at = np.unique(codes, return_inverse=True)
                    bits = model.code_lengths(distinct)
                    total = np.stack([np.add.reduceat(own[at], offsets[filled]) for own in bits.T], axis=1)
                    best = total.argmin(axis=1)
                    share = 1 / np.exp2(total.min(axis=1, keepdims=True) - total).sum(axis=1)
                    plain = np.logical_or.reduceat(_LETTER[codes & 255], offsets[filled])
                    for k, row in enumerate(filled.tolist()):
                        if plain[k] or any(c.isalpha() for c in part.column("text")[row].as_py()):
                            names[row], scores[row] = model.languages[best[k]], share[k]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*part.schema.names, "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language that codes the whole text shortest, and ``score``, its probability.

    Texts that are null or hold no letter get ``und`` and 0, as do all texts if the model knows no
    language.  Among equally short codes the first language by name wins.  Repeated rows each get
    their result, an empty table stays empty, and input columns of the two names are replaced.
    """
    rows = carry(docs, text=text_column)
    schema = f"text string, rest {rows.schema['rest'].dataType.simpleString()}, lang_pred string, score double"
    return restore(rows.mapInArrow(_predict(model), schema), docs, ["lang_pred", "score"], text=text_column)
