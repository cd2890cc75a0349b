"""Recover who speaks in plain-text chat transcripts, and render the turns in one form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.frames import carry, restore

ROLES = ("system", "user", "assistant")
#: Names that open a line to say who speaks, by role.
SPEAKERS = {"system": ("system", "instructions"), "user": ("user", "human", "customer", "q"), "assistant": ("assistant", "ai", "bot", "a")}

_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(rf"\s*[\[<*#]*\s*({'|'.join(sorted(_ROLE_OF, key=len, reverse=True))})\s*[\]>*]*\s*[:>\]]+[\s*]*", re.IGNORECASE)
#: A state is a role, and whether the line opens a turn or carries one on.
_STATES = 2 * len(ROLES)
#: Values of each feature of a line.
_FEATURES = (len(ROLES) + 1, 2, 5, 2, 2)


def _features(lines: list[str]) -> np.ndarray:
    """Speaker marker, closing question mark, length, white space only, and whether the line before is blank."""
    rows, blank_before = [], 1
    for line in lines:
        marker = _MARKER.match(line)
        blank = int(not line.strip())
        rows.append((_ROLE_OF[marker[1].lower()] + 1 if marker else 0, int(line.rstrip().endswith("?")), min(4, len(line).bit_length() // 2), blank, blank_before))
        blank_before = blank
    return np.array(rows, dtype=np.int64).reshape(-1, len(_FEATURES))


@dataclass
class Model:
    """Log probabilities of the first state, of the next state, and of each feature's values by state."""

    first: np.ndarray
    following: np.ndarray
    emitted: list[np.ndarray]


def _places() -> list[int]:
    """Where the counts of each part of a model begin in one array."""
    return np.cumsum([0, _STATES, _STATES * _STATES, *[_STATES * n for n in _FEATURES]]).tolist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = _places()
    counts = np.zeros(at[-1], dtype=np.int64)
    for batch in batches:
        for turns in batch.column("turns").to_pylist():
            lines, states = [], []
            for turn in turns or ():
                if turn and turn["role"] in ROLES and turn["text"] is not None:
                    own = turn["text"].split("\n")
                    lines += own
                    states += [2 * ROLES.index(turn["role"]) + (k > 0) for k in range(len(own))]
            if lines:
                states = np.array(states)
                counts[states[0]] += 1
                np.add.at(counts, at[1] + states[:-1] * _STATES + states[1:], 1)
                for k, values in enumerate(_features(lines).T):
                    np.add.at(counts, at[2 + k] + states * _FEATURES[k] + values, 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["place", "times"])


def learn(conversations: DataFrame, turns_column: str = "turns") -> Model:
    """Count states and features over conversations whose speakers are known.

    ``turns`` is an array of ``role`` and ``text``, the text as a transcript would have it, markers
    included.  Turns without a text or with another role are skipped.  Every count starts at one half, so
    an empty table gives even odds.
    """
    rows = conversations.select(F.col(turns_column).alias("turns"))
    found = rows.mapInArrow(_count, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).collect()
    at = _places()
    counts = np.full(at[-1], 0.5)
    for row in found:
        counts[row["place"]] += row["times"]
    parts = [counts[low:high].reshape(shape) for low, high, shape in zip(at, at[1:], [(1, -1)] + [(_STATES, -1)] * (1 + len(_FEATURES)))]
    first, following, *emitted = [np.log(p / p.sum(axis=1, keepdims=True)) for p in parts]
    return Model(first[0], following, emitted)


def most_likely_states(features: np.ndarray, model: Model) -> list[int]:
    """The likeliest sequence of states for the lines of a transcript, by Viterbi."""
    fits = sum(table[:, values].T for table, values in zip(model.emitted, features.T))
    score, back = model.first + fits[0], np.zeros(fits.shape, dtype=np.int64)
    for k in range(1, len(fits)):
        ways = score[:, None] + model.following
        back[k] = ways.argmax(axis=0)
        score = ways.max(axis=0) + fits[k]
    states = [int(score.argmax())]
    for k in range(len(fits) - 1, 0, -1):
        states.append(int(back[k, states[-1]]))
    return states[::-1]


def parse(text: str | None, model: Model) -> list[dict[str, str]]:
    """The turns of one transcript, without speaker markers."""
    lines = (text or "").split("\n")
    if not any(line.strip() for line in lines):
        return []
    turns: list[tuple[int, list[str]]] = []
    for line, state in zip(lines, most_likely_states(_features(lines), model)):
        if state % 2 == 0 or not turns or turns[-1][0] != state // 2:
            marker = _MARKER.match(line)
            turns.append((state // 2, [line[marker.end() :] if marker else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": ROLES[role], "text": "\n".join(own).strip()} for role, own in turns]


def _format(model: Model):
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                turns = [parse(text, model) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(turns, kind)], names=[*part.schema.names, "turns"])

    return form


def format_transcripts(transcripts: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``turns`` (role and text, without markers) and ``rendered``, each turn as ``<|role|>``, its text and ``<|end|>``.

    Null and blank transcripts have no turns and render as an empty text.  Input columns of the two
    names are replaced.
    """
    rows = carry(transcripts, text=text_column)
    turns = rows.mapInArrow(_format(model), f"text string, rest {rows.schema['rest'].dataType.simpleString()}, turns array<struct<role:string,text:string>>")
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")
    return restore(turns.withColumn("rendered", rendered), transcripts, ["turns", "rendered"], text=text_column)
