"""Shared ways to carry rows through an operator and to store what is read again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast import session


def carry(rows: DataFrame, **named: str) -> DataFrame:
    """Rename columns to an operator's own names and pack all others into the struct ``rest``.

    Whatever the other columns are called, they can't clash with the operator's.
    """
    # Without other columns something must stand in that isn't constant, or plans that read the same would differ.
    filler = F.col(f"`{next(iter(named.values()))}`").isNull().alias("_")
    others = [F.col(f"`{c}`") for c in rows.columns if c not in named.values()]
    return rows.select(
        *[F.col(f"`{column}`").alias(name) for name, column in named.items()],
        F.struct(*others or [filler]).alias("rest"),
    )


def restore(rows: DataFrame, like: DataFrame, new: Iterable[str] = (), **named: str) -> DataFrame:
    """Undo :func:`carry`: the columns of ``like`` in their order, then ``new`` ones, which replace old ones of their name."""
    new = list(new)
    own = {column: name for name, column in named.items()}
    old = [F.col(own[c]).alias(c) if c in own else F.col(f"rest.`{c}`").alias(c) for c in like.columns if c not in new]
    return rows.select(*old, *new)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the cluster's shared folder and read them back, so that later steps never compute them again."""
    path = session.run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Tells rows of one id but other texts apart when results are joined back."""
    return F.xxhash64(text)
