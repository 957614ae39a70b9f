"""Exact deduplication by Grace hashing: equal texts leave one document.

Records are dealt out by a hash of their content, in two rounds. First every
task removes the copies among its own rows, so a text that fills a third of
the table leaves one record per task. Then Spark shuffles what is left by
hash, and each task settles its share. Within a task, records that don't fit
in memory are partitioned again, to spill files and as often as needed, until
each bucket fits an open-addressing table that compares complete contents.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlegs.llm.words import text_chunks

#: Bytes of records that one table holds; a task keeps about twice as much.
TABLE_BYTES = 64 << 20
#: What a record takes besides its content, about.
RECORD_BYTES = 250
#: Spill files that a bucket is dealt out to.
FAN_OUT = 16


class Record(NamedTuple):
    digest: bytes
    content: bytes
    keep: int | None
    copies: int


class ContentTable:
    """Open addressing with linear probing over complete contents.

    A slot holds the number of a group; the digest's first 8 bytes say where
    to look, and only equal content counts as found.
    """

    def __init__(self):
        self.groups: list[Record] = []
        self.slots = np.full(1024, -1, np.int64)

    def _slot(self, record: Record) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(record.digest[:8], "little") & mask
        while (group := self.slots[at]) >= 0 and self.groups[group].content != record.content:
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> int:
        """Merge ``record`` into its group; return the bytes that a new group takes."""
        at = self._slot(record)
        if (group := self.slots[at]) >= 0:
            old = self.groups[group]
            keep = max(old.keep, record.keep, key=lambda number: (number is not None, number))
            self.groups[group] = old._replace(keep=keep, copies=old.copies + record.copies)
            return 0
        self.slots[at] = len(self.groups)
        self.groups.append(record)
        if 2 * len(self.groups) > len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, np.int64)
            for number, group in enumerate(self.groups):
                self.slots[self._slot(group)] = number
        return len(record.content) + RECORD_BYTES


def _read(file) -> Iterator[Record]:
    file.seek(0)
    while True:
        try:
            yield Record(*pickle.load(file))
        except EOFError:
            return


def grace_groups(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct content, with the largest ``keep`` (null is the smallest) and the sum of ``copies``.

    Once the table is full, contents it knows are still merged and all others
    go to spill files by the next digits of their digest. Each file is then a
    bucket of its own, down to a single content.
    """
    table, size, files = ContentTable(), 0, None
    try:
        for record in records:
            if files is None:
                size += table.add(record)
                if size > table_bytes and len(table.groups) > 1:
                    files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
            elif table.slots[table._slot(record)] >= 0:
                table.add(record)
            else:
                digit = hashlib.blake2b(record.digest, digest_size=8, salt=level.to_bytes(8, "little")).digest()[0]
                pickle.dump(tuple(record), files[digit % FAN_OUT])
        yield from table.groups
        del table
        for file in files or []:
            yield from grace_groups(_read(file), table_bytes, level + 1)
    finally:
        for file in files or []:
            file.close()


GROUPS = pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64())])


def _batches(groups: Iterable[Record], schema: pa.Schema, row, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for group in groups:
        rows.append(row(group))
        size += 100 + len(group.content)
        if size > max_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _own_copies(batches):
    """Groups among the rows of one task."""
    def records():
        for batch in text_chunks(batches, "text"):
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                content = (text or "").encode().lower()  # bytes.lower() changes A-Z only
                yield Record(hashlib.sha256(content).digest(), content, key, 1)
    return _batches(grace_groups(records()), GROUPS, tuple)


def _all_copies(batches):
    """Groups among the groups of all tasks; the content isn't needed any more."""
    def records():
        for batch in text_chunks(batches, "content"):
            for row in zip(*(batch[name].to_pylist() for name in GROUPS.names)):
                yield Record(*row)
    schema = pa.schema([GROUPS.field(i) for i in (0, 2, 3)])
    return _batches(grace_groups(records()), schema, lambda g: (g.digest, g.keep, g.copies))


def digests(texts: pa.Array) -> pa.Array:
    """What tells texts apart; a null text is an empty one."""
    return pa.array([hashlib.sha256((text or "").encode().lower()).digest() for text in texts.to_pylist()], pa.binary())


def _digests(batches):
    for batch in text_chunks(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch["id"], digests(batch["text"])], ["id", "digest"])


def _digest_last(batches):
    """The last column is a text and gives way to its digest."""
    for whole in batches:
        for batch in text_chunks([whole], whole.schema.names[-1]):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], digests(batch.columns[-1])], batch.schema.names)


def one_row_each(docs: DataFrame, stay: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A single row of ``docs``, with all its columns, for each ``id, digest`` in ``stay``.

    Repeated rows go before anything is shuffled, as far as a task can see them.
    """
    def name(column: str):
        return F.coalesce(F.col(column).cast("long").cast("string"), F.lit("")).alias("id")

    # The row travels as one column, so none of its names can clash.
    rows = docs.select(F.struct(*(F.col(f"`{column}`") for column in docs.columns)).alias("row"), name(id_col),
                       F.col(text_col).cast("string").alias("digest"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("digest", T.BinaryType())])
    return (rows.mapInArrow(_digest_last, schema).dropDuplicates(["id", "digest"])
            .join(stay.select(name("id"), "digest"), ["id", "digest"], "left_semi").select("row.*"))


def _groups(rows: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` for each distinct text of ``id, text``."""
    own = rows.mapInArrow(_own_copies, "digest binary, content binary, keep_id long, copies long")
    return own.repartition("digest").mapInArrow(_all_copies, "digest binary, keep_id long, group_size long")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents say the same, and which of them stays.

    Texts are equal if identical after A-Z are lower-cased; a null text counts
    as empty. Of equal texts the row with the largest id stays. Returns one row
    per input row, repeated ids included: ``id_col, keep_id, group_size, kept,
    text_sha256``. Ids are whole numbers. A null id counts as smaller than all
    others, so ``keep_id`` is null where no row of a group has an id.
    """
    rows = _texts(docs, id_col, text_col)
    # A text with very many copies makes one digest hot here; adaptive execution splits that side of the join.
    return (rows.mapInArrow(_digests, "id long, digest binary").join(_groups(rows), "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs``, with all its columns, for each distinct text: one with the largest id."""
    stay = _groups(_texts(docs, id_col, text_col)).select(F.col("keep_id").alias("id"), "digest")
    return one_row_each(docs, stay, id_col, text_col)
