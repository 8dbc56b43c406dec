"""Packing examples into training sequences under several limits at once.

An example takes up tokens, a segment, and tokens that bear loss; a sequence has
room for so many of each.  Sequences are filled one after another: of the examples
that still fit, the next is the one whose demands have the largest dot product
with the room left, each measured against its limit.  Large examples thus go
first, small ones fill the gaps, and no limit runs out long before the others.

Documents are tokenized whole and cut into pieces of at most a sequence first.
Only the pieces' measures are shuffled.  Each partition packs its own pieces,
`BATCH_ROWS` at a time and in a fixed order, so a repeated task gives the same
sequences, and only the last sequences of a partition stay part empty.

Nulls: a null text has no token but the end.  Repeated rows are packed as often
as they occur.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from boxoffice.llm.common import hand_over_few_texts
from boxoffice.llm.tokens import token_ids

SEQUENCE_TOKENS = 4096
MAX_SEGMENTS = 256
BATCH_ROWS = 1 << 16


def fill(needs: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, int]:
    """A sequence number for each row of `needs` (one column per limit), and how many sequences there are."""
    kinds, kind_of = np.unique(needs, axis=0, return_inverse=True)
    if (kinds > limits).any():
        raise ValueError("an example is larger than a sequence")
    waiting = np.argsort(kind_of.ravel(), kind="stable")
    left = np.bincount(kind_of.ravel(), minlength=len(kinds))
    first = np.cumsum(left) - left
    kinds, demand = kinds.T.copy(), (kinds / limits).T.copy()
    into, n = np.empty(len(needs), np.int64), 0
    while left.any():
        if (left == 0).mean() > 0.2:
            kinds, demand, first, left = (x[..., left > 0] for x in (kinds, demand, first, left))
        room, fits = limits.copy(), left > 0
        while fits.any():
            best = np.argmax(np.where(fits, (room / limits) @ demand, -1.0))
            left[best] -= 1
            into[waiting[first[best] + left[best]]] = n
            room = room - kinds[:, best]
            fits = (left > 0) & (kinds <= room[:, None]).all(axis=0)
        n += 1
    return into, n


def pack(examples: DataFrame, limits: dict[str, int], length: str, order: list[str]) -> DataFrame:
    """Adds `sequence_id` and the example's `offset` in it.

    `limits` names the columns that add up in a sequence and the most that each may
    reach; `length` is the one that offsets count.  `order` are columns that
    tell the rows apart.
    """
    names, most = list(limits), np.array(list(limits.values()), np.int64)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in frames:
            held, rows = [*held, frame], rows + len(frame)
            if rows >= BATCH_ROWS:
                yield pd.concat(held, ignore_index=True)
                held, rows = [], 0
        if rows:
            yield pd.concat(held, ignore_index=True)

    def sequences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 40
        for rows in batches(frames):
            into, n = fill(rows[names].to_numpy(np.int64), most)
            rows = rows.assign(sequence_id=into + next_id).sort_values("sequence_id", kind="stable")
            yield rows.assign(offset=rows.groupby("sequence_id")[length].cumsum() - rows[length])
            next_id += n

    schema = StructType([*examples.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return examples.repartition(*order).sortWithinPartitions(*order).mapInPandas(sequences, schema)


def cut_documents(docs: DataFrame, ids: Column, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids in pieces of at most `most`: `doc_id`, `start`, `length`, `ids` and `doc_tokens`."""
    tokens = docs.select("doc_id", ids.alias("ids")).withColumn("doc_tokens", F.expr("octet_length(ids) div 4"))
    start = F.explode(F.expr(f"sequence(0L, doc_tokens - 1, {most}L)")).alias("start")
    pieces = tokens.select("doc_id", "ids", "doc_tokens", start)
    length = F.least(F.lit(most).cast("long"), F.col("doc_tokens") - F.col("start"))
    part = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.withColumn("length", length).withColumn("ids", part)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Where each piece of each document stands: every token bears loss, as in plain text."""
    hand_over_few_texts(docs)
    pieces = cut_documents(docs, token_ids(F.col("text"), tokenizer_file, end_id))
    measured = pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.lit(1).alias("segments"),
        F.col("length").alias("loss_tokens"),
    )
    limits = {"length": SEQUENCE_TOKENS, "segments": MAX_SEGMENTS, "loss_tokens": SEQUENCE_TOKENS}
    return pack(measured, limits, "length", ["doc_id", "start", "ids_crc32"]).drop("segments", "loss_tokens")
