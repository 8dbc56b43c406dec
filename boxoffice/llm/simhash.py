"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other belong together.

A fingerprint bit is set if over half of the text's shingle hashes have it set.
All fingerprint pairs within `MAX_BITS` bits are found by joining a binary trie
with itself: two nodes are walked down together, differing bits add up, and a
pair of nodes is left as soon as it has more than it may have.

A plain walk from the root may spend all its errors at the top, where nearly
every node pair is still alive.  So the 64 bits are taken as a ring of
`MAX_BITS` + 1 blocks, and one trie starts at each block.  Whatever blocks the
errors fall into, from one of these starts the first j blocks hold fewer than j
errors, for every j (cycle lemma).  Each walk may therefore insist on no error in
the first block, one at most in the first two, and so on, and together they still
find every pair.

Spark deals out the top of each trie: rows with the same start and the same first
few bits form a group, and the walk goes on inside it.  Groups emit a forest that
links their close fingerprints, never the pairs themselves, so a large group of
near copies costs as many rows as it has members.

A text without words has fingerprint 0, which links like any other; a null text
has no words.  Documents with equal fingerprints are one trie leaf.  Null ids get
no component.  An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boxoffice.llm.common import hand_over_few_texts, small
from boxoffice.operators.components import connected_components
from boxoffice.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUP_CODES = 20_000
LEAF_PAIRS = 64
WALK_PAIRS = 1 << 18
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def shingle_hashes(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of `length` words, or of the whole text if it is shorter; ASCII letters in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= length:
        return np.array([xxh64_intdigest(joined, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-length]))
    spans = zip(starts.tolist(), (ends[length - 1 :] - 1).tolist(), strict=True)
    return np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts))


def fingerprint(hashes: np.ndarray) -> int:
    lanes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS.astype(np.int64)
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big")


def text_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            codes = [fingerprint(shingle_hashes(x, shingle_words)) for x in batch]
            yield pd.Series(np.array(codes, np.uint64).view(np.int64))

    return of(text)


def block_starts(max_bits: int) -> list[int]:
    return [64 * i // (max_bits + 1) for i in range(max_bits + 1)]


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Joins the sets of `i` and `j`; `root` holds each element's smallest fellow."""
    while len(i):
        a, b = root[i], root[j]
        differ = a != b
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def range_pairs(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All i in a0..a1 with all j in b0..b1, for each row of the four."""
    width = b1 - b0
    n = (a1 - a0) * width
    at = np.repeat(np.arange(len(n)), n)
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return a0[at] + k // width[at], b0[at] + k % width[at]


def trie_roots(codes: np.ndarray, max_bits: int, first_blocks: list[int]) -> np.ndarray:
    """For each of the sorted distinct `codes`, the first one that it is linked to, directly or through others.

    A trie node is a run of `codes` with the same leading bits.  `first_blocks` are
    the bit positions at which one more error becomes admissible.
    """
    root = np.arange(len(codes))
    whole = np.array([0]), np.array([len(codes)]), np.array([0]), np.array([len(codes)]), np.array([0])
    walks = [(0, whole)]
    while walks:
        depth, pairs = walks.pop()
        if len(pairs[0]) > WALK_PAIRS:
            half = len(pairs[0]) // 2
            walks += [(depth, tuple(x[:half] for x in pairs)), (depth, tuple(x[half:] for x in pairs))]
            continue
        a0, a1, b0, b1, errors = pairs
        done = ((a1 - a0) * (b1 - b0) <= LEAF_PAIRS) | (depth == 64)
        if done.any():
            i, j = range_pairs(a0[done], a1[done], b0[done], b1[done])
            near = np.bitwise_count(codes[i] ^ codes[j]) <= max_bits
            merge(root, i[near], j[near])
            a0, a1, b0, b1, errors = (x[~done] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64((1 << 64) - (1 << (63 - depth)))
        a, b = (np.searchsorted(codes, (codes[x] & above) | bit) for x in (a0, b0))
        allowed = sum(depth >= x for x in first_blocks) - 1
        same = a0 == b0
        parts = [
            (a0, a, b0, b, errors, np.full(len(a), True)),
            (a, a1, b, b1, errors, np.full(len(a), True)),
            (a0, a, b, b1, errors + 1, np.full(len(a), True)),
            (a, a1, b0, b, errors + 1, ~same),  # within one node, the mirror image of the line above
        ]
        down = [np.concatenate(x) for x in zip(*parts, strict=True)]
        alive = down[5] & (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= min(allowed, max_bits))
        # A node alone with itself has no pair left to find.
        alive &= ~((down[0] == down[2]) & (down[1] - down[0] == 1))
        walks.append((depth + 1, tuple(x[alive] for x in down[:5])))
    return root


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (`a`, `b`) that connect the `id`s of all distinct `code`s within `max_bits` bits, directly or through others."""
    starts = block_starts(max_bits)
    n = codes.count()
    top = min(max(0, ceil(log2(max(n, 1) / GROUP_CODES))), starts[1] if len(starts) > 1 else 64)
    turned = F.array(
        *[
            F.struct(
                F.lit(s).alias("start"),
                F.shiftleft("code", s).bitwiseOR(F.shiftrightunsigned("code", 64 - s) if s else F.lit(0)).alias("code"),
            )
            for s in starts
        ]
    )
    rows = codes.select("id", F.explode(turned).alias("x")).select("id", "x.start", "x.code")
    group = F.shiftrightunsigned("code", 64 - top) if top else F.lit(0).cast("long")

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        code = rows["code"].to_numpy().view(np.uint64)
        order = np.argsort(code)
        start = int(rows["start"].iat[0])
        blocks = sorted((s - start) % 64 for s in starts)
        root = trie_roots(code[order], max_bits, blocks)
        ids = rows["id"].to_numpy()[order]
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return rows.withColumn("top", group).groupBy("start", "top").applyInPandas(walk, "a long, b long")


def near_duplicates(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """`doc_id`, `code` (the fingerprint as a signed long), `component_id`, the smallest doc_id of its group, and `hub`, a code that names the group."""
    hand_over_few_texts(docs)
    coded = cut_lineage(docs.select("doc_id", text_fingerprint(F.col(text), shingle_words).alias("code")))
    classes = coded.groupBy("code").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    classes = cut_lineage(classes.where("least is not null"))
    # Codes are linked, not ids: texts that share an id need not be alike.
    linked = connected_components(fingerprint_links(classes.select(F.col("code").alias("id"), "code"), max_bits))
    hubs = linked.select("component").distinct().select(F.col("component").alias("code"), F.col("component").alias("hub"))
    members = linked.select(F.col("node").alias("code"), F.col("component").alias("hub")).unionByName(hubs)
    members = cut_lineage(classes.join(members, "code", "left").where("n > 1 or hub is not null"))
    least = members.where("hub is not null").groupBy("hub").agg(F.min("least").alias("component_id"))
    # Only classes of several documents, or linked to another class, differ from their own single row.
    shared = members.join(least, "hub", "left").select("code", "hub", F.coalesce("component_id", "least").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    joined = coded.join(small(cut_lineage(shared)), "code", "left")
    return joined.select("doc_id", "code", component.alias("component_id"), F.coalesce("hub", "code").alias("hub"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group; rows with a null id stay.

    Different texts may share an id.  Each then counts in the group of its own text,
    so one goes only where its group keeps another row.
    """
    found = cut_lineage(near_duplicates(docs).where("doc_id is not null"))
    repeated = cut_lineage(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    dropped = found.where("doc_id != component_id").select("doc_id")
    once = docs.join(small(cut_lineage(dropped.unionByName(repeated).distinct())), "doc_id", "left_anti").select(*docs.columns)
    if not repeated.limit(1).count():
        return once
    kept = found.where("doc_id = component_id").groupBy("hub", "doc_id").agg(F.min("code").alias("_code"))
    kept = cut_lineage(kept.join(repeated, "doc_id", "left_semi").select("doc_id", "_code"))
    several = docs.join(small(repeated), "doc_id", "left_semi").withColumn("_code", text_fingerprint(F.col("text")))
    several = several.join(small(kept), ["doc_id", "_code"], "left_semi").dropDuplicates(["doc_id", "_code"])
    return once.unionByName(several.select(*docs.columns))
