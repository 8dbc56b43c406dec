"""Encoding and decoding whole texts with the merge rules of a byte-pair vocabulary.

The definition is a `tokenizers` file.  Its own normaliser and splitter turn a
stretch of text into pieces; the merging is done here.  The symbols of a piece form a
doubly linked list, and a priority queue holds every adjacent pair that a rule
joins, lowest rank first and leftmost among equals.  A merge makes entries of its
neighbours stale; they are skipped when they come up.  Decoding puts the vocabulary's
strings together again, the way the definition's decoder says.

No piece reaches from a character to white space behind it, so texts are
cut there, and each Python worker keeps the ids of the stretches that it has seen.
Where the definition drops white space and splits punctuation off, plain words need
neither normaliser nor splitter.

A null text counts as empty; empty texts have no ids.  Rows are independent, so
repeated rows, other columns and empty tables need no care.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_STRETCHES = 700_000
STRETCH = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
WORD = re.compile(r"[^ \t-\r]+")
PLAIN_WORD = re.compile(r"([^\W\d_]+)([.,:;!?]?)")


class BytePairs(dict):
    """The merge rules and vocabulary strings of one tokenizer definition; maps stretches of text to their ids, as bytes."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        parsed = json.loads(definition)
        model, decoder = parsed["model"], (parsed.get("decoder") or {}).get("type")
        unsupported = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model.get("type", "BPE") != "BPE" or unsupported or decoder not in (None, "ByteLevel"):
            raise ValueError(f"not a plain byte-pair tokenizer: {model.get('type')}, {unsupported}, decoder {decoder}")
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.byte_level = decoder == "ByteLevel"
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, rule in enumerate(model["merges"]):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        by_id = {i: s for s, i in (self.vocabulary | self.special).items()}
        strings = [by_id.get(i, "") for i in range(max(by_id, default=-1) + 1)]
        if self.byte_level:
            strings = [s.encode() if s in self.special else bytes(map(BYTE_OF.__getitem__, s)) for s in strings]
        self.strings = pa.array(strings, pa.binary())
        normal = self.normalizer.normalize_str("Ab, C") if self.normalizer else "Ab, C"
        apart = [piece for piece, _ in self.splitter.pre_tokenize_str("ab, c")] == ["ab", ",", "c"]
        self.plain = {"ab, c": str.lower, "Ab, C": str}.get(normal) if apart else None
        self.stretch = WORD if self.plain else STRETCH

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece."""
        symbols = [*piece[:-1], piece[-1] + self.word_end]
        ids = [self.vocabulary[s] for s in symbols if s in self.vocabulary]
        if len(ids) < 2:
            return ids
        n, merges = len(ids), self.merges
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        # An entry is rank * n + place, which sorts by rank and then by place.
        queue = [merges[pair][0] * n + at for at, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), n)
            right = after[at]
            found = merges.get((ids[at], ids[right]))
            if right < 0 or found is None or found[0] != rank:
                continue  # stale: one of the two has been merged with another symbol
            ids[at], ids[right] = found[1], -1
            after[at] = following = after[right]
            if following >= 0:
                before[following] = at
                if more := merges.get((found[1], ids[following])):
                    heappush(queue, more[0] * n + at)
            left = before[at]
            if left >= 0 and (more := merges.get((ids[left], found[1]))):
                heappush(queue, more[0] * n + left)
        return [i for i in ids if i >= 0]

    def __missing__(self, stretch: str) -> bytes:
        word = PLAIN_WORD.fullmatch(stretch) if self.plain else None
        if word and word[2]:
            found = self[word[1]] + self[word[2]]
        elif word and stretch.isascii():
            plain = self.plain(stretch)
            found = array("i", self.merge(stretch)).tobytes() if plain == stretch else self[plain]
        else:
            found = self.split_and_merge(stretch)
        if len(self) < CACHED_STRETCHES:  # frequent ones turn up early
            self[stretch] = found
        return found

    def split_and_merge(self, stretch: str) -> bytes:
        ids = array("i")
        for part in self.special_pattern.split(stretch) if self.special_pattern else [stretch]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                for piece, _ in self.splitter.pre_tokenize_str(part):
                    ids.extend(self.merge(piece))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as native 32-bit integers."""
        return b"".join(map(self.__getitem__, self.stretch.findall(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary strings of each row of ids, put together."""
        strings = pa.ListArray.from_arrays(ids.offsets, self.strings.take(ids.values), mask=ids.is_null())
        joined = pc.binary_join(strings, b"" if self.byte_level else b" ")
        if not self.byte_level:
            return joined.cast(pa.string())
        return pa.array([(text.as_py() or b"").decode(errors="replace") for text in joined], pa.string())


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write a byte as its Latin-1 character, and invisible ones as characters from 256 on."""
    invisible = [*range(33), *range(127, 161), 173]
    return {chr(256 + invisible.index(b) if b in invisible else b): b for b in range(256)}


BYTE_OF = _byte_characters()


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """One for each worker process, kept from task to task."""
    return BytePairs(definition)


def encode(text: Column, tokenizer_file: str) -> Column:
    """The token ids of each text, as an array."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        codec = byte_pairs(definition)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        values = pa.Array.from_buffers(pa.int32(), sum(map(len, ids)) // 4, [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(accumulate((len(i) // 4 for i in ids), initial=0), pa.int32()), values)

    # Else Spark would encode once more for each further use of the ids.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that each array of token ids stands for."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("string")
    def texts_of(arrays: pa.Array) -> pa.Array:
        return byte_pairs(definition).decode(arrays)

    return texts_of(ids)
