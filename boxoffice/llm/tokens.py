"""Token ids of whole texts, by a public tokenizer file that ignores case and white space.

Such a tokenizer never joins characters across white space, nor a letter or digit
with the punctuation after it.  The ids of a text are therefore those of its
parts in a row, and each Python worker keeps the ids of the parts that it has
seen, which is several times faster than tokenizing every text anew.
"""

from __future__ import annotations

import struct
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 400_000

#: Byte-level vocabularies spell a byte as the Latin-1 character of that code, but invisible ones from 256 on.
_INVISIBLE = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_INVISIBLE)}


class TextIds(dict):
    """Maps words, with ASCII letters in lower case, to their ids: four bytes each, least significant first."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # Nothing to normalise or split, so the vocabulary can be asked at once.
            ids = [x.id for x in self.model.tokenize(word.decode("latin-1").translate(BYTE_CHARACTERS))]
            return struct.pack(f"<{len(ids)}I", *ids)
        return self.encode(text)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,:;!?")
        if len(stem) < len(word) and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self.encode_word(word)
        if len(self) < CACHED_WORDS:  # frequent words turn up early
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" in data:  # perhaps one of the special tokens, which do depend on case
            return self.encode(text)
        return b"".join(map(self.__getitem__, data.lower().split()))


@lru_cache(maxsize=1)
def text_ids(definition: str) -> TextIds:
    """One for each worker process, kept from task to task."""
    return TextIds(definition)


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """The ids of `text` and then `end_id`, as little-endian unsigned 32-bit numbers."""
    definition, end = Path(tokenizer_file).read_text(encoding="utf-8"), struct.pack("<I", end_id)

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        ids = text_ids(definition)
        return pd.Series([ids.of_text(x) + end for x in texts], dtype=object)

    return of(text)
