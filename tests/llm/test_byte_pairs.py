"""Token ids and decoded texts equal those of the tokenizers library."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxoffice.llm import byte_pairs
from tests.conftest import data_root

# Made up: special tokens, combining marks, odd white space, ligatures and repeated letters.
ODD = ["", " ", "a\x1cb \x85c", "É x́ ́y", "<|endoftext|>a <|startoftext|><|ENDOFTEXT|>", "don't 'S ΑΣ İstanbul ǅ ﬁ", "a b c  d \n", "テスト 🤖🏽 12345", "a" * 3000, "ab" * 999]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(spark, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(file)
    stored = spark.read.parquet(f"{data_root()}/odd/documents.parquet").select("text")
    texts = stored.unionByName(spark.createDataFrame([(t,) for t in [*ODD, None]], "text string"))
    coded = texts.withColumn("ids", byte_pairs.encode(F.col("text"), file)).withColumn("decoded", byte_pairs.decode(F.col("ids"), file))
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_other_models_are_refused():
    with pytest.raises(ValueError, match="byte-pair"):
        byte_pairs.BytePairs('{"model": {"type": "Unigram", "vocab": []}}')
