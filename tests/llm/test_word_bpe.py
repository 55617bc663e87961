"""Word BPE against the tokenizers library; all texts are made up for the tests."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from wayfarer.llm.jobs import WORD_TOKENIZER_FILE
from wayfarer.llm.word_bpe import encode_word_texts, read_word_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
ODD_TEXTS = [
    "", " \n\t ", "one", "!!", "ΣΑΣ σας İstanbul été \U0001f642", "x" * 5000, "ab" * 40_000, "a\x1cb \x1d! \x85c\xa0d",
    "a<|endoftext|>b", "<|ENDOFTEXT|> <|startoftext|>", "<|", "it's we'll 'sun 12 ³½", "don't'st",
]


@pytest.fixture(scope="module")
def encoder():
    return read_word_encoder(PATH)


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.mark.parametrize("alphabet", ["ab", "aein rst", "abcdefghijklmnopqrstuvwxyz", "abé Σσς\n '.st<|>0123中"])
def test_ids_equal_the_library(encoder, reference, alphabet):
    rng = random.Random(alphabet)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(70))) for _ in range(3000)]
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [e.ids for e in expected]


def test_odd_texts_and_decoding_equal_the_library(encoder, reference):
    for text in ODD_TEXTS:
        ids = encoder.encode([text])[0]
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == reference.decode(ids.tolist(), skip_special_tokens=False)


def test_long_and_short_words_take_the_same_tokens(encoder):
    rng = random.Random(2)
    words = sorted(("".join(rng.choices("aeinrst", k=rng.randrange(1, 30))).encode() for _ in range(500)), key=len, reverse=True)
    assert encoder._encode_short(words) == [encoder._encode_long(w) for w in words]


def test_every_row_is_returned_once(spark, encoder, reference):
    rows = [(k, t, "kept") for k, t in enumerate([None, *ODD_TEXTS, "one", "one"])] + [(None, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded), ids))
    found = encode_word_texts(docs, encoder, ["doc_id"], with_ids=True)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert encode_word_texts(docs.limit(0), encoder, ["doc_id"]).count() == 0
