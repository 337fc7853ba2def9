"""Texts of a million characters without blanks, and empty tables; all texts are made up here."""

from __future__ import annotations

import base64
import gc
import os
import random
import time
import weakref

import pytest
from tokenizers import Tokenizer

from ciflow.llm import common, language_id, licenses, pseudonyms, secrets, token_counts, token_files, vector_search

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
IMAGE = base64.b64encode(random.Random(1).randbytes(750_000)).decode()  # as in a text with an embedded image
LONG = {
    "letters": "a" * 1_000_000, "quotes": '"' * 1_000_000, "dashes": "A-" * 500_000, "spaced quotes": '" ' * 500_000,
    "ends": "<|endoftext|>" * 75_000, "image": IMAGE, "letters and @": "a" * 1_000_000 + " @",
}
RATIOS = [0.1] * secrets.WIDTH**2


def documents(spark, texts):
    return spark.createDataFrame([(i, x, "mine") for i, x in enumerate(texts)], "doc_id long, text string, id string")


def test_token_counts_of_long_texts(spark):
    tokenizer = Tokenizer.from_file(BYTES)
    counted = token_counts.count_prefixes(documents(spark, LONG.values()), BYTES).select("doc_id", "n_tokens").collect()
    whole = [len(tokenizer.encode(x, add_special_tokens=False).ids) for x in LONG.values()]
    assert [r.n_tokens for r in sorted(counted)] == whole


def test_secrets_in_long_texts(spark):
    start = time.monotonic()
    rows = secrets.find_secrets(documents(spark, LONG.values()), RATIOS).select("doc_id", "secret_spans").collect()
    spans = {name: row.secret_spans for name, row in zip(LONG, sorted(rows), strict=True)}
    assert [(s.start, s.end, s.kind) for s in spans["letters"]] == [(0, 1_000_000, "hex")]
    assert [(s.start, s.end, s.kind) for s in spans["image"]] == [(0, len(IMAGE), "random")]
    assert not spans["quotes"] and time.monotonic() - start < 60


def test_pseudonyms_in_long_texts(spark):
    start = time.monotonic()
    texts = [*LONG.values(), "a" * 100_000 + " mail anna@example.org, anna@example.org"]
    rows = pseudonyms.pseudonymise(documents(spark, texts), b"made up for the test").orderBy("doc_id").collect()
    assert [r.text for r in rows[:-1]] == texts[:-1]
    assert rows[-1].n_replaced == 2 and "anna" not in rows[-1].text and rows[-1].id == "mine"
    assert time.monotonic() - start < 60


def test_words_are_encoded_as_the_whole_tokenizer_does():
    rng, tokenizer = random.Random(2), Tokenizer.from_file(WORDS)
    letters = [chr(c) for c in [*range(33, 127), *range(0xA1, 0x250), 0x301, 0x3A3, 0x4E2D, 0x1F600]]
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(30)) for _ in range(300)]
    texts += ["It's WE'LL 2024 <|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", "İstanbul ΣΑΣ é"]
    encoder = token_files.WordEncoder(WORDS)
    found = [list(memoryview(x).cast(encoder.dtype.char)) for x in encoder.encode(texts)]
    assert found == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_words_are_encoded_once_whatever_their_case_and_punctuation():
    encoder = token_files.WordEncoder(WORDS)
    encoder.encode(["Garden garden GARDEN, gärten", "(garden) Gärten,"])
    assert set(encoder.known) == {"garden", "gärten", "garden,", "(garden)", "gärten,", ",", "(", ")"}


def test_a_worker_drops_an_operators_words_when_another_operator_runs():
    encoder = common.kept(token_files.WordEncoder, WORDS)
    assert common.kept(token_files.WordEncoder, WORDS) is encoder  # the next task finds its words
    left = weakref.ref(encoder)
    del encoder
    language_id.LanguageModel({}, {}, ["en"]).score("some words")
    gc.collect()
    assert left() is None


def test_tokenizers_that_keep_blanks_encode_whole_texts():
    encoder, text = token_files.WordEncoder(BYTES), " It's  a garden\n"
    assert list(memoryview(encoder.encode([text])[0]).cast(encoder.dtype.char)) == Tokenizer.from_file(BYTES).encode(text).ids


def test_words_with_a_common_start_share_its_counts():
    class Counted(dict):
        asked = 0

        def __contains__(self, token):
            self.asked += 1
            return super().__contains__(token)

    counter, tokenizer = token_counts.PrefixCounter(BYTES), Tokenizer.from_file(BYTES)
    counter.vocab = Counted(counter.vocab)
    words = sorted(" incomprehensibilities" + a + b for a in "aeiouäö" for b in "bcdfghklmn")
    steps = [counter.steps(x) for x in words]
    assert [sum(memoryview(x).cast("b")) for x in steps] == [len(tokenizer.encode(x).ids) for x in words]
    assert counter.vocab.asked < 10 * len(words)


@pytest.mark.parametrize("job", [
    lambda d: token_counts.count_prefixes(d, BYTES), lambda d: secrets.find_secrets(d, RATIOS), licenses.find_licenses,
    lambda d: pseudonyms.pseudonymise(d, b"made up for the test"),
    lambda d: vector_search.top_k(d.selectExpr("doc_id AS vec_id", "array(1f) AS embedding"), d.selectExpr("doc_id AS vec_id", "array(1f) AS embedding")),
], ids=["token counts", "secrets", "licences", "pseudonyms", "vector search"])
def test_empty_tables_stay_empty(spark, job):
    assert job(documents(spark, ["x"]).limit(0)).collect() == []


def test_no_documents_give_no_token_files(spark, tmp_path):
    index = token_files.write_sequences(documents(spark, ["x"]).limit(0), WORDS, str(tmp_path / "files"))
    assert token_files.read_documents(index).collect() == []
