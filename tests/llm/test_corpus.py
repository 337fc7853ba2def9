"""The corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ciflow.llm import (
    decontaminate, language_id, licenses, mixing, near_duplicates, pseudonyms, secrets, token_counts, token_files,
    vector_search,
)
from ciflow.llm.common import key_fraction
from ciflow.session import work_root
from tests.conftest import data_dir

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "...", "x", "it's  we're\n\n they'll", "a<|endoftext|> b", "日本語 é 🎉 \x1f", "word " * 30_000]


def frame(spark, texts, start=0):
    """Documents with an extra column whose name clashes with results."""
    rows = [(i, x, "mine") for i, x in enumerate(texts, start)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language_id.document_languages(spark, data_dir("sf0.01"))
    right = found.join(docs, "doc_id").filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_language_spans_and_odd_texts(spark):
    german, english = "der hund und die katze schlafen heute lange", "the dog and the other cats are sleeping today"
    labelled = spark.createDataFrame(
        [(i, text, lang) for i, (text, lang) in enumerate([(german, "de"), (english, "en")] * 20)], "doc_id long, text string, lang string"
    )
    model = language_id.train(labelled)
    mixed = f"{english} {german}"
    rows = language_id.identify(frame(spark, [mixed, *ODD_TEXTS]), model, switch_penalty=6.0).orderBy("doc_id").collect()
    assert [(mixed[s.start : s.end], s.lang) for s in rows[0].lang_spans] == [(english, "en"), (german, "de")]
    assert [r.lang_pred for r in rows[1:5]] == ["und"] * 4 and rows[-1].lang_pred != "und"
    assert language_id.identify(frame(spark, ["text"]), language_id.train(labelled.limit(0))).first().lang_pred == "und"


def test_rare_languages_of_one_script_are_told_apart(spark):
    # made up for the test: everyday words of three languages, two of them very rare
    words = {
        "en": "the house and its garden were quiet that evening while they waited for some news from town",
        "ru": "это было давно когда мы жили вместе и каждый вечер ходили гулять по старому городу или читали",
        "uk": "це було давно коли ми жили разом і щовечора ходили гуляти старим містом або читали його вірші",
    }
    rng = random.Random(8)
    rows = [(i, "uk" if i % 300 == 0 else "ru" if i % 300 == 1 else "en") for i in range(6000)]
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in rows]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_documents=50)
    asked = [" ".join(rng.choices(words[lang].split(), k=12)) for lang in ("ru", "uk") * 20]
    found = language_id.identify(frame(spark, asked), model).orderBy("doc_id").collect()
    assert sum(r.lang_pred == lang for r, lang in zip(found, ("ru", "uk") * 20, strict=True)) >= 39


def test_viterbi_equals_the_best_of_all_labellings():
    from itertools import product

    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 6, 1])
    scores = -rng.random((lengths.sum(), 2)).astype(np.float32) * 3
    labels, at = language_id.viterbi(scores, lengths, 1.0), 0
    for n in lengths:
        value = lambda path, at=at: sum(scores[at + i, k] for i, k in enumerate(path)) - sum(a != b for a, b in zip(path, path[1:], strict=False))
        assert value(tuple(labels[at : at + n])) == pytest.approx(max(map(value, product(range(2), repeat=int(n)))), abs=1e-4)
        at += n


def test_every_prefix_has_the_tokenizers_count(spark):
    random.seed(5)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'re", "é", "12", "!", "🎉", "<|endoftext|>", "\t", "ing"]
    texts = [*ODD_TEXTS[:-1], *("".join(random.choices(parts, k=12)) for _ in range(60))]
    tokenizer = Tokenizer.from_file(BYTES)
    counted = token_counts.count_prefixes(frame(spark, texts), BYTES)
    for row in counted.collect():
        text = row.text or ""
        expected = [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(row.token_steps, np.int8), dtype=int).tolist() == expected
    some = counted.filter("doc_id = 5").select(
        token_counts.tokens_before(F.col("token_steps"), F.lit(4)).alias("n"),
        token_counts.longest_prefix(F.col("token_steps"), F.lit(2)).alias("cut"),
    )
    n, cut = some.first()
    assert n == len(tokenizer.encode("it's", add_special_tokens=False).ids) and cut >= 4


def test_token_files_round_trip(spark, tmp_path):
    texts = ODD_TEXTS + ["plain words"] * 3
    index = token_files.write_sequences(frame(spark, texts), WORDS, str(tmp_path / "files"), length=64)
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    for row, text in zip(token_files.read_documents(index).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids, mask = token_files.SequenceFile(index.first().file).sequence(0)
    assert len(ids) == len(mask) == 64


@pytest.mark.parametrize("edits", [0.02, 0.035])  # the second leaves most pairs close to the threshold
def test_near_duplicates_equal_brute_force(spark, edits):
    random.seed(2)
    base = [random.choices("abcdefghijklmnop", k=60) for _ in range(4)]
    texts = [" ".join(w if random.random() > edits else random.choice("QRSTUVWXYZ") for w in random.choice(base)) for _ in range(60)] + [None, "", "one two", "ONE two"]
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"\S+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_altered_benchmark_passages_are_found(spark):
    random.seed(3)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    item = [word() for _ in range(30)]
    altered = [w if i % 8 else "other" for i, w in enumerate(item)]
    noise = [" ".join(word() for _ in range(50)) for _ in range(3)]
    docs = frame(spark, [noise[0], f"{noise[1]} {' '.join(altered).upper()}! {noise[2]}", *ODD_TEXTS])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "x")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, items).orderBy("doc_id").collect()] == [(1, 7), (6, 9)]
    assert decontaminate.find_passages(docs, items.limit(0)).isEmpty()


def test_seeds_cover_every_allowed_change():
    for n in range(decontaminate.SPAN, 17):
        for changed in combinations(range(n), n - math.ceil(0.75 * n)):
            words = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            other = words.copy()
            other[list(changed)] += np.uint64(1)
            assert any((a == b).any() for a, b in zip(decontaminate.seeds(words), decontaminate.seeds(other), strict=True)), (n, changed)


def test_passages_with_every_fourth_word_or_the_first_replaced_are_found(spark):
    items = [[f"item{i}word{k}" for k in range(n)] for i, n in enumerate([100, 8, 12])]
    texts = [" ".join("other" if k % 4 == 3 else w for k, w in enumerate(items[0])), " ".join(["other", *items[1][1:]]),
             " ".join("other" if k in (4, 5, 7) else w for k, w in enumerate(items[2])), " ".join(["a", "b", "c", *items[1][3:]])]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_passages(frame(spark, texts), benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 0, 12), (1, 1, 7), (2, 2, 9)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = ["What is the capital of France?", "水の沸点は何度ですか、そして氷の融点は", "中国的首都", "ประเทศไทยมีกี่จังหวัด", "the capital of Spain"]
    texts = ["Quiz: what is the CAPITAL of France? what is the capital of France", "what is the capital", "of France",
             "問題。水の沸点は何度ですか、そして雪の融点は？", "问：中国的首都是哪里", "ประเทศไทยมีกี่จังหวัดครับ", "中国的城市", "the capital of France"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_passages(frame(spark, texts).coalesce(1), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (3, 1), (4, 2), (5, 3)]


def test_raking_meets_all_targets():
    tokens = np.random.default_rng(4).integers(50, 100, (3, 4)).astype(float)
    targets = [np.array([0.3, 0.3, 0.4]), np.full(4, 0.25)]
    values = [axis.ravel() for axis in np.indices(tokens.shape)]
    kept = tokens * mixing.rake(tokens.ravel(), values, targets, 0.4).reshape(tokens.shape)
    assert kept.sum() == pytest.approx(0.4 * tokens.sum())
    assert kept.sum(1) / kept.sum() == pytest.approx(targets[0], abs=1e-4) and kept.sum(0) / kept.sum() == pytest.approx(targets[1], abs=1e-4)


def test_mixing_keeps_every_row(spark):
    docs = frame(spark, ODD_TEXTS)
    docs = mixing.add_topics(docs, mixing.fit_topics(docs), RANKS).withColumn("source", F.when(F.col("doc_id") > 3, "web"))
    mixed = mixing.mix(docs, {"source": 0.5, "topic": 0.5})
    assert mixed.count() == len(ODD_TEXTS) and mixed.filter("sampled is null").isEmpty()
    assert mixing.mix(docs.limit(0), {"source": 0.5, "topic": {"1": 1.0}}).isEmpty()


def test_halves_of_a_text_share_its_topic(spark):
    rng = random.Random(3)
    subjects = [["".join(rng.choices("abcdefghij", k=8)) for _ in range(60)] for _ in range(6)]  # made-up words of six subjects
    common = ["".join(rng.choices("klmnop", k=7)) for _ in range(40)]
    halves = [" ".join(rng.choices(subjects[i // 2 % 6], k=25) + rng.choices(common, k=25)) for i in range(600)]
    docs = frame(spark, [*halves, "日本語の文章です" * 20, " " * 1_000_000])
    topics = mixing.fit_topics(docs)
    rows = mixing.add_topics(docs, topics, RANKS).orderBy("doc_id").collect()
    alike = sum(a.topic == b.topic for a, b in zip(rows[:600:2], rows[1:600:2], strict=True))
    assert alike > 270 and len({r.topic for r in rows}) >= 6
    assert rows[600].n_tokens > 100 and rows[0].n_tokens > 50
    assert not mixing.fit_topics(docs.limit(0)).any()


def test_topics_are_learnt_from_all_texts(spark):
    rng = random.Random(8)
    subjects = [["".join(rng.choices("abcdefghij", k=8)) for _ in range(40)] for _ in range(4)]  # made-up words of four subjects
    ids = spark.range(9000).select("id", (key_fraction(F.col("id"), 8) > 0.6).alias("late")).orderBy("id").collect()
    rare = {r.id for r in [r for r in ids if r.late][:90]}  # none of them among the first half by hash
    docs = frame(spark, [" ".join(rng.choices(subjects[3 if i in rare else i % 3], k=25)) for i in range(9000)])
    rows = mixing.add_topics(docs, mixing.fit_topics(docs), RANKS).select("doc_id", "topic").collect()
    assert len({r.topic for r in rows}) == 4 and len({r.topic for r in rows if r.doc_id in rare}) == 1


def test_contradicting_targets_are_reported():
    cells, first, second = np.array([10.0, 10.0]), np.array([0, 1]), np.array([0, 1])
    with pytest.warns(UserWarning, match="can't be met"):
        mixing.rake(cells, [first, second], [np.array([0.9, 0.1]), np.array([0.1, 0.9])], 0.3, rounds=50)


def test_many_small_sources_each_get_their_share(spark):
    sizes = [10] * 100 + [1] * 1000
    docs = spark.createDataFrame([(i, f"source{i}", n) for i, n in enumerate(sizes)], "doc_id long, source string, n_tokens long")
    rows = mixing.mix(docs, {"source": 0.5}).orderBy("doc_id").collect()
    kept = np.array([r.sampling_rate * r.n_tokens for r in rows])
    assert kept[100:].sum() / kept.sum() == pytest.approx(1000 / (1000 + 100 * math.sqrt(10)), abs=1e-4)


def test_secret_spans(spark):
    # credentials made up for the test
    texts = ["api_key = 'abcdef1' and token: abc", "AKIA" + "A1" * 9, "deadbeef" * 4, "key gH7fK2mQ9xZ4vB8nL1pR6tW3yU5 of ordinary_name_of_things", *ODD_TEXTS]
    plain = frame(spark, ["these are ordinary words of ordinary names and things in longer sentences"] * 3000, 100)
    ratios = secrets.train(frame(spark, texts[:3]).union(plain))
    found = secrets.find_secrets(frame(spark, texts), ratios).orderBy("doc_id").select(secrets.span_text(F.col("secret_spans")).alias("s")).collect()
    assert [r.s for r in found[:4]] == ["assign:0:18", "access:0:22", "hex:0:32", "random:4:31"] and not any(r.s for r in found[4:])


def test_license_places_and_notices(spark):
    texts = ["MIT License, mit license", "cc-by CC BY", "All rights\nreserved", "x\nAll rights reserved.", *ODD_TEXTS]
    rows = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in rows[:4]] == [
        (4, 2, 0, 2, "mit"), (4, 2, 0, 2, "cc-by"), (3, 0, None, None, "rights-reserved"), (4, 0, None, None, "rights-reserved")]
    assert rows[-1].n_words == 30_000


def test_wrapped_notices_are_found_at_every_place(spark):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    gpl = "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public\n * License */"
    scattered = "use of source {0} binary forms {0} redistribution with {0} without modification {0} are permitted".format("word " * 12)
    texts = [*("word " * n + bsd + " word" * 50 for n in range(0, 40, 3)), gpl.format(""), gpl.format("Affero "), scattered,
             "Licensed under\nCC BY 4.0", "Licensed under\nCC BY-NC 4.0"]
    rows = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["bsd-notice"] * 14 + [
        "gpl,gpl-notice", "agpl-notice,gpl-notice", "", "cc-by,cc-by-notice", "cc-by,cc-by-nc-notice,cc-by-notice"]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 5) / 4]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 5), (303, []), (304, [9.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    found = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 7)
    expected = set()
    for q, a in rows[::50]:
        scores = sorted((-sum(int(x * 1024) * int(y * 1024) for x, y in zip(a, b, strict=True)), i) for i, b in rows if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_pseudonyms_are_consistent_and_distinct(spark):
    # people, addresses and numbers made up for the test
    texts = ["Anna Miller <anna@mail.example.com>, 4111 1111 1111 1111", "ANNA@mail.example.com met Анна Петрова", "10.1.2.3 and 10.1.2.4", *ODD_TEXTS]
    docs = frame(spark, texts)
    rows = pseudonyms.pseudonymise(docs, b"key").orderBy("doc_id").collect()
    first, second, third = (r.text for r in rows[:3])
    assert not re.search("Anna M|anna@|4111|Петрова|10.1.2", first + second + third, re.I)
    mail = r"\S+?@[\w.]+"
    assert re.search(mail, first)[0].strip("<").lower() == re.search(mail, second)[0].lower()
    assert re.match(r"[A-Z][a-z]+", first) and re.search(r"[А-Я][а-я]+ [А-Я][а-я]+ов", second)
    assert len(set(third.split(" and "))) == 2
    assert [(r.text, r.n_replaced) for r in rows[3:]] == [(x, 0) for x in ODD_TEXTS]


def test_people_are_found_by_name_context_and_later_mentions(spark):
    # people made up for the test
    texts = ["John Smith met Mary Jones. Later Smith left, and Mary stayed.", "We asked Dr. Okonkwo; Okonkwo agreed.",
             "Name: Zanele Dlamini\nCity: Durban", "Kind regards,\nThabo Nkosi", "Ελένη Παππά και Παππά", "王小明先生说，王小明不来。",
             "Anna Miller wrote. Miller and Anna agree.", "The United States and New York are places."]
    rows = pseudonyms.pseudonymise(frame(spark, texts), b"key").orderBy("doc_id").collect()
    assert not re.search("John|Smith|Mary|Jones|Okonkwo|Zanele|Dlamini|Thabo|Nkosi|Ελένη|Παππά|小明|Anna|Miller", " ".join(r.text for r in rows))
    first = re.fullmatch(r"(\S+) (\S+) met (\S+) (\S+)\. Later (\S+) left, and (\S+) stayed\.", rows[0].text)
    assert first[2] == first[5] and first[3] == first[6]
    assert [r.n_replaced for r in rows] == [6, 2, 2, 2, 3, 2, 4, 0] and "City: Durban" in rows[2].text


def test_pipeline_runs_over_odd_tables(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    before = set(os.listdir(work_root(spark).removeprefix("file:")))
    index = corpus_pipeline.run(spark, data_dir("odd"))
    left = {x.rsplit("-", 1)[0] for x in set(os.listdir(work_root(spark).removeprefix("file:"))) - before}
    assert left == {"token-files", "token-index"}  # all other tables are gone
    assert 0 < index.count() < docs.count() and "start" in index.columns
