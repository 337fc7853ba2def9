"""Licence notices against a search that tries every place; all texts are made up here."""

from __future__ import annotations

import random
import re

from ciflow.llm import licenses


def brute_force(text, notices, threshold=0.8):
    words = re.sub(licenses.BETWEEN_WORDS, " ", (text or "").lower()).split()
    found = {}
    for label, notice in notices:
        own = re.sub(licenses.BETWEEN_WORDS, " ", notice.lower()).split()
        span = licenses.STRETCH * len(own)
        most = max(len(set(words[i : i + span]) & set(own)) for i in range(max(1, len(words) - span + 1)))
        if most >= threshold * len(set(own)):
            found[label, notice] = most / len(set(own))
    return found


def test_places_equal_a_search_of_every_place(spark):
    rng = random.Random(7)
    notices = [(f"n{i}", notice) for i, (_, notice) in enumerate(licenses.NOTICES)]
    filler = "the of to and software license public this is any copy work under terms see file".split()
    texts = [None, "", "licensed"]
    for _ in range(150):
        words = rng.choices(filler, k=rng.randint(0, 120))
        for _, notice in rng.sample(notices, rng.randint(1, 2)):
            own = [w for w in notice.split() if rng.random() > rng.choice([0, 0.1, 0.2, 0.3])]
            for _ in range(rng.randint(0, 6)):
                own.insert(rng.randint(0, len(own)), rng.choice(filler))
            at = rng.randint(0, len(words))
            words[at:at] = own
        texts.append("\n# ".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = licenses.notice_places(docs, "doc_id", "text", notices, 0.8).groupBy("id", "label").agg({"containment": "max"}).collect()
    found = {(r.id, r.label): round(r["max(containment)"], 6) for r in places}
    expected = {(i, label): round(c, 6) for i, text in enumerate(texts) for (label, _), c in brute_force(text, notices).items()}
    assert found == expected and len(expected) > 150


def test_of_like_notices_the_best_one_names_the_text(spark):
    # The Affero notice holds all words of the general one.
    like = {1: ["gpl-notice"], 5: ["lgpl-notice"], 7: ["agpl-notice", "gpl-notice"]}
    docs = spark.createDataFrame([(i, licenses.NOTICES[i][1]) for i in like], "doc_id long, text string")
    rows = licenses.notice_labels(licenses.notice_places(docs, "doc_id", "text", licenses.NOTICES, 0.8)).collect()
    assert {r.id: sorted(r.notice_labels) for r in rows} == like
