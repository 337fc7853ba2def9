"""Generated payloads: the codecs agree with the brute-force decoder on any text."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ciflow.functions.payloads import decode_builds, decode_webhooks
from tests.test_payloads import py_build, py_webhook

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=8),
)
documents = st.recursive(
    scalars,
    lambda inner: st.one_of(
        st.lists(inner, max_size=3),
        st.dictionaries(st.sampled_from(["repo", "Repo", "number", "webhook", "x"]), inner, max_size=4),
    ),
    max_leaves=8,
)
# Made-up damage to valid JSON: cut off, trailing text, stray brackets, wrappers, single quotes.
SUFFIXES = ["", " ", "\n", "]", "}", " ]", ",", ", 1", " x", "{}", "]]", "[", '"']


@st.composite
def payloads(draw):
    doc = draw(documents)
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    how = draw(st.sampled_from(["as is", "suffix", "cut", "prefix", "quotes", "repeat"]))
    if how == "suffix":
        text += draw(st.sampled_from(SUFFIXES))
    elif how == "cut" and text:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif how == "prefix":
        text = draw(st.sampled_from([" ", "[", "{", "\t"])) + text
    elif how == "quotes":
        text = text.replace('"', "'")
    elif how == "repeat" and text.startswith("{") and len(text) > 2:
        text = '{"repo":"first",' + text[1:]
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=50, max_size=150))
def test_generated_values_decode_like_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    hooks = {(r.value, r.repo, r.reason) for r in decode_webhooks(df).collect()}
    assert hooks == {(v, *py_webhook(v)) for v in values}
    built = {(r.value, r.number, r.repo, r.reason) for r in decode_builds(df).collect()}
    assert built == {(v, *py_build(v)) for v in values}
