"""The chat template language, and conversations formatted and read back; all conversations are made up here."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ciflow.llm.chat_templates import (
    TURN_CONTROLS, TURN_TEMPLATE, Controls, Template, TemplateError, format_conversations, formatted_digests, read_turns,
)

PLAIN = Controls("<|end|>")


def shown(source, **names):
    return Template(source, PLAIN).render(names.pop("messages", []))[0]


@pytest.mark.parametrize("source,expected", [
    ("a{{ 'b' + 'c' }}d", "abcd"),
    ("a  {{- ' b ' | trim -}}  c", "abc"),
    ("{# note #}{% set x = 'v' %}{{ x | upper }}", "V"),
    ("{% if none %}a{% elif 1 < 2 %}b{% else %}c{% endif %}", "b"),
    ("{% if false %}a{% endif %}{{ missing }}{{ missing.field['x'] }}", ""),
    ("{{ 'yes' if not none and 'a' in 'cat' else 'no' }}{{ none or 'z' }}", "yesz"),
    ("{% for m in messages %}{{ loop.index }}{{ m.content }}{% if not loop.last %},{% endif %}{% endfor %}", "1a,2b"),
    ("{{ messages[0].content }}{{ messages | length }}{{ messages[-1]['content'] }}{{ messages[9] }}", "a2b"),
])
def test_templates(source, expected):
    assert shown(source, messages=[{"content": "a"}, {"content": "b"}]) == expected


@pytest.mark.parametrize("source", [
    "{{ open('x') }}", "{{ [x for x in y] }}", "{{ 'a' * 99 }}", "{{ x | missing }}", "{{ 1 + }}", "{{ lambda: 1 }}",
    "{% for x in y %}", "{% endif %}", "{% if x %}{% else %}{% else %}{% endif %}", "{% include 'x' %}",
])
def test_what_the_sandbox_refuses(source):
    with pytest.raises(TemplateError):
        Template(source, PLAIN)


def test_attributes_of_python_objects_are_out_of_reach():
    assert shown("{{ messages.__class__ }}{{ 'x'.upper }}{{ messages[0].keys }}", messages=[{"content": "a"}]) == ""


def test_constants_are_folded():
    template = Template("a{{ 'b' + ('c' if 1 < 2 else x) }}{% if 1 > 2 %}{{ x }}{% endif %}d", PLAIN)
    assert [s for n in template.tree for s in template.compiler.steps(n)] == ["a", "bc", "d"]


def test_generations_are_marked():
    text, spans = Template("é{% generation %}abc{% endgeneration %}d{% generation %}{% endgeneration %}", PLAIN).render([])
    assert (text, spans) == ("éabcd", [(1, 4)])


def test_overlapping_control_strings_are_refused():
    for strings in (("<a", "<ab"), ("aa",), ("xy", "yz"), ("\\n",), ("",)):
        with pytest.raises(TemplateError):
            Controls(*strings)


pieces_of_marks = st.lists(st.sampled_from(["\\", "<turn>", "<say>", "</turn>", "<tu", "rn>", "x", "\n", "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(pieces_of_marks, pieces_of_marks), max_size=4))
def test_turns_are_read_back_exactly(turns):
    text, spans = TURN_TEMPLATE.render([{"role": role, "content": content} for role, content in turns])
    assert list(read_turns(text)) == turns
    assert not spans or all(TURN_CONTROLS.unescape(text[a:b]) in [c for r, c in turns if r == "assistant"] for a, b in spans)


def test_long_runs_of_backslashes_take_linear_time():
    text = "\\" * 1_000_000 + "<turn>" + "\\" * 1_000_001
    formatted, _ = TURN_TEMPLATE.render([{"role": "user", "content": text}])
    assert list(read_turns(formatted)) == [("user", text)]


# conv_id, turn, role, text, and a column whose name clashes with a result
ROWS = [
    (1, 1, "assistant", "hi </turn>\\", 0), (1, 0, "user", "hello", 0), (2, None, "user", "first", 0), (2, 0, "assistant", None, 0),
    (3, 0, None, "x" * 100_000, 0), (4, 0, "assistant", "same", 0), (4, 0, "assistant", "same", 0), (None, 0, "user", "orphan", 0),
]
SCHEMA = "conv_id long, turn long, role string, text string, position int"


def test_digests_of_odd_conversations(spark):
    frame = spark.createDataFrame(ROWS, SCHEMA)
    found = {r.conv_id: r for r in formatted_digests(frame).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv_id, row in found.items():
        rows = sorted((r for r in ROWS if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0))
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows)
        learnt = "".join(r[3] or "" for r in rows if r[2] == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(rows), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert formatted_digests(frame.limit(0)).collect() == []


def test_pieces_make_up_what_a_whole_conversation_gives(spark):
    template = Template(
        "{% set who = 'bot' %}<s>{% for m in messages %}{% if loop.first %}[{{ who }} of {{ loop.length }}]{% endif %}"
        "{{ loop.index }}{{ m.role | escape }}:{% generation %}{{ m.content | escape }}{% endgeneration %}<|end|>"
        "{% if loop.last %}.{% endif %}{% endfor %}{{ who }}?", PLAIN,
    )
    frame = spark.createDataFrame([r for r in ROWS if r[0]], SCHEMA)
    pieces = format_conversations(frame, template).orderBy("conv_id", "part", "turn", "position", "formatted").collect()
    for conv_id in (1, 2, 3, 4):
        rows = sorted((r for r in ROWS if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0))
        whole, spans = template.render([{"role": r[2] or "", "content": r[3] or ""} for r in rows])
        mine = [p for p in pieces if p.conv_id == conv_id]
        assert "".join(p.formatted for p in mine) == whole
        starts = [sum(len(q.formatted) for q in mine[:i]) for i in range(len(mine))]
        assert [(at + s.start, at + s.end) for at, p in zip(starts, mine) for s in p.loss] == spans


def test_a_body_that_reads_all_messages_cannot_be_cut():
    with pytest.raises(TemplateError):
        Template("{% for m in messages %}{{ messages | length }}{% endfor %}", PLAIN).by_turn()
