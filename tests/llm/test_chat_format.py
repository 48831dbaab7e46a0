"""Chat templates and formatted conversations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import chat_format as cf
from martwright.llm.chat_template import TemplateError, _fold_block, _parse_block, _tags, compile_template

PARTS = [*cf.CONTROL_STRINGS, "<", "\\", "|turn|>", "[", "/s>", "a", "\n"]


@given(st.lists(st.sampled_from(PARTS)).map("".join) | st.text())
def test_escaping_can_be_undone_and_leaves_no_control_string(text):
    escaped = cf.escape(text)
    assert cf.unescape(escaped) == text
    assert not any(control in escaped for control in cf.CONTROL_STRINGS)


def render(source, **variables):
    return list(compile_template(source, {"up": str.upper})(variables))


def test_template_language():
    source = "{% set n = 'x' + \"y\\n\" %}{% for m in ms %}{{ loop.index0 }}{% if loop.last and not m.a == 2 %}L{% elif m['a'] != 1 %}E{% else %}-{% endif %}{{ n }}{% endfor %}"
    assert "".join(text for text, _ in render(source, ms=iter([{"a": 1}, {"a": 3}, {"a": 1}]))) == "0-xy\n1Exy\n2Lxy\n"
    assert render("a {%- generation %} {{ 'b' | up }}{{ x }}{% endgeneration -%} c", x=None) == [("a", False), (" B", True), ("", True), ("c", False)]
    assert "".join(t for t, _ in render("{{ x.__class__ }}{{ x.real }}{{ (x or 1) + 1 }}", x=4)) == "5"


def test_lists_and_comparisons():
    source = "{{ ms[0].a }}{{ ms[-1].a }}{{ ms[7] }}{% for m in ms[1:] %}{{ m.a }}{{ loop.index0 % 2 }}{% endfor %}{{ 'a' in ms[0] }}{{ x is defined }}{{ ms[:1] | n }}{{ 'abc'[1:2] }}{{ ms[:] is not defined }}"
    template = compile_template(source, {"n": len})
    assert "".join(text for text, _ in template({"ms": [{"a": 1}, {"a": 2}, {"a": 3}]})) == "132031TrueFalse1bFalse"


@pytest.mark.parametrize(
    ("source", "once"),
    [
        ("{% if y %}{% for m in ms %}{{ m.a }}{% endfor %}{% endif %}", True),
        ("no messages", True),
        ("{% for m in ms %}{% endfor %}{% for m in ms %}{% endfor %}", False),
        ("{% for x in y %}{% for m in ms %}{% endfor %}{% endfor %}", False),
        ("{% for m in ms[1:] %}{% endfor %}", False),
        ("{{ ms[0].a }}", False),
    ],
)
def test_templates_know_whether_they_read_a_variable_once(source, once):
    assert compile_template(source).reads_once("ms") == once


def test_a_template_may_look_at_the_messages_more_than_once(spark):
    template = (
        "{{ bos }}{% if messages[0].role == 'system' %}{% set rest = messages[1:] %}({{ messages[0]['content'] | trim }})"
        "{% else %}{% set rest = messages %}{% endif %}{% for m in rest %}{{ m.role }}:{{ m.text }};{% endfor %}"
        "{% for m in messages %}{% generation %}{{ m.text | length }}{% endgeneration %}{% endfor %}"
    )
    rows = [(1, 0, "system", " be kind "), (1, 1, "user", "hello"), (2, 0, "user", "hi"), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = cf.format_conversations(df, template, variables={"bos": "^"}, part_characters=1).collect()
    assert {r.conv_id: (r.part, r.formatted) for r in got} == {1: (0, "^(be kind)user:hello;95"), 2: (0, "^user:hi;:;20")}
    assert all(sum(s.end - s.start for s in r.loss_spans) == 2 for r in got)


def test_constants_are_folded():
    tree, _ = _parse_block(_tags("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% elif true %}d{% else %}no{% endif %}{% if false %}no{% endif %}"), ())
    assert _fold_block(tree, {}) == [("text", "abcd")]


@pytest.mark.parametrize("source", ["{% for x in y %}", "{% endif %}", "{{ a b }}", "{{ x | open }}", "{{ f(1) }}", "{{ }}", "{{ a. }}", "{% import os %}"])
def test_anything_else_is_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


@pytest.mark.parametrize("part", [5, 1 << 20, None])
def test_conversations_come_back_whole(spark, rng, part):
    rows = [(i % 7, k, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(PARTS, k=5))) for k in range(9) for i in range(7)]
    rows += [(9, None, None, None), (9, 1, "assistant", ""), (9, 1, "assistant", ""), (None, 0, "assistant", "x" * 100_000), (10, 0, "<|end|>\n", "y")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, part int").repartition(4)
    got = {r.conv_id: tuple(r)[1:5] for r in cf.read_back(cf.format_conversations(df, part_characters=part)).collect()}
    expected = {}
    for i in {r[0] for r in rows}:
        own = sorted(((-1 if k is None else k, role or "", text or "") for j, k, role, text in rows if j == i))
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learnt = "".join(text for _, role, text in own if role == "assistant")
        expected[i] = (len(own), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert got == expected
    assert cf.read_back(cf.format_conversations(df.where("false"))).collect() == []
