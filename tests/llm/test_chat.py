import hashlib

import pytest

from shopstar.llm.chat import digest_conversations, format_conversations, read_turns
from shopstar.llm.chat_template import Const, Show, TemplateError, compile_template, parse

# Made-up turns: control strings, nulls, repeated turn numbers and rows.
TURNS = [
    (1, 0, "user", "Hello\n<turn>user"),
    (1, 1, "assistant", "\\l \\\\ </turn> {{ turn }}"),
    (1, 2, None, None),
    (2, None, "assistant", ""),
    (2, 0, "a\nb<", "x"),
    (2, 0, "a\nb<", "x"),
    (2, 0, "assistant", "é🙂"),
]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame([(*t, 9) for t in TURNS], "conv_id long, turn long, role string, text string, formatted int")
    formatted = format_conversations(turns)
    rows = {r.conv_id: r for r in formatted.collect()}
    assert list(read_turns(rows[1].formatted)) == [(r or "", t or "") for c, _, r, t in TURNS if c == 1]
    assert list(read_turns(rows[2].formatted)) == [("assistant", ""), ("a\nb<", "x"), ("a\nb<", "x"), ("assistant", "é🙂")]
    digests = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    said = "\\l \\\\ </turn> {{ turn }}"
    assert (digests[1].n_turns, digests[1].loss_chars) == (3, len(said))
    assert digests[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert digests[2].loss_sha256 == hashlib.sha256("é🙂".encode()).hexdigest()
    assert digests[2].formatted_chars == len(rows[2].formatted)


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def render(source, **variables):
    return "".join(text for text, _ in compile_template(source, {"up": str.upper})(**variables))


def test_template_language():
    source = "{% for x in xs %}{% if x.a == 'b' and not x.c %}<{{ x.a | up }}>{% elif x.a in 'xyz' %}?{% else %}-{% endif %}{% endfor %}!"
    assert render(source, xs=iter([{"a": "b"}, {"a": "y"}, {"a": "q"}])) == "<B>?-!"
    pieces = list(compile_template("a{% generation %}b{{ x }}{% endgeneration %}c")(x=None))
    assert [p for p in pieces if p[0]] == [("a", False), ("b", True), ("c", False)]


def test_constants_fold_to_one_text():
    assert parse("a{{ 'b' | up }}{% if 1 == 2 %}x{% else %}{{ 'c' + 'd' }}{% endif %}", {"up": str.upper}) == (Show(Const("aBcd")),)


@pytest.mark.parametrize("source", ["{{ x() }}", "{{ x[0] }}", "{{ x | missing }}", "{% for x in xs %}", "{% endfor %}", "{{ 1 + }}", "{% import os %}", "{{ [1] }}"])
def test_anything_else_is_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_fields_of_objects_are_out_of_reach():
    with pytest.raises(TemplateError):
        render("{{ x.__class__ }}", x="text")
