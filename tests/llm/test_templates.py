"""Test template rendering, constant folding and error handling. All messages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.template_compiler import ListSlice, Template
from tillroll.llm.template_syntax import Constant, Name, Output, TemplateError

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Héllo"},
]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 1 + 7 % 4 - -2 }} {{ 'a' ~ 1 ~ none }} {{ '}}\\n' }}", "6 a1 }}\n"),
        (
            "{{ messages[0].content | trim | upper }}{{ messages[-1]['role'][:4] }}",
            "HIassi",
        ),
        ("{{ not 1 == 2 and 'b' not in ['a'] or raise_exception('no') }}", "True"),
        (
            "{{ unset | default('d') }}{{ messages[5].role }}{{ 'y' if unset else 'n' }}",
            "dn",
        ),
        ("a  {#- note -#}  b {{- ' c ' -}} d", "ab c d"),
        (
            "{% for m in messages[1:] %}{{ loop.index }}/{{ loop.length }}{% endfor %}",
            "1/1",
        ),
        (
            "{% if messages | length > 2 %}a{% elif messages %}b{% else %}c{% endif %}",
            "b",
        ),
        ("{% set x = 1 %}{% if messages %}{% set x = 2 %}{% endif %}{{ x }}", "2"),
        (
            "{% set x = 1 %}{% for m in messages %}{{ x }}{% set x = 2 %}{% endfor %}{{ x }}",
            "111",
        ),
        ("{% set m = 0 %}{% for m in [4, 5] %}{{ m }}{% endfor %}{{ m }}", "450"),
        ("{{ messages[0].items }}{{ messages['append'] }}{{ 'a'['__class__'] }}", ""),
    ],
)
def test_rendering(source, expected):
    assert Template(source).render(messages=MESSAGES).text == expected


def test_constants_fold_into_one_output():
    source = "{% set a = b ~ '!' %}<{{ a | upper }}{% if off %}{{ x }}{% endif %}>{{ off or x }}"
    tree = Template(source, {"b": "s", "off": False}).tree
    assert tree[1:] == (Output(Constant("<S!>")), Output(Name("x")))


def expressions(inner):
    operators = st.sampled_from(["+", "-", "%", "~", "==", "<", "in", "and", "or"])
    binary = st.tuples(inner, operators, inner).map(" ".join)
    conditional = st.tuples(inner, inner, inner).map(
        lambda parts: "{} if {} else {}".format(*parts)
    )
    return (binary | conditional | inner.map("not {}".format)).map("({})".format)


@settings(deadline=None, max_examples=300)
@given(st.recursive(st.sampled_from("abcd"), expressions, max_leaves=8))
def test_constant_folding_preserves_results(expression):
    values = {"a": 0, "b": 3, "c": "text", "d": None}

    def try_render(*constant_names):
        template = Template(
            f"{{{{ {expression} }}}}", {name: values[name] for name in constant_names}
        )
        try:
            return template.render(**values)
        except TemplateError:
            return None

    assert try_render() == try_render("a", "c") == try_render(*values)


def test_rendered_slices_match_full_text_and_generation_spans():
    template = Template(
        "<{% for m in messages %}{{ loop.index }}{% generation %}{{ m.content }}{% endgeneration %}"
        "{{ ',' if not loop.last }}{% endfor %}>"
    )
    assert template.render(messages=MESSAGES) == ("<1 Hi ,2Héllo>", [(2, 6), (8, 13)])
    rendered_slices = [
        template.render(messages=ListSlice([m], i, 2)) for i, m in enumerate(MESSAGES)
    ]
    assert rendered_slices == [("<1 Hi ,", [(2, 6)]), ("2Héllo>", [(1, 6)])]
    assert template.renders_in_stretches("messages")


@pytest.mark.parametrize(
    "source",
    [
        "{{ messages.__class__ }}",
        "{{ open('x') }}",
        "{{ messages.pop() }}",
        "{% import 'os' %}",
        "{% if false %}{{ 1 | attr }}{% endif %}",
        "{{ 'a' * 9 }}",
        "{{ '%999999999s' % 1 }}",
        "{{ messages }}",
        "{{ 1 + 'a' }}",
        "{{ raise_exception('roles must alternate') }}",
        "{% if 1 %}",
        "{% endfor %}",
        "{{ 'open }}",
        "{{ }}",
        "{% for c in 'text' %}{% endfor %}",
        "{% for a in [1] %}" * 3 + "{% endfor %}" * 3,
        pytest.param("{% set a = [1] %}" + "{% set a = a + a %}" * 40, id="doubling"),
        pytest.param("{{ " + "(" * 5000 + "1" + ")" * 5000 + " }}", id="nesting"),
    ],
)
def test_invalid_or_unsafe_templates_raise_template_error(source):
    with pytest.raises(TemplateError):
        Template(source).render(messages=MESSAGES)
