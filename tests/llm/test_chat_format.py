"""Tests for chat templates and formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.chat_format import (
    INSTRUCTION_BRACKETS,
    ROLE_HEADERS,
    format_conversations,
    compute_round_trip_digests,
)
from martwright.llm.template_compiler import compile_template, fold_constants
from martwright.llm.template_syntax import Constant, Name, Output, TemplateError, parse
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import generate_text, table


def for_each(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ 1 + 2 * 3 - -1 }},", "8,8,"),
        ("{{ '<' + m.role | upper + '>' }}", "<USER><TOOL>"),
        ("{{ m['content'] | trim }}{{ ';' if not loop.last }}", "a;b"),
        (
            "{% if loop.index0 % 2 == 1 %}odd{% elif m.role in ['user', 'x'] %}user{% else %}?{% endif %}",
            "userodd",
        ),
        (
            "{% set n = loop.index ~ '/' ~ loop.length %} {{- n -}} {# nothing -#} ",
            "1/22/2",
        ),
        ("{% for c in m.role %}{{ c if loop.first or loop.last }}{% endfor %}", "urtl"),
        (
            "{{ m.missing or 'none' }}{{ m.role not in 'user' and '}}\\n' or '' }}",
            "nonenone}}\n",
        ),
        ("{{ m.__class__ }}{{ m.role.upper }}{{ m.role[9] }}{{ m.role[-1] }}", "rl"),
    ],
)
def test_templates_render_expected_output(body, expected):
    messages = [{"role": "user", "content": " a "}, {"role": "tool", "content": "b"}]
    assert compile_template(for_each(body), {})(messages) == (expected, [])


def test_folds_constant_expressions():
    source = "{{ begin ~ (2 * 3) }}{% if terse or x %}a{% else %}{{ x }}{% endif %}b{{ x if terse else 1 // 0 }}"
    assert fold_constants(parse(source), {"begin": "<", "terse": True}) == [
        Output(Constant("<6ab")),
        Output(Name("x")),
    ]


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        "{% for m in messages %}",
        "{{ messages[0] }}" + for_each(""),
        *map(
            for_each,
            [
                "{{ open('x') }}",
                "{{ secret }}",
                "{{ m | eval }}",
                "{{ 'a' * 9 }}",
                "{{ m",
                "{{ m %}",
            ],
        ),
        *map(
            for_each,
            [
                "{% import os %}",
                "{% set messages = 1 %}",
                "{% if m %}{% endfor %}",
                "{{ (m }}",
                "{{ }}",
            ],
        ),
        for_each(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [
            *INSTRUCTION_BRACKETS.control_strings,
            *ROLE_HEADERS.control_strings,
            *"␛<[/] a😀",
            "s>",
            "INST]",
        ]
    )
).map("".join)
TURNS = st.lists(
    st.tuples(
        st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
        st.lists(ADVERSARIAL_TEXT).map("\n".join),
    ),
    min_size=2,
)


@settings(deadline=None)
@given(TURNS)
@pytest.mark.parametrize(
    ("chat_format", "trained_end"),
    [(INSTRUCTION_BRACKETS, ""), (ROLE_HEADERS, "<|im_end|>")],
)
def test_turns_round_trip_and_chunked_render_matches_full_render(
    chat_format, trained_end, turns
):
    render = compile_template(chat_format.template, chat_format.constants)
    messages = [
        {"role": chat_format.escaped(role), "content": chat_format.escaped(text)}
        for role, text in turns
    ]
    assert not any(
        control in message["content"]
        for message in messages
        for control in chat_format.control_strings
    )
    text, spans = render(messages)
    assert chat_format.turns(text) == turns
    training_texts = [chat_format.unescaped(text[start:end]) for start, end in spans]
    assert training_texts == [
        content + trained_end for role, content in turns if role == "assistant"
    ]
    assert (
        render(messages[:1], 0, len(turns))[0] + render(messages[1:], 1, len(turns))[0]
        == text
    )


def test_round_trip_preserves_edge_case_rows_and_long_conversations(spark):
    conversations = {
        1: [
            (0, "user", "</s>"),
            *((1, "assistant", text) for text in "aab"),
            (None, None, None),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"é{turn}")
            for turn in range(-3, 30)
        ],
        None: [(0, "assistant", generate_text(0, 100_000))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns_df = table(
        spark,
        rows,
        "conv_id long, turn long, role string, text string",
        clashing="key part messages",
    )
    formatted_df = format_conversations(turns_df, turns_per_part=8)

    def compute_expected_digests(turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        training_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(training_text),
            sha256(training_text.encode()).hexdigest(),
        )

    expected = [
        (conv_id, *compute_expected_digests(turns))
        for conv_id, turns in conversations.items()
    ]
    assert_rows(
        compute_round_trip_digests(formatted_df).drop("formatted_chars"), expected
    )
    parts = [
        text
        for _, text in sorted(
            collect_rows(formatted_df.where("conv_id = 2").select("part", "text"))
        )
    ]
    assert len(parts) == 5 and "".join(parts).startswith(
        "<s> é-3</s>[INST] é-2 [/INST] é-1</s>[INST] é0 [/INST]"
    )


@pytest.mark.usefixtures("as_if_large")
def test_splits_parts_by_row_count_with_duplicate_or_sparse_turn_numbers(spark):
    duplicate_turns = [(None, 7, "assistant", f"copy {i % 3}") for i in range(250)]
    sparse_turns = [(1, 10**12 * turn, "user", str(turn)) for turn in range(3)]
    turns_df = table(
        spark,
        duplicate_turns + sparse_turns,
        "conv_id long, turn long, role string, text string",
    )
    formatted_df = format_conversations(turns_df, turns_per_part=100).orderBy(
        "conv_id", "part"
    )
    *parts, unsplit_row = collect_rows(formatted_df)
    assert [(part, count, len(spans)) for _, part, count, _, spans in parts] == [
        (0, 3, 100),
        (1, 3, 100),
        (2, 3, 50),
    ]
    assert "".join(part[3] for part in parts) == "<s>" + "".join(
        sorted(f" {text}</s>" for *_, text in duplicate_turns)
    )
    assert unsplit_row == (
        1,
        0,
        1,
        "<s>[INST] 0 [/INST][INST] 1 [/INST][INST] 2 [/INST]",
        [],
    )
