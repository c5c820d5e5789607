"""All messages in this module are synthetic test data."""

import random

from starhouse.llm.quotations import link_conversations, render_transcripts
from starhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    without_python_tasks,
)
from tests.support import assert_same_rows, create_df, physical_plan

MESSAGE_SCHEMA = (
    "forum string, message_id bigint, sent_at bigint, author string, text string"
)


def run_quotation_linking(spark, rows: list[tuple]):
    """Materialize and link the messages. Spark would parse literal rows at planning time, masking an inefficient plan."""
    return link_conversations(
        with_conflicting_columns(materialize(create_df(spark, MESSAGE_SCHEMA, rows)))
    )


def test_links_and_renders_example_thread(spark):
    inline_reply = "Ann wrote:\r\n> which food suits\r\n> an OLD cat?\r\nSoft food.\r\n> Mine is fussy.\r\nAll are."
    top_posted_reply = "I will try.\n\nBob a écrit :\n> > Which food suits an old cat? Mine is fussy.\n> Soft food."
    rows = [
        ("pets", 1, 10, "ann", "Which food suits an old cat? Mine is\nfussy. Thanks."),
        ("pets", 2, 20, "bob", inline_reply),
        (
            "pets",
            3,
            30,
            None,
            "> Which food suits an old cat? Mine is\nAsk a vet. Thanks.",
        ),
        ("pets", 4, 40, "ann", top_posted_reply),
        (
            "pets",
            5,
            50,
            "dan",
            ">> Ask a vet.\n> A message that is lost.\nAgreed, 2 > 1.",
        ),
        ("cars", 6, 60, "eve", "> Soft food.\nWrong forum."),
    ]
    with without_python_tasks() as plans:
        result = run_quotation_linking(spark, rows)
        plans.append(physical_plan(render_transcripts(result)))
    assert_same_rows(
        result.select(
            "conversation_id",
            "turn",
            "depth",
            "message_id",
            "parent_id",
            "quote_level",
            "text",
        ),
        [
            (1, 0, 0, 1, None, None, rows[0][-1]),
            (1, 1, 1, 2, 1, 1, "Soft food.\nAll are."),
            (1, 2, 2, 4, 2, 1, "I will try."),
            (1, 3, 1, 3, 1, 1, "Ask a vet. Thanks."),
            (1, 4, 2, 5, 3, 2, "Agreed, 2 > 1."),
            (6, 0, 0, 6, None, None, "Wrong forum."),
        ],
    )
    second_part = (
        render_transcripts(result, "%s: %s\n", turns_per_part=3)
        .filter("part = 1")
        .select("turns", "text")
    )
    assert second_part.collect() == [
        (2, "unknown: Ask a vet. Thanks.\ndan: Agreed, 2 > 1.\n")
    ]


def test_reconstructs_deep_and_wide_reply_trees_from_quotations(spark, like_a_cluster):
    rng = random.Random(0)
    parents = {0: None, **{n: n - 1 for n in range(1, 100)}}
    parents |= {
        n: rng.choice([None, 7, 7, 7, rng.randrange(n)]) for n in range(100, 5000)
    }
    replies = {n: [] for n in [None, *parents]}
    for n, parent in parents.items():
        replies[parent].append(n)

    def walk(n: int, depth: int = 0) -> list[tuple]:
        return [
            (depth, n, parents[n], prose(n, 8)),
            *[row for reply in replies[n] for row in walk(reply, depth + 1)],
        ]

    def build_message_text(n: int) -> str:
        return (
            prose(n, 8)
            if parents[n] is None
            else f"> {prose(parents[n], 8)}\n{prose(n, 8)}"
        )

    result = run_quotation_linking(
        spark, [(None, n, n // 10, "a", build_message_text(n)) for n in parents]
    )
    expected = [
        (root, turn, *row)
        for root in replies[None]
        for turn, row in enumerate(walk(root))
    ]
    assert_same_rows(
        result.select(
            "conversation_id", "turn", "depth", "message_id", "parent_id", "text"
        ),
        expected,
    )


def test_handles_edge_case_messages(spark):
    long_text = prose(0, 100_000)
    rows = [
        (None, None, None, None, "Hello."),
        *[(None, 1, None, None, "> Hello.\nHi.")] * 2,
    ]
    rows += [("f", 2, 1, "a", "Same."), ("f", 3, 1, "a", "Same.")]
    rows += [("f", 4, 2, "a", "> Same."), ("f", 5, 3, "a", "Same.")]
    rows += [("g", 6, 1, "a", "> Myself.\nMyself."), ("g", 7, 1, "a", long_text)]
    rows += [("g", 8, 1, "a", f">{long_text}".replace("\n", "\n>"))]
    rows += [("h", n, 1, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS, 10)]
    result = run_quotation_linking(spark, rows)
    assert result.filter("text IS NOT NULL").count() == len(rows)
    replies = result.filter("turn > 0").select("message_id", "parent_id", "text")
    assert_same_rows(
        replies, [(1, None, "Hi."), (1, None, "Hi."), (4, 3, ""), (8, 7, "")]
    )
