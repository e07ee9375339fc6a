"""Tests for chat example formatting and round-trip parsing. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbline.llm import jobs
from curbline.llm.chat import (
    ChatTemplate,
    digest_examples,
    expand_replies,
    trainable_text,
)
from tests.assertions import collect_sorted_rows
from tests.llm import corpus


def build_conversations_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["n_turns", "chars", "targets", "formatted"], F.lit(0))
    )


def expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in turns_by_conv_id.items():
        turns = corpus.sort_rows(turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        yield conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text)


def test_each_reply_becomes_one_example_with_full_history(spark):
    turns = [
        ("user", "Hi 😀"),
        ("assistant", "a</turn>"),
        ("user", "\\"),
        ("assistant", "b"),
    ]
    turns.append(("user", "never answered"))
    examples_df = expand_replies(
        build_conversations_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    first = "<turn>user<text>Hi 😀</turn>\n<turn>assistant<text>a<\\/turn></turn>\n"
    second = first + "<turn>user<text>\\\\</turn>\n<turn>assistant<text>b</turn>\n"
    columns = [
        "n_turns",
        "formatted",
        "loss_start",
        "loss_length",
        trainable_text(),
        "complete",
    ]
    assert collect_sorted_rows(examples_df.select(*columns)) == [
        (2, first, first.index("a<\\"), 9, "a</turn>", False),
        (4, second, second.index("b<"), 1, "b", False),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|go|>", "<|$1|>", "[end.*")]
)
def test_adversarial_conversations_round_trip(spark, template):
    rng = random.Random(4)
    markers = [template.begin, template.separator, template.end]
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *(marker[1:] for marker in markers),
    ]
    fragments += ["\\", "\\\\", "\n", "\r", "<", "[", "é😀", "$0", "ok"]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 9]
        )

    def random_role():
        return rng.choice(["assistant", "assistant", "user", "system", random_text()])

    conv_ids = [*rng.choices([None, *range(60)], k=300), *[99] * 250]
    rows = [
        (conv_id, rng.choice([None, *range(200)]), random_role(), random_text())
        for conv_id in conv_ids
    ]
    rows += [
        *rows[:20],
        (70, 0, "user", "no reply"),
        (71, 0, "assistant", "long " * 100_000),
    ]
    examples_df = expand_replies(
        build_conversations_df(spark, rows), template, keep_unanswered=True
    )
    digests_df = digest_examples(examples_df, template).drop("formatted_chars")
    assert collect_sorted_rows(digests_df) == corpus.sort_rows(expected_digests(rows))

    formatted_rows = examples_df.select(
        "conv_id", "n_turns", "formatted", "complete"
    ).collect()
    full_text_by_conv_id = {
        conv_id: text for conv_id, _, text, complete in formatted_rows if complete
    }
    for conv_id, n_turns, text, _ in formatted_rows:
        assert full_text_by_conv_id[conv_id].startswith(text)
        assert [text.count(marker) for marker in markers] == [n_turns] * 3


def test_job_emits_each_reply_as_trainable_text_once(spark, sample_dir):
    turns = pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    replies = [
        (turn["conv_id"], turn["text"]) for turn in turns if turn["role"] == "assistant"
    ]
    examples_df = jobs.format_chat_examples(spark, sample_dir)
    assert collect_sorted_rows(
        examples_df.select("conv_id", trainable_text())
    ) == sorted(replies)


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("<a", "<ab", "<c"), ("##a", "<b", "<c")]
)
def test_template_rejects_markers_that_allow_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_empty_table(spark):
    assert (
        digest_examples(expand_replies(build_conversations_df(spark, []))).count() == 0
    )
