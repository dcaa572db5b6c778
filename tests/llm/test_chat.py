"""Round-trip tests for conversation formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spokeline.llm.chat import format_conversations, read_turns
from spokeline.llm.chat_digest import digest_conversations
from spokeline.llm.chat_parts import PARTS, text_parts
from spokeline.llm.queries import tokenizer_file
from tests.llm.corpus import row_multiset, generate_text


def create_messages_df(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    extra_columns = dict.fromkeys(["chapter", "segment", "pieces"], lit("extra"))
    return turns_df.withColumns({"parts": text_parts("text"), **extra_columns})


def reference_digests(rows: list[tuple]) -> Counter:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[
            conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
        ] += 1
    return digests


@pytest.mark.parametrize("sizes", [{}, {"chapter_turns": 16, "segment_chars": 200}])
def test_arbitrary_text_and_roles_round_trip(spark, sizes):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|image|>",
        "assistant",
        "$1",
        *"<|\\\n😀",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "a+b %\n<|im_end|>",
        "Assistant",
    ]
    rng = random.Random(1)
    rows = [
        (
            min(rng.randrange(30), 20),
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=12)),
        )
        for turn in range(-20, 400)
    ]
    rows += [(50, 0, "assistant", "twice")] * 2
    rows += [(50, 0, "assistant", "tied"), (50, 0, "user", "")]
    rows += [
        (50, None, "assistant", "last"),
        (50, 1, "assistant", None),
        (None, None, None, None),
    ]
    rows += [
        (51, 0, "assistant", generate_text(1, 100_000)),
        (51, 1, "user", "too long"),
    ]
    segments_df = format_conversations(
        create_messages_df(spark, rows), tokenizer_file(), **sizes
    )
    digests_df = digest_conversations(segments_df).drop("formatted_chars", "n_tokens")
    assert row_multiset(digests_df) == reference_digests(rows)


def test_attachments_become_ordered_placeholders_with_uris(spark):
    question = [
        {"type": "text", "text": "see <"},
        {"text": "|image|>"},
        {"type": "image", "uri": "cat.png", "width": 513, "height": 512},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.5},
    ]
    answer = [{"text": "a"}, {"type": "document", "uri": "vet.pdf"}, {"text": "cat"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    messages_df = spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, parts {PARTS}"
    )
    (row,) = read_turns(format_conversations(messages_df, tokenizer_file())).collect()

    assert row.text == (
        "<|im_start|>user\nsee <\\|image|><|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\na<|document|>cat<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    expected = [
        ("image", "cat.png", 512),
        ("audio", "purr.wav", 75),
        ("document", "vet.pdf", 512),
    ]
    assert [tuple(attachment)[1:] for attachment in row.attachments] == expected
    assert all(
        row.text.startswith(f"<|{attachment.kind}|>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a", "cat"]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoding = tokenizer.encode("user see <\\|image|> assistant a cat user")
    assert row.n_tokens == len(encoding.ids) + 3 * 2 + 512 + 75 + 512


def test_empty_input_returns_no_conversations(spark):
    segments_df = format_conversations(create_messages_df(spark, []), tokenizer_file())
    assert digest_conversations(segments_df).isEmpty()
