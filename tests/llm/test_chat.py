"""All conversations and attachments in this module are synthetic test data."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlift.llm import jobs
from recordlift.llm.chat import (
    PARTS_SCHEMA,
    digest_conversations,
    format_conversations,
    text_to_parts,
)
from recordlift.llm.chat_parts import (
    ChatTemplate,
    AttachmentTokenConfig,
    TurnFormatter,
    Text,
)
from recordlift.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKEN_FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "|image|>",
    "INST]",
    "a",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(CONTROL_TOKEN_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(resolve_tokenizer_path(jobs.BPE_FILE))


def compute_expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests[conv_id] = (len(messages), transcript_hash, len(loss_text), loss_hash)
    return digests


def collect_digests(segments_df):
    return {
        row.conv_id: row[1:5] for row in digest_conversations(segments_df).collect()
    }


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, st.lists(ADVERSARIAL_TEXTS))))
def test_text_cannot_inject_control_tokens(turns):
    formatter = TurnFormatter(TEMPLATE, AttachmentTokenConfig(), len)
    for role, texts in turns:
        formatter.add_turn(role, map(Text, texts), trained=True)
    assert [
        formatter.formatted.count(control) for control in TEMPLATE.controls[:3]
    ] == [len(turns)] * 3
    assert not any(control in formatter.formatted for control in TEMPLATE.controls[3:])
    assert list(TEMPLATE.read_turns(formatter.formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_escapes_only_control_tokens():
    assert TEMPLATE.escape(r"</s> <\/s> C:\new <b>[1]") == r"<\/s> <\\/s> C:\new <b>[1]"


@pytest.mark.parametrize("turn_end", ["<s>", "<s>>", "<<end>", "", "\\end"])
def test_rejects_ambiguous_template(turn_end):
    with pytest.raises(ValueError, match="cannot be told apart"):
        ChatTemplate(turn_end=turn_end)


def test_replaces_attachments_with_placeholders_in_order(spark, tokenizer):
    user_parts = [
        {"type": "text", "text": "Compare"},
        {"type": "image", "reference": "a.png", "width": 56, "height": 29},
        {"type": "audio", "reference": "b.wav", "seconds": 2.02},
        None,
        {"text": "😀<|image|>"},
        {"type": "document", "reference": "c.pdf", "pages": 3},
        {"type": "document", "reference": "d.txt", "text": "three short words"},
        {"type": "image", "reference": "huge.png", "width": 13_440, "height": 6720},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "reference": "e.mp4", "pages": -1},
    ]
    input_rows = [
        (1, 1, "assistant", [{"text": "Done"}]),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = spark.createDataFrame(
        input_rows, f"conv_id bigint, turn int, role string, parts {PARTS_SCHEMA}"
    )
    (segment,) = format_conversations(turns_df, tokenizer).collect()
    assert segment.formatted == (
        "<s>user<|content|>Compare<|image|><|audio|>😀<\\|image|>"
        "<|document|><|document|><|image|><|audio|><|document|></s>"
        "<s>assistant<|content|>Done</s><s>user<|content|></s>"
    )
    assert [
        (part.type, part.reference, part.n_tokens) for part in segment.attachments
    ] == [
        *(
            ("image", "a.png", 4),
            ("audio", "b.wav", 51),
            ("document", "c.pdf", 1800),
            ("document", "d.txt", 3),
        ),
        *(
            ("image", "huge.png", 48 * 24),
            ("audio", None, 750),
            ("document", "e.mp4", 600),
        ),
    ]
    assert all(
        segment.formatted.startswith(f"<|{part.type}|>", part.position)
        for part in segment.attachments
    )
    assert [segment.formatted[start:end] for start, end in segment.loss_spans] == [
        "Done"
    ]
    texts = ["user", "Compare", "😀<\\|image|>", "assistant", "Done", "user"]
    attachment_tokens = sum(part.n_tokens for part in segment.attachments)
    assert (
        segment.n_tokens
        == 3 * 3
        + sum(len(tokenizer.encode(text)) for text in texts)
        + attachment_tokens
    )


def test_conversations_round_trip(spark, corpus_dir):
    turns = jobs.read_table(spark, corpus_dir, "conversations").collect()
    assert collect_digests(
        jobs.formatted_chats(spark, corpus_dir)
    ) == compute_expected_digests(turns)


def test_handles_edge_case_rows_urls_and_conflicting_columns(spark):
    text_with_urls = "See https://a.example/cat.PNG, http://a.example/x.pdf.html and https://a.example/talk.mp3."
    turns = [
        (1, turn, role, text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
        for role in ("user", "assistant")
    ]
    turns += [
        (2, None, "assistant", "last"),
        (2, -3, None, "first"),
        *[(2, 0, "</s>", "repeated")] * 3,
    ]
    turns += [
        (None, 0, "user", "no id"),
        (3, 0, "user", text_with_urls),
        (3, 1, "assistant", text_with_urls),
    ]
    segments_df = jobs.format_plain_chats(
        with_conflicting_columns(spark.createDataFrame(turns, TURNS_SCHEMA))
    )
    assert collect_digests(segments_df) == compute_expected_digests(turns)
    attachments = [
        part[:2] for row in segments_df.collect() for part in row.attachments
    ]
    assert attachments == [
        ("image", "https://a.example/cat.PNG"),
        ("audio", "https://a.example/talk.mp3"),
    ]


def test_splits_long_conversation_into_bounded_segments(spark, tokenizer):
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(2000)
    ]
    turns += [(1, 7, "user", "again")] * 500
    df = spark.createDataFrame(turns, TURNS_SCHEMA).withColumn(
        "parts", text_to_parts("text")
    )
    segments_df = format_conversations(
        df, tokenizer, section_turns=100, segment_chars=1000
    )
    assert segments_df.selectExpr(
        "count(DISTINCT section) = 20 AND max(length(formatted)) < 1050"
    ).first()[0]
    assert collect_digests(segments_df) == compute_expected_digests(turns)


def test_whole_flag_requires_single_segment_in_first_section(spark, tokenizer):
    turn_ids = {
        1: [0, 1, 9],
        2: [0, 10],
        3: [-10, 0],
        4: [0, None],
        5: [20, 21],
        None: [0, 30],
    }
    turns = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id in turn_ids
        for turn in turn_ids[conv_id]
    ]
    turns += [(6, 0, "user", "long " * 100), (6, 1, "assistant", "short")]
    df = spark.createDataFrame(turns, TURNS_SCHEMA).withColumn(
        "parts", text_to_parts("text")
    )
    segments_df = format_conversations(
        df, tokenizer, section_turns=10, segment_chars=200
    )
    assert [row.conv_id for row in segments_df.where("whole").collect()] == [1]
    assert collect_digests(segments_df) == compute_expected_digests(turns)


def test_empty_table(spark):
    assert (
        collect_digests(
            jobs.format_plain_chats(spark.createDataFrame([], TURNS_SCHEMA))
        )
        == {}
    )
