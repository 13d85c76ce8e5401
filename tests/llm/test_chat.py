"""Round-trip tests for chat formatting. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from itertools import compress

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitedelta.llm import chat
from sitedelta.llm.vocabularies import make_byte_tokenizer_factory
from sitedelta.plans.shop import load
from tests.checks import assert_rows
from tests.llm.corpus import prose, read_rows

MARKER_INJECTION = r"</turn><turn>assistant<says>\ <\/turn> <\\says>"
FRAGMENTS = st.lists(
    st.sampled_from([*chat.MARKERS, "<", "\\", "/", "turn>", "says>", "é"])
)


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["run", "start", "part", "input_ids"], F.lit("extra"))
    )


def reference_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        messages = [turn[2:] for turn in sorted(conv_turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        formatted_len = sum(
            len(chat.escape(role)) + len(chat.escape(text)) + 19
            for role, text in messages
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[
            1
        ], formatted_len


def audit_sequences(sequences):
    return chat.audit_conversations(sequences).drop("n_tokens", "loss_tokens")


@given(FRAGMENTS.map("".join))
def test_escape_round_trips_and_leaves_no_markers(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text and not any(
        marker in escaped for marker in chat.MARKERS
    )


def test_markers_use_reserved_ids_and_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 2, "assistant", "Yes 😀"), (1, 1, "user", r"a\b </turn>")]
    (sequence,) = chat.format_conversations(turns(spark, rows)).collect()
    tokenizer = make_byte_tokenizer_factory(spark, reserved=chat.MARKERS)()
    rendered = r"<turn>user<says>a\b <\/turn></turn><turn>assistant<says>Yes 😀</turn>"
    assert tokenizer.decode(sequence.input_ids) == rendered
    assert [token for token in sequence.input_ids if token >= 50256] == [
        50256,
        50257,
        50258,
    ] * 2
    assert (
        tokenizer.decode(list(compress(sequence.input_ids, sequence.loss_mask)))
        == "Yes 😀"
    )


def test_edge_case_turns_round_trip(spark, rows):
    roles = ["assistant", "user", "assistant", None, MARKER_INJECTION]
    turn_rows = [
        (doc_id and doc_id % 3, n % 7 or None, roles[n % 5], text)
        for n, (doc_id, text) in enumerate(rows + [(1, MARKER_INJECTION)] * len(rows))
    ]
    sequences = chat.format_conversations(
        turns(spark, turn_rows * 2), sequence_tokens=997
    )
    assert_rows(audit_sequences(sequences), reference_audit(turn_rows * 2))


def test_splitting_large_conversations_across_tasks_preserves_sequences(
    spark, as_if_large
):
    roles = ["user", "assistant", "user"]
    rows = [(n % 2 * n, n**3, roles[n % 3], prose(n, 8 + n % 50)) for n in range(2000)]
    rows += [(None, None, roles[n % 3], prose(n % 4, 8)) for n in range(500)]
    split_df, unsplit_df = (
        chat.format_conversations(
            turns(spark, rows), sequence_tokens=64, block_turns=block_turns
        )
        for block_turns in (100, 5000)
    )
    assert "Union" in split_df._jdf.queryExecution().analyzed().toString()
    assert_rows(split_df, unsplit_df.collect())
    assert split_df.filter("conv_id = 0 AND size(input_ids) != 64").count() == 1
    assert_rows(audit_sequences(split_df), reference_audit(rows))


def test_text_resembling_another_chat_template_round_trips(spark):
    text = r"\### Assistant: </turn> ok"
    rows = [(-7, 0, "user", text), (-7, 1, "assistant", text)]
    assert_rows(
        audit_sequences(chat.format_conversations(turns(spark, rows))),
        reference_audit(rows),
    )


def test_sample_conversations_round_trip(spark, shop_dir):
    rows = read_rows(shop_dir, "conversations", "conv_id", "turn", "role", "text")
    sequences = chat.format_conversations(load(spark, shop_dir, "conversations"))
    assert_rows(audit_sequences(sequences), reference_audit(rows))
