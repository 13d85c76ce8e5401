"""Test encoding and decoding against SentencePiece, and BPE merges against a naive reference."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sitedelta.llm import pieces, queries
from sitedelta.llm.agenda import Merges
from sitedelta.llm.arrays import lengths_to_offsets
from sitedelta.llm.vocabularies import PIECE_MODEL_FILE, read_vocabulary
from tests.checks import assert_rows
from tests.llm.corpus import documents, read_rows

SCORED_MERGES = {
    (0, 0): (2, -1),
    (0, 1): (3, -1),
    (2, 2): (4, -3),
    (1, 2): (5, 0),
    (3, 3): (6, -2),
}
FRAGMENTS = st.sampled_from(
    [" ", " " * 37, "▁", "\n", "\r", "<s>", "<0x41>", "ing" * 20, "=" * 50]
)
TEXTS = st.lists(
    st.lists(st.text(max_size=8) | FRAGMENTS).map("".join), min_size=1, max_size=4
)
IDS = st.lists(
    st.integers(0, 300) | st.just(28705) | st.integers(0, 31999), max_size=12
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(None, PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(read_vocabulary(None, PIECE_MODEL_FILE))


@given(
    st.lists(st.lists(st.integers(0, 1), min_size=1), min_size=1),
    st.sampled_from([1, 9]),
)
@settings(deadline=None)
def test_merges_highest_scoring_pair_first_with_leftmost_tiebreak(seqs, repeats):
    def apply_merges(seq):
        while candidates := [
            (-SCORED_MERGES[p][1], pos)
            for pos, p in enumerate(pairwise(seq))
            if p in SCORED_MERGES
        ]:
            pos = min(candidates)[1]
            seq = [
                *seq[:pos],
                SCORED_MERGES[seq[pos], seq[pos + 1]][0],
                *seq[pos + 2 :],
            ]
        return seq

    seqs = [seq * repeats for seq in seqs]
    symbols, offsets = Merges.of(SCORED_MERGES).apply(
        np.concatenate(seqs), lengths_to_offsets([*map(len, seqs)])
    )
    assert [seq.tolist() for seq in np.split(symbols, offsets[1:-1])] == list(
        map(apply_merges, seqs)
    )


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(texts).to_pylist() == [library.encode(text) for text in texts]


@given(st.lists(IDS, min_size=1, max_size=4))
@example(
    [
        [197, 1, 131],
        [197, 2, 131],
        [197, 0, 131],
        [197, 131],
        [1],
        [],
        [1, 2, 272, 258, 257],
    ]
)
@settings(deadline=None, max_examples=500)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    actual = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert actual == [library.decode(ids) for ids in id_lists]


def test_validation_rejects_mismatches_and_out_of_range_ids(codec, library):
    with pytest.raises(ValueError, match="ids differ"):
        pieces.validate_batch(library, ["a", "b"], codec.encode(["a", "c"]))
    with pytest.raises(ValueError, match="texts differ"):
        pieces.validate_batch(library, ["a"], codec.encode(["a"]), ["b"])
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode(pa.array([[32000]]))


def test_edge_case_rows_round_trip(spark, rows, library):
    encoded = pieces.encode_documents(documents(spark, rows), decode=True)
    id_lists = [library.encode(text or "") for _, text in rows]
    expected = [
        (doc_id, ids, library.decode(ids)) for (doc_id, _), ids in zip(rows, id_lists)
    ]
    assert_rows(encoded, expected)
    assert_rows(
        pieces.decode_documents(encoded),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # This text is deliberately corrupted for the test.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        pieces.encode_documents(docs, decode=True).first().decoded == f"a{chr(0xFFFD)}b"
    )


def test_decode_skips_null_and_control_ids(spark):
    rows = [(1, None), (2, [1, None, 264, 2])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert_rows(pieces.decode_documents(encoded), [(1, ""), (2, "a")])


def test_corpus_digests_match_sentencepiece(spark, shop_dir, library):
    def build_digest_row(doc_id, text):
        ids = library.encode(text)
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = [
        build_digest_row(*row)
        for row in read_rows(shop_dir, "documents", "doc_id", "text")
    ]
    assert_rows(queries.piece_round_trip(spark, shop_dir), expected)
