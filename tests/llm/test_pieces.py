"""Tests for n-best segmentation, checked against exhaustive path enumeration and the SentencePiece library."""

from __future__ import annotations

import os
import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from dutylens.llm.piece_lattice import CONFLICT_PENALTY, SCORE_SCALE, Lattice
from dutylens.llm.pieces import (
    DEFAULT_MODEL,
    explode_segmentations,
    decode,
    encode,
    load_vocabulary,
)
from tests.llm.made_up import generate_text
from tests.support import create_dataframe


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return Lattice(vocabulary)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def get_segmentation_paths(
    lattice: Lattice, text: str, n_best: int
) -> list[tuple[int, list[int]]]:
    """Return the n-best (score, ids) paths for a text, segmented in a batch between two other texts."""
    ids, scores, alternatives = lattice.segment(
        pa.array(["before ", text, " after"]), n_best
    )
    paths = [(scores[1], ids[1].as_py())]
    for score, edits in alternatives[1]:
        edited_ids = ids[1].as_py()
        for position, num_removed, replacement_ids in reversed(edits):
            edited_ids[position : position + num_removed] = replacement_ids
        paths.append((score, edited_ids))
    return paths


def test_n_best_paths_match_exhaustive_search(vocabulary):
    lattice = Lattice(replace(vocabulary, merge_ranks=()))
    scores = {
        vocabulary.surfaces[piece].decode(): vocabulary.scores[piece]
        for piece in vocabulary.ordinary
    }
    byte_score = vocabulary.scores[vocabulary.byte_pieces[0]]

    def iter_path_scores(text: str) -> Iterator[int]:
        if not text:
            yield 0
        for end in range(1, len(text) + 1):
            if end == 1 or text[:end] in scores:
                prefix_score = scores.get(
                    text[:end], byte_score * len(text[0].encode())
                )
                yield from (
                    prefix_score + suffix_score
                    for suffix_score in iter_path_scores(text[end:])
                )

    @settings(max_examples=300)
    @given(st.text("the an.é\n▁\U0001f9ff", min_size=1, max_size=10), st.integers(1, 9))
    def check(text, n_best):
        paths = get_segmentation_paths(lattice, text, n_best)
        assert [score for score, _ in paths] == sorted(
            iter_path_scores(" " + text), reverse=True
        )[:n_best]
        assert len({tuple(ids) for _, ids in paths}) == len(paths)
        for score, ids in paths:
            assert (
                b"".join(vocabulary.surfaces[piece] for piece in ids).decode()
                == " " + text
            )
            assert sum(vocabulary.scores[piece] for piece in ids) == score

    check()


def test_conflict_penalty_applies_per_piece_that_differs_from_sentencepiece(
    vocabulary, lattice, library
):
    piece_to_id = {
        vocabulary.surfaces[piece].decode(): piece for piece in vocabulary.ordinary
    }

    def iter_paths(text: str) -> Iterator[tuple[int, list[int]]]:
        if not text:
            yield 0, []
        reference_last_piece = (library.encode(text[1:]) or [piece_to_id[" "]])[-1]
        for start in range(len(text)):
            if (piece := piece_to_id.get(text[start:])) is not None:
                piece_score = vocabulary.scores[piece] - CONFLICT_PENALTY * (
                    piece != reference_last_piece
                )
                yield from (
                    (score + piece_score, [*ids, piece])
                    for score, ids in iter_paths(text[:start])
                )

    @settings(max_examples=200)
    @given(st.text("the an.é", min_size=1, max_size=9), st.integers(1, 9))
    def check(text, n_best):
        paths = get_segmentation_paths(lattice, text, n_best)
        expected = sorted(iter_paths(" " + text), reverse=True)
        assert [score for score, _ in paths] == [
            score for score, _ in expected[:n_best]
        ]
        assert all(path in expected for path in paths)

    check()


def test_best_path_matches_sentencepiece_encoding(lattice, library, database):
    def assert_same_encoding(texts):
        assert lattice.segment(pa.array(texts, pa.string()), 1)[
            0
        ].to_pylist() == library.encode(texts)

    assert_same_encoding(
        [
            text
            for (text,) in database.sql(
                "SELECT coalesce(text, '') FROM documents"
            ).fetchall()
        ]
    )
    assert_same_encoding(
        [
            pattern * repeats
            for pattern in (" ", "a", "-", "=", "ab", "the", "é", "\n ")
            for repeats in (*range(40), 700)
        ]
    )
    text_strategy = st.text("the an.é\n-") | st.text(
        st.characters(codec="utf-8", exclude_characters="▁")
    )
    settings(max_examples=200)(
        given(st.lists(text_strategy, min_size=1))(assert_same_encoding)
    )()


@pytest.mark.parametrize(
    "text", [generate_text(1, 300), "the " * 200, "then" * 200 + " and" + " " * 300]
)
def test_pruned_search_matches_search_over_entire_text(lattice, text):
    expected = lattice.best_paths(f" {text}".encode(), 8)
    paths = get_segmentation_paths(lattice, text, 8)
    assert [score for score, _ in paths] == [score for score, _ in expected]
    assert tuple(paths[0][1]) == expected[0][1]


def test_unigram_model_paths_match_sentencepiece(tmp_path):
    def serialise_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\n%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\n%c%b" % (len(body), body)

    # Hand-encode the model protobuf: the pieces, then byte fallback enabled, then whitespace trimming disabled.
    texts = "▁ t h e n ▁t th he en ▁th the hen ▁the ▁then e▁t".split()
    model = serialise_piece("<unk>", 0, 2) + b"".join(
        serialise_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)
    )
    model += b"".join(
        serialise_piece(text, -2 - (i + 2) ** 0.37, 1) for i, text in enumerate(texts)
    )
    (tmp_path / "unigram.model").write_bytes(
        model + b"\x12\x03\x98\x02\x01" + b"\x1a\x02\x20\x00"
    )
    model_path = str(tmp_path / "unigram.model")
    text = "then the  ten hen é the then"
    expected = sentencepiece.SentencePieceProcessor(model_file=model_path).nbest_encode(
        text, nbest_size=3
    )
    actual = [
        ids
        for _, ids in get_segmentation_paths(
            Lattice(load_vocabulary(model_path)), text, 12
        )
    ]
    assert actual[0] == expected[0] and all(ids in actual for ids in expected)


def test_edge_case_rows_round_trip_and_match_sentencepiece(
    docs, rows, vocabulary, library
):
    encoded = (
        encode(docs, vocabulary)
        .withColumn("text", decode("ids", vocabulary))
        .toArrow()
        .to_pylist()
    )
    assert Counter((row["doc_id"], row["text"]) for row in encoded) == Counter(
        (row[0], row[1] or "") for row in rows
    )
    assert all(
        row["round_trip"] and library.decode(row["ids"]) == row["text"]
        for row in encoded
        if row["ids"]
    )
    assert {len(row["alternatives"]) for row in encoded if len(row["text"]) > 20} == {3}
    assert all(
        row["ids"] == library.encode(row["text"])
        for row in encoded
        if "▁" not in row["text"]
    )


def test_explode_segmentations_returns_ranked_alternatives(spark, vocabulary, lattice):
    texts = ["another weather", ""]
    encoded_df = encode(
        create_dataframe(spark, "doc_id long, text string", enumerate(texts)),
        vocabulary,
        n_best=30,
    )
    expected = [
        (doc_id, rank, score / SCORE_SCALE, ids)
        for doc_id, text in enumerate(texts)
        for rank, (score, ids) in enumerate(
            get_segmentation_paths(lattice, text, 30), 1
        )
    ]
    assert sorted(map(tuple, explode_segmentations(encoded_df).collect())) == expected


def test_decode_skips_invalid_and_control_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, None, -4, 10**6, *library.encode("a b"), 2],
        [vocabulary.byte_pieces[0xFF]],
    ]
    decoded_df = create_dataframe(spark, "ids array<int>", zip(id_lists)).select(
        decode("ids", vocabulary)
    )
    assert [text for (text,) in decoded_df.collect()] == ["", "", "a b", "\ufffd"]
