"""SentencePiece encoding with N-best segmentations, and decoding.

Unigram models provide their own log-probabilities, and the resulting paths match the SentencePiece
library's. BPE models only rank their pieces, so probabilities are assigned using Zipf's law and
pieces that violate the merge order are penalised. The best path then matches the library's encoding.
The only exception is the character U+2581, which the library converts to a space but is preserved here.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from dutylens.functions.sql import with_columns
from dutylens.llm.batches import rebatch_by_size
from dutylens.llm.documents import DocumentColumns
from dutylens.llm.piece_lattice import SCORE_SCALE, Lattice, Vocabulary, decode_ids

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10
_BATCH_BYTES = 2**21
_IDS_TYPE = pa.list_(pa.int32())
_EDITS_TYPE = pa.list_(
    pa.struct({"position": pa.int32(), "removed": pa.int32(), "ids": _IDS_TYPE})
)
_ENCODING_SCHEMA = pa.schema(
    {
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": pa.list_(
            pa.struct({"score": pa.float64(), "edits": _EDITS_TYPE})
        ),
        "round_trip": pa.bool_(),
    }
)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a model file, by default :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

    The model must be lossless: it must use byte fallback and must not normalise characters or whitespace.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    pieces = range(model.get_piece_size())
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = "Ａ  b\t "
    normalised = model.normalize(probe).replace(_SPACE_MARKER, " ")
    if not all(map(model.is_byte, byte_pieces)) or not normalised.endswith(probe):
        raise ValueError(
            "Only models with byte fallback and without normalisation can be decoded exactly"
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_pieces = [
        piece
        for piece in pieces
        if not any(is_special(piece) for is_special in special_checks)
    ]
    scores = [model.get_score(piece) for piece in pieces]
    merge_ranks: tuple[float, ...] = ()
    if all(score.is_integer() for score in scores):
        merge_ranks = tuple(-scores[piece] for piece in normal_pieces)
        harmonic_sum = sum(1 / (piece + 1) for piece in normal_pieces)
        scores = [-math.log((piece + 1) * harmonic_sum) for piece in pieces]
    surfaces = [b""] * len(pieces)
    for piece in normal_pieces:
        surfaces[piece] = model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
    byte_score = min(scores[piece] for piece in normal_pieces) - _UNKNOWN_PENALTY
    for byte, piece in enumerate(byte_pieces):
        surfaces[piece], scores[piece] = bytes([byte]), byte_score
    scaled_scores = tuple(round(score * SCORE_SCALE) for score in scores)
    prefix = normalised.removesuffix(probe).encode()
    return Vocabulary(
        tuple(surfaces),
        scaled_scores,
        tuple(normal_pieces),
        tuple(byte_pieces),
        prefix,
        merge_ranks,
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_best: int = 4,
    columns: DocumentColumns = DocumentColumns(),
) -> DataFrame:
    """Tokenise ``docs``, returning ``doc_id, ids, score, alternatives, round_trip`` for each input row.

    ``ids`` is the best segmentation of the full text and ``score`` is its log-probability.
    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, best first, as edits to ``ids``;
    see :func:`explode_segmentations`. ``round_trip`` is true if decoding ``ids`` reproduces the text.

    NULL or empty text has no ids or alternatives, and long texts are not truncated. Special tokens
    in the input are treated as plain text. Document ids may be NULL or duplicated, and identical texts
    get identical results. Other columns are ignored, and empty input produces an empty result.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    texts = docs.selectExpr(
        columns.doc_id, f"make_valid_utf8({columns.content}) AS text"
    )
    schema = pa.schema(
        [to_arrow_schema(texts.schema).field("doc_id"), *_ENCODING_SCHEMA]
    )
    lattice = Lattice(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            ids, scores, next_best_paths = lattice.segment(batch["text"], n_best)
            alternatives = [
                [(score / SCORE_SCALE, edits) for score, edits in paths]
                for paths in next_best_paths
            ]
            round_trip = pc.equal(
                decode_ids(ids, surfaces, vocabulary.prefix), batch["text"]
            )
            yield pa.record_batch(
                [batch["doc_id"], ids, scores / SCORE_SCALE, alternatives, round_trip],
                schema=schema,
            )

    return texts.mapInArrow(encode_batches, from_arrow_schema(schema))


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of id lists to text. NULL, control ids and unknown ids decode to the empty string."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_ids(
            id_lists,
            pa.array(vocabulary.surfaces, pa.large_binary()),
            vocabulary.prefix,
        )

    return F.arrow_udf(decode_batch, "string")(ids)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode the output of :func:`encode` into one ``doc_id, rank, score, ids`` row per segmentation, ranked from 1."""
    paths = encoded.selectExpr(
        "*", "explode(sequence(1, size(alternatives) + 1)) AS rank"
    )
    paths = with_columns(paths, path="get(alternatives, rank - 2)")
    apply_edit_expr = "(done, e) -> slice(done, 1, e.position) || e.ids || slice(done, e.position + e.removed + 1, size(done))"
    edited_ids_expr = (
        f"coalesce(aggregate(reverse(path.edits), ids, {apply_edit_expr}), ids) AS ids"
    )
    return paths.selectExpr(
        "doc_id", "rank", "coalesce(path.score, score) AS score", edited_ids_expr
    )
