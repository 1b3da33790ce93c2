"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regex rules match the standard formats. A character-level tagger, trained on labelled spans, also
runs on every text and adds what the rules miss, such as ``name[at]host[dot]org`` or a phone number
without its country code. Tagger spans must pass the same validation as rule-based spans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dutylens.functions.sql import with_columns
from dutylens.llm.batches import rebatch_by_size, iter_bytes
from dutylens.llm.documents import DocumentColumns
from dutylens.llm.pii_examples import WINDOW_LENGTH, build_training_windows
from dutylens.llm.pii_rules import PII_KINDS, Span, is_valid, find_rule_spans
from dutylens.llm.tagger import Tagger, TaggerSettings, train_tagger

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
    )
)
_BATCH_BYTES = 2**21
_PASSAGE_LENGTH = 3 * WINDOW_LENGTH // 2


def detect_pii(
    docs: DataFrame, tagger: Tagger | None, columns: DocumentColumns = DocumentColumns()
) -> DataFrame:
    """Detect PII and return ``doc_id, text, spans`` for each input row.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``by_rule`` flag. Spans are sorted by start, then kind. Rule-based spans of different kinds may
    overlap; tagger spans are added only if they overlap no rule-based span. If ``tagger`` is None,
    only the rules are applied.

    NULL text is treated as empty and has no spans, and long texts are not truncated. Rows are
    processed independently, so ids may be NULL or duplicated. Other columns are ignored, and empty
    input returns an empty result.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = []
        for batch in rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        ):
            spans_by_row += _detect_spans(
                [text.decode(errors="replace") for text in iter_bytes(batch["text"])],
                tagger,
            )
        return pa.array(spans_by_row, _SPANS_TYPE)

    texts_df = docs.selectExpr(columns.doc_id, f"{columns.content} AS text")
    return texts_df.withColumn(
        "spans", F.arrow_udf(detect_batch, from_arrow_type(_SPANS_TYPE))("text")
    )


def fit_pii_tagger(
    labelled_df: DataFrame,
    max_passages: int = 2_000,
    settings: TaggerSettings = TaggerSettings(),
) -> Tagger:
    """Train a tagger on up to ``max_passages`` short passages from a table of ``text`` and ``spans``.

    Labels may be annotated manually or come from :func:`detect_pii` without a tagger. One passage is
    extracted per text, around one of its spans if it has any. Passages are sampled by hash, and
    those with spans are weighted 10x. If the input is empty, only synthetic examples are used.
    """
    df = labelled_df.selectExpr(
        "coalesce(text, '') AS text", "coalesce(spans, array()) AS spans"
    )
    df = with_columns(df, draw="shiftrightunsigned(xxhash64(text), 1)")
    span_start_expr = "get(spans, int(try_mod(draw, size(spans)))).start"
    df = with_columns(
        df,
        since=f"int(greatest(coalesce({span_start_expr}, try_mod(draw, length(text))) - {WINDOW_LENGTH // 2}, 0))",
    )
    passage_spans_expr = (
        f"filter(spans, s -> s.end > since AND s.start < since + {_PASSAGE_LENGTH})"
    )
    passages_df = df.selectExpr(
        "draw DIV IF(size(spans) > 0, 10, 1) AS draw",
        f"substring(text, since + 1, {_PASSAGE_LENGTH}) AS text",
        f"transform({passage_spans_expr}, s -> struct(s.start - since AS start, s.kind, s.end - since AS end)) AS spans",
    )
    examples = [
        (
            row.text,
            [
                Span(span.start, PII_KINDS.index(span.kind), span.end)
                for span in row.spans
            ],
        )
        for row in passages_df.distinct().orderBy("draw").take(max_passages)
    ]
    windows = build_training_windows(
        examples, settings.updates * settings.batch // 2, settings.seed
    )
    return train_tagger(*windows, len(PII_KINDS), settings)


def redact(detections_df: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with ``<kind>``, given the output of :func:`detect_pii`."""

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(iter_bytes(texts), spans)
        return pa.array(
            (
                _mask_spans(text.decode(errors="replace"), row_spans.as_py() or [])
                for text, row_spans in pairs
            ),
            pa.string(),
        )

    return detections_df.withColumn(
        "text", F.arrow_udf(redact_batch, "string")("text", "spans")
    )


def _mask_spans(text: str, spans: Sequence[Mapping[str, Any]]) -> str:
    parts, offset = [], 0
    for span in spans:
        parts += [text[offset : span["start"]], f"<{span['kind']}>"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])


def _detect_spans(
    texts: Sequence[str], tagger: Tagger | None
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_row = [[(span, True) for span in find_rule_spans(text)] for text in texts]
    rule_masks = [bytearray(len(text)) for text in texts]
    for mask, spans in zip(rule_masks, spans_by_row):
        for span, _ in spans:
            mask[span.start : span.end] = b"\1" * (span.end - span.start)
    for row, kind, start, end in tagger.spans(texts) if tagger else ():
        if not any(rule_masks[row][start:end]) and is_valid(
            kind, texts[row][start:end]
        ):
            spans_by_row[row].append((Span(start, kind, end), False))
    return [
        [
            (PII_KINDS[span.kind], span.start, span.end, by_rule)
            for span, by_rule in sorted(spans)
        ]
        for spans in spans_by_row
    ]
