"""Jobs that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutylens.functions.sql import with_columns
from dutylens.llm.additive_model import AdditiveModel
from dutylens.llm.exact_dedup import find_exact_copies
from dutylens.llm.mixing import assign_cyclic_weights, plan_mix
from dutylens.llm.pieces import encode, load_vocabulary
from dutylens.llm.pii import detect_pii, fit_pii_tagger
from dutylens.llm.pii_rules import PII_KINDS
from dutylens.llm.quality import fit_quality_model, quality_score
from dutylens.llm.search import quantise_vector, top_inner_products
from dutylens.llm.sharding import assign_shards
from dutylens.llm.simhash import find_near_copies
from dutylens.llm.substring_dedup import remove_repeats
from dutylens.llm.warc import read_archive, write_archive
from dutylens.sources.tables import read_table
from dutylens.workspace import job, resolve_output_folder

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, using a tagger trained on rule-based labels from the corpus.

    ``spans`` lists all detections as ``kind:start:end``. The counts and ``base_sha256`` cover only
    rule-based matches, so they stay comparable when the tagger is retrained.
    """
    docs = read_table(spark, data_dir, "documents")
    detections = detect_pii(docs, fit_pii_tagger(detect_pii(docs, None)))
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return with_columns(detections, base="filter(spans, s -> s.by_rule)").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, after normalising whitespace."""
    return find_exact_copies(read_table(spark, data_dir, "documents")).drop("text_hash")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the web pages to a WARC archive with deduplicated payloads, then read the records back."""
    path = f"{resolve_output_folder(spark, output_dir)}/archive"
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, quantising to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr(
        "vec_id", f"{quantise_vector('embedding', 256)} AS embedding"
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and report each document's removed bytes and remaining text's digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    return encode(read_table(spark, data_dir, "documents"), load_vocabulary(model_path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, keeping identical texts adjacent.

    ``law`` names the balancing metric. Adding a shard moves the range boundaries, so ``grown_shard`` is NULL.
    """
    texts = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "binary(coalesce(text, '')) AS text"
    )
    rows = texts.selectExpr(
        "doc_id", "length(text) + 1L AS size", "crc32(text) AS text_crc32"
    )
    sharded = assign_shards(rows, 16, "size", ["struct(text_crc32, size)", "doc_id"])
    sharded = with_columns(sharded, law="'bytes'", grown_shard="int(NULL)")
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking documents within a Hamming distance of three."""
    clustered = find_near_copies(read_table(spark, data_dir, "documents"))
    return with_columns(clustered, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


@job
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each document is sampled in a corpus-sized mix, capped at three epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of the 25% marked ``held_out`` are reserved for testing."""
    score = quality_score(train_quality_classifier(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", score.alias("score")
    )
    predicted = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "score", predicted
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)
