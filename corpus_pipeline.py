"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return rows of ``docs`` and preserve its columns, regardless of their names. NULL text is treated as
empty, NULL ids sort last, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import functools
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dutylens.files import escape_glob
from dutylens.llm.exact_dedup import drop_exact_copies
from dutylens.llm.jobs import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    train_quality_classifier,
)
from dutylens.llm.mixing import assign_cyclic_weights, mix_sources
from dutylens.llm.pieces import encode, load_vocabulary
from dutylens.llm.quality import drop_low_quality
from dutylens.llm.simhash import drop_near_copies
from dutylens.session import build_session
from dutylens.sources.stores import get_or_build
from dutylens.sources.tables import read_table
from dutylens.workspace import job, scratch_scope, snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in the data directory."""
    return drop_low_quality(
        docs, train_quality_classifier(spark, sf_dir), QUALITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the smallest id."""
    return drop_exact_copies(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Repeated rows keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and verify the decode round trip."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    return _run_stages(spark, sf_dir, len(STAGES))


@job
def _run_stages(spark: SparkSession, sf_dir: str, stages: int) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[stages - 1]
    return snapshot(stage(spark, _run_stages(spark, sf_dir, stages - 1), sf_dir)).df


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, str]:
    """Run all stages, checkpoint each as Parquet in ``output_dir``, and return the paths by stage.

    Rerunning with the same directory resumes after the last completed stage. Use a new directory for new input.
    """
    docs = read_table(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        write_fn = functools.partial(_write_stage, stage, docs, sf_dir)
        paths[name] = get_or_build(spark, f"{output_dir.rstrip('/')}/{name}", write_fn)
        docs = spark.read.parquet(escape_glob(paths[name]))
    return paths


def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    with scratch_scope():
        stage(docs.sparkSession, docs, sf_dir).write.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output path as JSON."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder for the stages' tables; name it again to resume"
    )
    args = parser.parse_args(argv)
    print(
        json.dumps(
            run_with_checkpoints(build_session(), args.data_dir, args.output_dir),
            indent=2,
        )
    )


if __name__ == "__main__":
    main()
