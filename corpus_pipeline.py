"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last return the ``documents`` schema. See the operator docstrings for how nulls, empty or very
long texts, and duplicate rows are handled. Empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.jobs.timing import logger, timed
from pointsieve.llm import queries
from pointsieve.llm.mixing import plan_mix, apply_mix
from pointsieve.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from pointsieve.llm.packing import assemble_sequences, pack_pieces
from pointsieve.llm.personal_data import mask_personal_data
from pointsieve.llm.quality_classifier import drop_low_quality
from pointsieve.scratch import new_scratch_path
from pointsieve.session import build_session
from pointsieve.sources.results import current_version, publish_version

# Any other input columns are dropped.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Drops nothing unless the training labels cover both classes."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SimilarityConfig(words=5, percent=80)
    )


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the modified texts."""
    masked = mask_personal_data(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.expr("if(n_masked > 0, length(text), n_chars)")
    return masked.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return apply_mix(plan_mix(docs.select(DOCUMENT_COLUMNS), **queries.MIX)).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its pieces and ``ids`` into sequences."""
    # Executor heaps have reached their maximum by this stage, leaving less memory for Python workers.
    pieces = queries.build_training_pieces(
        docs.select("doc_id", "text"), queries.WORD_MEMORY // 2
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("personal_data", mask_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to the shared scratch directory."""
    return run_resumable(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_resumable(spark: SparkSession, tables: str, work: str) -> DataFrame:
    """Run the pipeline with checkpoints in ``work``, skipping stages completed by an earlier run.

    A checkpoint is reused only if it is complete and was built from the same input: if a file in
    ``tables`` has changed, every stage reruns. Changes to stage code or configuration are not
    detected, so use a new directory after making them.
    """
    docs = queries.read_corpus_table(spark, tables, "documents")
    upstream_id = _input_fingerprint(spark, tables)
    for name, stage in STAGES:
        version = current_version(spark, f"{work}/{name}")
        if not version or version.get("origin") != upstream_id:
            with timed(name):
                write_fn = stage(spark, docs, tables).write.parquet
                version = publish_version(
                    spark, work, name, write_fn, origin=upstream_id
                )
        docs = spark.read.parquet(version["path"])
        upstream_id = version["folder"]
    return docs


def _input_fingerprint(spark: SparkSession, tables: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [f"{tables}/{name}.parquet" for name in ("documents", "labels")]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def main() -> None:
    """Run the pipeline and store one row of token ids per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session("corpus pipeline")
    pieces = run_resumable(
        spark, args.tables, args.work or new_scratch_path(spark, "corpus")
    )
    assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
