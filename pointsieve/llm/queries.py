"""Predefined queries that apply each corpus operator to a full table stored in a folder."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.llm.collocations import find_collocations
from pointsieve.llm.embedding_dedup import SearchConfig, group_similar_vectors
from pointsieve.llm.html_extraction import extract_main_text
from pointsieve.llm.language_id import fit_language_model, identify_languages
from pointsieve.llm.mixing import plan_mix
from pointsieve.llm.near_dedup import SimilarityConfig, group_near_duplicates
from pointsieve.llm.packing import SequenceCapacity, tokenize_and_split, pack_pieces
from pointsieve.llm.personal_data import find_personal_data
from pointsieve.llm.phrase_mining import MiningConfig
from pointsieve.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from pointsieve.llm.quality_rules import apply_quality_rules
from pointsieve.llm.substring_dedup import remove_duplicate_substrings
from pointsieve.llm.token_counts import count_tokens
from pointsieve.llm.tokenization import TokenizerFile

# Hold out some labels from training so that accuracy can be measured.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)"
LANGUAGE_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"
QUALITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096
MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}
SEQUENCE = SequenceCapacity(
    tokens=2048, documents=2048, attention=2048**2, weights=(1.0, 1.0, 1.0)
)

# Just below a resize threshold at which a Python dict doubles its hash table.
WORD_MEMORY = 690_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on ``docs`` and the folder's labels, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels.filter(f"NOT {HELD_OUT}"))


def build_training_pieces(docs: DataFrame, word_memory: int = WORD_MEMORY) -> DataFrame:
    """Tokenize each document, append end token 0, and split it into pieces that fit a sequence."""
    tokenizer = TokenizerFile.read("word_bpe_49k.json")
    return tokenize_and_split(
        docs, tokenizer, SEQUENCE.longest_piece, end_id=0, word_memory=word_memory
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group each label's embeddings at cosine similarity >= 0.93 and mark one per group as kept."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    grouped = group_similar_vectors(
        embeddings, SearchConfig(threshold=0.93), by=["label"]
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings and summarize the result for each document."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document and flag those that exceed the context window."""
    docs = read_corpus_table(spark, folder, "documents")
    return count_tokens(docs, TokenizerFile.read("piece_bpe_32k.model")).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, and flag the holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    return score_quality(docs, train_quality_model(docs, folder)).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and apply its language and source thresholds."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_quality_rules(docs, keep_text=False)
    return evaluated.selectExpr(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "concat_ws(',', failed_rules) AS failed_rules",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    pieces = build_training_pieces(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr("doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32")
    return pack_pieces(pieces, SEQUENCE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the corpus size."""
    mix_plan = plan_mix(read_corpus_table(spark, folder, "documents"), **MIX)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a hash of those marked ``certain``."""

    def format_spans_sql(spans_column: str) -> str:
        return f"concat_ws(',', transform({spans_column}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    detections = find_personal_data(read_corpus_table(spark, folder, "documents"))
    count_exprs = [
        f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS long) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    ]
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.certain) AS base"
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of 4-word shingles; mark one per group as kept."""
    docs = read_corpus_table(spark, folder, "documents")
    grouped = group_near_duplicates(docs, SimilarityConfig(words=4, percent=80))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language that occur at least ten times."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_collocations(
        docs, 2000, MiningConfig(min_count=10, max_words=3), absorbing_percent=50
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely language of each document, and flag the holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )
