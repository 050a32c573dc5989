"""Entry points that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding). Vocabularies are read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from repeatlens.llm import (
    byte_pairs,
    exact_dedup,
    neighbours,
    packing,
    quality,
    simhash,
    token_files,
    url_filter,
)
from repeatlens.llm.identifiers import IDENTIFIER_KINDS
from repeatlens.llm.sanitising import sanitise
from repeatlens.llm.token_counts import (
    UnigramModel,
    read_piece_scores,
    with_token_count,
)
from repeatlens.llm.url_filter import ALLOW, BLOCK, ListedRule
from repeatlens.sources.scratch import new_scratch_path
from repeatlens.sources.tables import table_path

END_OF_DOCUMENT_ID = 1
CURATED_URLS = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate pornography, advertising, gambling, drug sales or fraud.
ABUSE_WORDS = tuple(
    "adult ads bets betting casino malware phishing pills poker porn spam viagra warez xxx".split()
)

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's placement in training sequences of 512 to 8,192 tokens."""
    return pack_texts(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark)
    encoder = token_files.library_encoder(
        _vocabulary_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_path,
        encoder,
        END_OF_DOCUMENT_ID,
    )
    stored = token_files.read_token_files(spark, output_path, packed=True)
    return stored.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), index_dir
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    with_counts = with_token_count(
        read_corpus_table(spark, data_dir, "documents"),
        _load_unigram_model(tokenizer_dir),
    )
    return with_counts.select("doc_id", "n_tokens")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII identifiers in each document and list all spans changed by sanitisation."""
    sanitised = sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitised.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from weak labels on all pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = url_filter.weak_labels(pages, CURATED_URLS, abuse_words)
    mined_rules = url_filter.mine_rules(
        labelled, known_tokens=url_filter.host_tokens(abuse_words)
    )
    classified = url_filter.classify_urls(pages, CURATED_URLS, mined_rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and hashes of the ids and decoded text."""
    codec = byte_pairs.BytePairCodec.from_rank_file(
        _vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return byte_pairs.with_round_trip(
        read_corpus_table(spark, data_dir, "documents"), codec
    ).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = quality.with_quality(
        documents, fit_on_training_labels(documents, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_on_training_labels(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, holding out a fixed quarter of the ids for testing."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(~_is_held_out()))


def pack_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents by unigram token count, adding one end-of-document token to each."""
    with_counts = with_token_count(documents, _load_unigram_model(tokenizer_dir))
    return packing.pack_documents(
        with_counts.withColumn("n_tokens", col("n_tokens") + 1)
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return str(Path(directory) / name)


def _load_unigram_model(tokenizer_dir: str | None) -> UnigramModel:
    return UnigramModel(
        read_piece_scores(_vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    )
