"""Ready-to-run jobs on a folder of Parquet tables: ``documents`` (``doc_id``,
``text``), ``labels`` (``doc_id``, ``quality``), ``pages`` (``page_id``, ``url``)
and ``embeddings`` (``vec_id``, ``embedding``).  Each has the signature
``job(spark, root) -> DataFrame`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.llm import (bpe, codes, divergence, hosts, htmltext, lengths, neighbours, packing, quality,
                           rules, similar, spans, suffixes)
from waferline.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = (256, 512, 1024, 2048, 4096)
# Texts that score below this are poor.
LEAST_QUALITY = 0.3
# Hosts and path prefixes that are allowed or blocked whatever their pages are like.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences by their number of tokens."""
    counts = similar.stored(bpe.count_tokens(docs, bpe.read_ranks(RANKS)), "tokens")
    return packing.pack(counts, F.col("n_tokens"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of 256 to 4096 tokens."""
    return packed(read_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, decoded again: counts and digests."""
    ranks = bpe.read_ranks(RANKS)
    encoded = bpe.encode(read_table(spark, root, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", bpe.token_count().cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the corpus at every context limit."""
    return lengths.length_histogram(
        bpe.count_tokens(read_table(spark, root, "documents"), bpe.read_ranks(RANKS)))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url allowed or blocked.

    The number in a page's path names the document taken from it, and that
    document's quality label is the page's outcome.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    named = F.regexp_extract("path", r"^/[a-z]+/(\d{1,18})", 1)
    outcomes = (pages.select(hosts.host_of(F.col("url")).alias("host"),
                             hosts.path_of(F.col("url")).alias("path"))
                .select("host", named.try_cast("long").alias("doc_id"))
                .join(read_table(spark, root, "labels"), "doc_id", "left")
                .select("host", F.col("quality").alias("good")))
    return hosts.filter_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "reputation")


def held_out(key: str = "doc_id") -> Column:
    """Whether a label is kept for judging the classifier: one in five."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out())


def trusted_labels(labels: DataFrame) -> DataFrame:
    """Documents labelled good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    forest = quality.train(docs, training_labels(labels))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        quality.quality_score(forest, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def ruled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document judged by the quality rules."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    trusted = trusted_labels(read_table(spark, root, "labels"))
    return rules.quality_rules(docs, trusted).drop("text")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return similar.near_duplicates(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occurred earlier, as a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return spans.without_repeats(docs).select(
        "doc_id", "parsed.n_words", "parsed.n_removed",
        F.sha2(F.col("parsed.kept").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the long strings that occur elsewhere, as a digest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return suffixes.without_repeated_strings(docs).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = htmltext.main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How each source of a language differs from the others, and by which terms."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as a code of 16 codebook entries."""
    return codes.compress(read_table(spark, root, "embeddings"))
