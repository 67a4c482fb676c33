"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    inline,
    length,
    rint,
    sha2,
    size,
    substring,
    transform,
)

from wardpost.llm.convnet import ConvNet
from wardpost.llm.decontamination import find_contamination
from wardpost.llm.language import fit_language_model, identify_language
from wardpost.llm.packing import pack_documents
from wardpost.llm.pii.replacement import replace_personal_data, get_surrogate_key
from wardpost.llm.quality import fit_quality_model, quality_score
from wardpost.llm.repeats import remove_repeats
from wardpost.llm.search import build_index, top_inner_products
from wardpost.llm.simhash import cluster_near_duplicates
from wardpost.llm.tables import read_corpus_table, read_documents
from wardpost.llm.token_files import read_token_files, write_token_files
from wardpost.llm.tokens import Vocabulary
from wardpost.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_seed_words,
)
from wardpost.sources.workspace import new_temp_path

QUALITY_THRESHOLD = 0.3
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 0
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, along with the number of replaced mentions."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    replaced = replace_personal_data(
        documents, get_surrogate_key(documents), report="replaced"
    )
    return replaced.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every twentieth id, quantized in steps of 1/64."""

    def quantize(component: Column) -> Column:
        # Round down without `floor`, which would convert NaN and infinities to finite values.
        scaled = component.cast("double") * 64
        return rint(scaled) - (rint(scaled) > scaled).cast("double")

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    top_matches = top_inner_products(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )
    return top_matches.withColumn("score", col("score").try_cast("long"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing later occurrences of any 100-byte substring."""
    return remove_repeats(read_documents(spark, data_dir), window=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its near-duplicate cluster (Hamming radius 4)."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, radius=4
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into cost-balanced 2,048-token sequences."""
    sequences = pack_documents(
        read_documents(spark, data_dir), Vocabulary.load(PACKING_END_ID), capacity=2048
    )
    token_ids = substring("ids", 4 * col("offset") + 1, 4 * col("length"))
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing at least 80% of a benchmark item's 5-word shingles, with the matched items."""
    return find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, then read them back and summarize each document."""
    output_dir = new_temp_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        Vocabulary.load(TOKEN_FILE_END_ID),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. One of five folds is held out of training."""
    score = quality_score(train_quality_model(spark, data_dir)).alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag poor matches. One of four folds is held out of training."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    predictions = documents.select(
        "doc_id", "held_out", identify_language(model).alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rules, falling back to a tree model trained on URLs labelled by seed words."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_by_seed_words(pages)))


def train_quality_model(spark: SparkSession, data_dir: str) -> ConvNet:
    """Train the quality model on the labels in `data_dir`, holding out one of five folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
