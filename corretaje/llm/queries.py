"""Queries that run the training-data operators with production settings on the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages` (page_id,
url, html) and `embeddings` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.llm import bpe
from corretaje.llm.embeddings import find_near_duplicate_vectors
from corretaje.llm.extraction import extract_main_text
from corretaje.llm.infilling import fill_in_middle, restore_text
from corretaje.llm.jaccard import jaccard_join
from corretaje.llm.language import (
    LanguageModels,
    fit_language_models,
    identify_language,
)
from corretaje.llm.packing import (
    add_checksums,
    tokenize_and_split,
    build_manifest,
    pack_pieces,
)
from corretaje.llm.passages import remove_repeated_passages
from corretaje.llm.sharding import assign_shards
from corretaje.llm.spelling import count_words, group_variants, extract_words
from corretaje.llm.token_counts import count_tokens
from corretaje.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from corretaje.operators.joins import attach

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
MAX_PADDING = 0.01

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# A page's URL path ends with the id of its document.
_DOC_ID_URL_PATTERN = r"://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|\z)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _is_holdout() -> Column:
    """Flag the documents excluded from training: a 20% hash split, plus those with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def train_language_models(docs: DataFrame) -> LanguageModels:
    return fit_language_models(docs.where(~_is_holdout()))


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    return build_manifest(
        tokenize_and_split(docs, tokenizer_file, END_OF_DOCUMENT_ID),
        max_padding=MAX_PADDING,
    )


def pack_with_token_ids(
    docs: DataFrame, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the columns of `build_packing_manifest`, followed by the token `ids`."""
    packed = add_checksums(
        pack_pieces(
            tokenize_and_split(docs, tokenizer_file, END_OF_DOCUMENT_ID),
            max_padding=MAX_PADDING,
        )
    )
    return packed.select(*packed.drop("ids").columns, "ids")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the manifest for packing all documents into training sequences of 2,048 tokens."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str = "word_bpe_49k.json"
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer_file,
    )
    return round_tripped.select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group, at a cosine similarity threshold of 0.9, and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    model_file: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length `limit`."""
    return count_tokens(read_table(spark, data_dir, "documents"), model_file).select(
        "doc_id",
        F.length(_text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 40, header_bytes: int = 16
) -> DataFrame:
    """Return each document's shard and slot, with its stored size and checksum.

    The balancing guarantee (`law`) is `rows`: shard row counts differ by at most one. A row's shard therefore depends
    on the other rows too, so `grown_shard`, the shard its key alone would map to after adding one shard, is null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(_text_bytes()).cast("long") + header_bytes).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on the 80% of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_models(docs)
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "rejected"
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (url, is_bad) for pages whose document is labelled. Low-quality or toxic documents are bad."""
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_bad).alias("is_bad"))
    url_doc_id = F.regexp_extract("url", _DOC_ID_URL_PATTERN, 1).try_cast("long")
    return attach(pages.select("url"), doc_labels, {"doc_id": url_doc_id}, "inner")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the labels of pages with the same path template."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, label_urls(pages, read_table(spark, data_dir, "labels")), URL_RULES
    ).drop("url")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its canonical spelling."""
    return group_variants(
        count_words(extract_words(read_table(spark, data_dir, "documents")))
    )


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with SHA-256 digests of the output and the restored text."""
    transformed = fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest_inputs = {
        "output_sha256": F.col("output"),
        "restored_sha256": restore_text(),
    }
    hashed = transformed.withColumns(
        {name: F.sha2(text.cast("binary"), 256) for name, text in digest_inputs.items()}
    )
    return hashed.drop("text", "output")
