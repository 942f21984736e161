"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return documents
with every input column preserved, regardless of its name. Every stage processes full texts without truncation and
returns an empty result for empty input.
"""

from warnings import warn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.llm.jaccard import drop_near_duplicates
from corretaje.llm.language import identify_language
from corretaje.llm.packing import build_sequences
from corretaje.llm.passages import remove_repeated_passages
from corretaje.llm.queries import (
    END_OF_DOCUMENT_ID,
    train_language_models,
    pack_with_token_ids,
    read_table,
)
from corretaje.llm.tasks import nest_row, unnest_row
from corretaje.sources.workspace import materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labeled in the corpus, or that contain no letters.

    Null and empty texts count as having no letters. Documents with a null id or label are classified but excluded from
    training. Duplicate rows get the same result, and a tie between languages does not drop a document. If no language
    model can be trained, the stage warns and keeps every document that contains a letter.
    """
    models = train_language_models(docs)
    if not models.languages and not docs.isEmpty():
        warn(
            "No language could be learnt from `lang`, so no document is dropped for its language",
            stacklevel=2,
        )
    classified_df = identify_language(nest_row(docs, text=F.col("text")), models)
    return unnest_row(
        classified_df.where(
            ~F.col("rejected") if models.languages else F.col("characters") > 0
        )
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows count as duplicates, null ids sort last, and one row is kept when ids tie. Texts with no words are
    always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages from all but the first document containing them, and drop documents left empty.

    Null ids sort last and ties are broken by a hash of the text. Duplicate rows are treated as one document. Null,
    empty and short texts are left unchanged. `n_chars` is recomputed.
    """
    nested_df = nest_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Nesting avoids name collisions with the operator's columns. Blank the nested text to avoid carrying it twice.
    deduped_df = remove_repeated_passages(
        nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    is_emptied = (F.col("removed_words") > 0) & ~F.col("text").rlike(r"\S")
    return unnest_row(
        deduped_df.where(~is_emptied),
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its position in a sequence and its token `ids`.

    A null or empty text yields only the end-of-document id. Every row produces its own pieces, including duplicates
    and rows with a null id. Pieces of equal length are placed in hash order. Other columns are ignored.
    """
    return pack_with_token_ids(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage.

    Returns the packed pieces. If `out_dir` is set, also writes two new tables that persist after the session ends:
    `sequences`, padded with the end-of-document id and ready for training, and `pieces`, which maps each document to
    its positions in those sequences.
    """
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialized(stage)(spark, df, sf_dir)
    if out_dir:
        build_sequences(df, pad_id=END_OF_DOCUMENT_ID).write.parquet(
            f"{out_dir}/sequences"
        )
        df.drop("ids").write.parquet(f"{out_dir}/pieces")
    return df
