"""Entry points for premium receipts."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.codes import RECEIPT_KEY
from corretaje.defaults import RUN_TIME
from corretaje.operators.edits import table_checksum
from corretaje.operators.maintenance import delete_keys
from corretaje.operators.partitions import get_partitions
from corretaje.operators.search import SearchCriteria, search
from corretaje.plans.receipts import lateness, loading, reprocessing, upserting
from corretaje.plans.receipts.reprocessing import REPROCESSED_TABLE
from corretaje.plans.staging import store
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import RECEIPTS
from corretaje.sources.warehouse import (
    append,
    replace,
    get_run_part_name,
    generate_unique_name,
)
from corretaje.sources.workspace import materialize

HISTORY_TABLE = store.RECEIPT_HISTORY_TABLE
NOT_VALIDATED_TABLE = store.RECEIPTS_NOT_VALIDATED_TABLE
RELOAD_COUNTS_TABLE = upserting.RELOAD_COUNTS
LATE_SCORES_TABLE = "late_collection_scores"
LATE_QUALITY_TABLE = "late_collection_quality"

DEFAULT_SEARCHES = {
    "POLICY": SearchCriteria(
        like={"cod_operacion": "09_%700001%"}, among={"tipo_mvto": ["13", "17"]}
    ),
    "HOLDER": SearchCriteria(
        like={"nombre_empresa": "%U.T.E.%"}, among={"num_recibo": [1]}
    ),
    "FILE": SearchCriteria(
        like={"batchname": "%MVREC_202410%"}, before={"fecha_datos": date(2024, 9, 1)}
    ),
}

_SEARCH_RESULT_COLUMNS = """
    id fecha_datos cod_operacion cod_aval num_recibo num_mvto tipo_mvto nombre_empresa importe_mvto_riesgo estadoreg
""".split()


def validate_receipt_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the deduplicated, valid lines of the receipt files into `receipt_history` and return counts per file.

    Lines missing a required value go to `receipts_not_validated`. Reloading a file replaces its rows in both tables.
    """
    office = BackOffice(spark, data_dir, out_dir)
    office.check(RECEIPTS)
    warehouse = office.warehouse
    lines = loading.deduplicate_and_validate_lines(office.receipts)
    with warehouse.publication() as publication:
        publication.write(
            *delete_keys(
                warehouse,
                [HISTORY_TABLE, NOT_VALIDATED_TABLE],
                office.receipts,
                ["batchname"],
            )
        )
        rejected, loaded = publication.write_split(
            F.col("reason").isNotNull(),
            append(NOT_VALIDATED_TABLE, lines, notes=["n_copies"]),
            append(HISTORY_TABLE, lines, notes=["n_copies", "reason"]),
        )
    return loading.summarize_load(loaded.union(rejected))


def reload_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load: str | DataFrame | None = None,
    loaded_from: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Upsert a batch of receipts and return the updated history, with `origen` set to HIST or LOAD.

    `load` is a DataFrame or Parquet path to append. If omitted, the batch is the stored receipts created at or after
    `loaded_from`. Only partitions that contain a resent key are rewritten. The deleted and appended row counts are
    written to `receipt_reload_counts`. Reloading the same batch is a no-op.
    """
    office = BackOffice(spark, data_dir, out_dir)
    partitions = get_partitions(office, RECEIPTS)
    if load is None:
        reload = upserting.build_reload_from_latest_rows(partitions, loaded_from)
    else:
        reload = upserting.build_reload_from_new_rows(
            partitions, spark.read.parquet(load) if isinstance(load, str) else load
        )
    office.warehouse.publish(*upserting.upsert_receipts(partitions, reload))
    origin = F.when(F.col("is_loaded"), "LOAD").otherwise("HIST").alias("origen")
    return reload.flag(office.receipts).select(
        "id", origin, *RECEIPT_KEY, "importe_mvto_riesgo", "batchname"
    )


def movements_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipt movements by type and calendar month to show seasonal volume."""
    return loading.count_by_month(BackOffice(spark, data_dir).receipts)


def collected_before_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collections that were submitted for commission although their receipt has not been issued."""
    return (
        BackOffice(spark, data_dir)
        .receipts.where(loading.is_collected_before_issued())
        .select(_SEARCH_RESULT_COLUMNS)
    )


def hold_collected_before_issued(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Place a hold on every row of the movements collected before issue, and return the state of all receipts."""
    office = BackOffice(spark, data_dir, out_dir)
    early_collections = loading.find_early_collections(office.receipts)
    affected_partitions = get_partitions(office, RECEIPTS).with_rows(
        lambda df: loading.apply_holds(df, early_collections).where("held")
    )
    defaults = {
        "old_estadoreg": F.col("estadoreg"),
        "is_trigger": F.lit(False),
        "held": F.lit(False),
    }
    published = affected_partitions.published_as(
        loading.apply_holds(affected_partitions.rows, early_collections), notes=defaults
    )
    return published.select(
        "id", *loading.MOVEMENT_KEY, "old_estadoreg", "estadoreg", "is_trigger", "held"
    )


def receipt_search(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Mapping[str, SearchCriteria] = DEFAULT_SEARCHES,
) -> DataFrame:
    """Return the receipts matching each named search (`busqueda`), typically to get their ids for reprocessing."""
    return search(BackOffice(spark, data_dir).receipts, searches, "busqueda").select(
        "busqueda", *_SEARCH_RESULT_COLUMNS
    )


def reprocess_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ids: Sequence[int] | DataFrame | None = None,
    portfolio: DataFrame | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rematch unmatched receipts against the portfolio and create their transactions and assignments.

    `ids` restricts the run to specific receipts, such as the `receipts_to_reprocess` table written by a repair.
    `portfolio` defaults to the current portfolio, including any repairs published to the same directory. The new
    transactions and receipt states are published together. A run is skipped only if it is a retry with the same ids,
    portfolio and run time. Returns each receipt's state and assignments.
    """
    office = BackOffice(spark, data_dir, out_dir)
    receipts = office.receipts
    portfolio = office.portfolio if portfolio is None else portfolio
    queue = (
        receipts.where(F.col("id").isin(list(ids)))
        if isinstance(ids, Sequence)
        else ids
    )
    request_key = (
        "all"
        if queue is None
        else table_checksum(queue.select(F.col("id").cast("bigint")).distinct())
    )
    warehouse = office.warehouse
    run_id = f"{get_run_part_name(run_time)}-{request_key}-{table_checksum(portfolio)}"
    if not warehouse.has_part(REPROCESSED_TABLE, run_id):
        queued = materialize(reprocessing.get_queued_receipts(receipts, queue))
        rematched = materialize(
            reprocessing.rematch_receipts(queued, portfolio, office.transactions)
        )
        resolved = reprocessing.get_resolved_receipts(rematched)
        affected_partitions = (
            get_partitions(office, RECEIPTS).near(resolved).holding(resolved, ["id"])
        )
        warehouse.publish(
            *store.add_transactions(
                office,
                reprocessing.build_new_transactions(
                    rematched, store.get_allocated_keys(office)
                ),
            ),
            affected_partitions.replaced_by(
                reprocessing.mark_processed(affected_partitions.rows, resolved)
            ),
            append(
                REPROCESSED_TABLE,
                reprocessing.build_reprocessing_outcomes(rematched),
                part=run_id,
            ),
        )
    return warehouse.read(REPROCESSED_TABLE, [run_id]).drop("batchname")


def late_collection_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2024, 4, 1),
    grace_days: int = 30,
) -> DataFrame:
    """Train a late-collection model on receipts issued before the cutoff and score those issued on or after it.

    The model is saved and then reloaded for scoring. Its path and its evaluation metrics on the scored receipts are
    written to `late_collection_quality`.
    """
    office = BackOffice(spark, data_dir, out_dir)
    warehouse = office.warehouse
    train_df, test_df = lateness.split_train_test(
        lateness.build_labelled_examples(office.receipts, grace_days), cutoff
    )
    model_path = f"{warehouse.root}/late_collection_model/{generate_unique_name()}"
    lateness.train_model(train_df).save(model_path)
    predictions = lateness.score(PipelineModel.load(model_path), test_df)
    with warehouse.publication() as publication:
        scores = publication.write(replace(LATE_SCORES_TABLE, predictions))[
            LATE_SCORES_TABLE
        ]
        publication.write(
            replace(
                LATE_QUALITY_TABLE,
                lateness.evaluate_predictions(scores).withColumn(
                    "model", F.lit(model_path)
                ),
            )
        )
    return scores
