"""Policy transfers: credit policies that continue an earlier policy under a new number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.operators.forest import aggregate_hierarchy
from corretaje.operators.joins import attach, anti_join, null_aware_anti_join
from corretaje.plans.portfolio.loading import filter_by_line
from corretaje.sources.feeds import read_feed

# Statuses of a completed transfer.
FINISHED_STATUSES = ("FINALIZADO", "CONFIRMADO")


def _filter_finished_transfers(movements: DataFrame) -> DataFrame:
    return filter_by_line(movements, codes.CREDIT_LINE).where(
        F.col("desc_sit_pol_o").isin(*FINISHED_STATUSES)
    )


def find_unclassified_transfers(
    movements: DataFrame, lines: DataFrame, *, nulls_match_nothing: bool = False
) -> DataFrame:
    """Return the distinct finished transfers that have a transfer date but no matching CLASIF line.

    A null modality or policy on either side counts as a match unless `nulls_match_nothing` is set.
    """
    dated_transfers = _filter_finished_transfers(movements).where(
        F.trim("fecha_traspaso_pol_o") != ""
    )
    transfers = dated_transfers.select(
        "idpais",
        F.lpad(F.col("idmodalidad").cast("string"), 3, "0").alias("modalidad"),
        F.lpad(F.col("num_poliza").cast("string"), 8, "0").alias("poliza"),
        "num_pol_o",
        "fecha_traspaso_pol_o",
        "desc_sit_pol_o",
    ).distinct()
    classified = read_feed(lines.where(F.col("linea").isNotNull()), "CLASIF")
    if nulls_match_nothing:
        return anti_join(transfers, classified, ["modalidad", "poliza"])
    return null_aware_anti_join(
        transfers, classified, ["modalidad", "poliza"], unknown_in=["poliza"]
    )


def build_transfer_lineage(movements: DataFrame) -> DataFrame:
    """Return each transferred policy with its predecessor, its root policy and the root's number of descendants."""
    transfers = _filter_finished_transfers(movements).dropna(
        subset=["num_poliza", "num_pol_o"]
    )
    # Both policies in a transfer become nodes, but only the new one gets a parent, taken from its latest transfer.
    endpoints = transfers.select(
        "*", F.explode(F.array("num_poliza", "num_pol_o")).alias("node")
    )
    latest_transfer = F.max(
        F.when(
            F.col("node") == F.col("num_poliza"), F.struct("createdate", "num_pol_o")
        )
    )
    nodes = endpoints.groupBy("node").agg(latest_transfer["num_pol_o"].alias("parent"))

    transferred = aggregate_hierarchy(nodes).where(F.col("parent").isNotNull())
    descendant_counts = transferred.groupBy("root").agg(
        F.count("*").alias("family_size")
    )
    return attach(transferred, descendant_counts, ["root"]).select(
        F.col("node").alias("num_poliza"),
        F.col("parent").alias("previous_poliza"),
        F.col("root").alias("original_poliza"),
        F.col("depth").cast("int").alias("hops"),
        F.col("root").isNull().alias("circular"),
        "family_size",
    )
