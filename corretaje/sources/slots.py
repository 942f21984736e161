"""Report column names for the generic columns (slots) of the commission tables, defined once for all reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.functions.amounts import round_to_cents
from corretaje.functions.keys import extract_modality
from corretaje.functions.text import full_name

TRANSACTION_TEXT_SLOTS = {
    "num_poliza": "genericattribute1",
    "num_recibo": "genericattribute2",
    "estado_txn_recibo": "genericattribute3",
    "num_fianza": "genericattribute5",
    "tipo_mvto": "genericattribute9",
    "id_situacion": "genericattribute10",
    "cia": "genericattribute11",
    "sucursal": "genericattribute12",
    "tomador": "genericattribute15",
    "divisa": "genericattribute16",
    "tpo_prima": "genericattribute18",
    "cod_riesgo": "genericattribute20",
    "ambito": "genericattribute21",
}

TRANSACTION_DATE_SLOTS = {
    "fec_emisrec": "genericdate1",
    "fec_cobro": "genericdate2",
    "fec_efecanua": "genericdate5",
    "fec_cobro_situacion": "genericdate6",
    "fechadatos": "compensationdate",
}

TRANSACTION_SLOTS = {
    **TRANSACTION_TEXT_SLOTS,
    **TRANSACTION_DATE_SLOTS,
    "anualidad": "genericnumber3",
}

CREDIT_SLOTS = {
    "producto": "genericattribute3",
    "poliza": "genericattribute5",
    "estado_recibo": "genericattribute9",
    "por_comision": "genericnumber1",
    "imp_comision": "genericnumber3",
    "traspaso": "genericboolean1",
}


def select_transaction_columns(transactions_df: DataFrame) -> DataFrame:
    """Prepare transactions for reports: rename the slots, cast timestamps to dates and round the premium to cents."""
    renamed_df = transactions_df.withColumnsRenamed(
        {slot: name for name, slot in TRANSACTION_SLOTS.items()}
    )
    return renamed_df.withColumns(
        {
            **{name: F.to_date(name) for name in TRANSACTION_DATE_SLOTS},
            "anualidad": F.col("anualidad").cast("bigint"),
            "modalidad": extract_modality("orderid"),
            "imp_total": round_to_cents("value"),
        }
    ).drop("value")


def select_credit_columns(credits_df: DataFrame) -> DataFrame:
    """Rename the credit slots and round the commission to cents. The rate and the value keep their full precision."""
    renamed_df = credits_df.withColumnsRenamed(
        {slot: name for name, slot in CREDIT_SLOTS.items()}
    )
    return renamed_df.withColumn("imp_comision", round_to_cents("imp_comision"))


def select_agent_columns(agents_df: DataFrame) -> DataFrame:
    """Select the agent columns used in the commission reports."""
    return agents_df.select(
        "positionseq",
        "positionname",
        F.col("tipo_mediador").alias("tipo_agente"),
        F.col("cod_mediador").alias("mediador"),
        full_name("nombre", "apellido_razon_social").alias("nombre_mediador"),
        F.col("subclave").alias("submediador"),
        F.col("nom_subclave").alias("nombre_submediador"),
    )
