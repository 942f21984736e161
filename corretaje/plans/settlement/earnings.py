"""Agent earnings: the credits owed to agents, classified by settlement concept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions.amounts import round_to_cents
from corretaje.functions.keys import is_commission
from corretaje.sources.slots import select_credit_columns

# Name suffix of the commission rules for surety business.
SURETY_RULE_SUFFIX = "Caucion"


def with_concept(credits: DataFrame) -> DataFrame:
    """Filter to credits that represent money owed (not points or premium bases) and add `concepto` and `importe`."""
    is_other = F.col("name").isin(*codes.OTHER_CONCEPT_RULES)
    is_service = F.col("name") == codes.SERVICE_RULE
    concept = (
        F.when(is_other, codes.OTHER_CONCEPT)
        .when(is_service, codes.SERVICE_CONCEPT)
        .when(F.col("name").endswith(SURETY_RULE_SUFFIX), codes.SURETY_CONCEPT)
        .otherwise(codes.CREDIT_CONCEPT)
    )
    amount = F.when(is_other, round_to_cents("value")).otherwise(F.col("imp_comision"))
    monetary_credits = select_credit_columns(
        credits.where(is_other | is_service | is_commission())
    )
    return monetary_credits.withColumns({"concepto": concept, "importe": amount}).drop(
        "value", "name"
    )


def get_earnings(credits: DataFrame) -> DataFrame:
    """Return the credits that have a concept and a non-null amount."""
    return with_concept(credits).dropna(subset="importe")


def filter_payable(earnings: DataFrame) -> DataFrame:
    """Filter to payable earnings: those with a collected receipt and those not tied to a receipt."""
    return earnings.where(
        (F.col("estado_recibo") == codes.COLLECTED)
        | (F.col("concepto") == codes.OTHER_CONCEPT)
    )
