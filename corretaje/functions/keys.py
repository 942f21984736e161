"""Join keys for feeds, portfolio and commissions, derived from the codes in each source."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions import ColumnOrName, as_column
from corretaje.functions.text import before, fits, like


def extract_modality(operation: ColumnOrName) -> Column:
    """Return the first three characters of an operation code or order id."""
    return F.substring(operation, 1, 3)


def policy_number(operation: ColumnOrName) -> Column:
    """Parse characters 4 to 11 of an operation code as a number; null unless they are eight digits."""
    digits = F.substring(operation, 4, 8)
    return F.when(fits(digits, "[0-9]{8}"), digits.try_cast("bigint"))


def is_bond(operation: ColumnOrName) -> Column:
    """Check whether an operation is keyed by bond rather than by policy year. A null code is treated as a bond."""
    return F.coalesce(
        extract_modality(operation).isin(*codes.SURETY_MODALITIES), F.lit(True)
    )


def build_order_id() -> Column:
    """Build a receipt movement's order id from its modality, policy, bond and receipt number."""
    return F.concat(
        F.substring("cod_operacion", 1, 11),
        F.lit("-"),
        "cod_aval",
        F.lit("-"),
        "num_recibo",
    )


def order_line_number() -> Column:
    """Return a receipt movement's order line number: 2 for export risk, otherwise 1."""
    return (
        F.when(F.col("cod_riesgo") == codes.EXPORT_RISK, 2).otherwise(1).cast("bigint")
    )


def to_country_code(country_or_province: ColumnOrName) -> Column:
    code = as_column(country_or_province)
    return F.when(
        code.between(*codes.DOMESTIC_PROVINCE_RANGE), codes.DOMESTIC_COUNTRY
    ).otherwise(code)


def agent_code(unpadded: ColumnOrName) -> Column:
    """Zero-pad an agent code or sub-key to its stored width of four; longer values are truncated."""
    return F.lpad(unpadded, 4, "0")


def build_position_name(
    agent: ColumnOrName = "cod_mediador", subkey: ColumnOrName = "cod_subclave"
) -> Column:
    return F.concat(agent, F.lit("-"), subkey)


def principal_of(position: ColumnOrName) -> Column:
    """Map a position or user name to the agent's principal position; null if the name has no hyphen."""
    principal = build_position_name(
        before(position, "-"), F.lit(codes.PRINCIPAL_SUBKEY)
    )
    return F.when(as_column(position).contains("-"), principal)


def product_family(product: ColumnOrName) -> Column:
    return F.substring(product, 1, 3)


def is_commission(rule_name: ColumnOrName = "name") -> Column:
    """Check whether a credit is a commission on a premium."""
    return like(rule_name, codes.NEW_BUSINESS_RULES) | like(
        rule_name, codes.RENEWAL_RULES
    )


def commission_kind(rule_name: ColumnOrName = "name") -> Column:
    """Classify a commission as EMI (new business) or REN (renewal)."""
    return F.when(like(rule_name, codes.NEW_BUSINESS_RULES), "EMI").otherwise("REN")
