"""Code values used in the back-office tables and shared across jobs."""

from datetime import date

# Sentinel used as the end date of open records and the removal date of active versions.
OPEN_END_DATE = date(2200, 1, 1)

# Lines of business.
CREDIT_LINE = "CREDITO"
SURETY_LINE = "CAUCION"
SURETY_MODALITIES = ("091", "098")

# For domestic business, the feeds carry a province code (1 to 52) instead of the country code.
DOMESTIC_COUNTRY = 116
DOMESTIC_PROVINCE_RANGE = (1, 52)

# Agent code of the direct channel, and sub-key of an agent's principal position.
DIRECT_CHANNEL = "0000"
PRINCIPAL_SUBKEY = "0000"

# User names recorded in audit columns.
MANUAL_USER = "MANUAL"
RELOAD_USER = "CARGA"
SPREADSHEET_USER = "INICIAL"
ADMIN_USER = "ADMIN_PORTAL"

# Status of a receipt with no matching portfolio row.
UNMATCHED = "NO_CARTERA"

# Statuses of the receipt associated with a credit or transaction.
ISSUED = "PP"
COLLECTED = "CB"
ANNULLED = "AN"
RETURNED = "DV"

# Mappings from receipt movement type to transaction event and to the resulting receipt status.
COLLECTION_MOVEMENT = "13"
MOVEMENT_EVENTS = {
    "11": "EMISION",
    COLLECTION_MOVEMENT: "COBRO",
    "15": "ANULACION",
    "17": "DEVOLUCION",
}
MOVEMENT_STATES = {
    "11": ISSUED,
    COLLECTION_MOVEMENT: COLLECTED,
    "15": ANNULLED,
    "17": RETURNED,
}

EXPORT_RISK = "RE"

# Transaction load statuses.
SENT = "ENVIADA"
PENDING = "PENDIENTE"
WITHOUT_AGENT = "SIN MEDIADOR"

# Names of the rules that generate credits; the first two are LIKE patterns.
NEW_BUSINESS_RULES = "CD_%_Comision_Emision%"
RENEWAL_RULES = "CD_%_Comision_Renovacion%"
SERVICE_RULE = "CD_SP_Ingresos_Servicios"
OTHER_CONCEPT_RULES = (
    "CD_SP_Subvenciones_Fijas",
    "CD_SP_Subvenciones_Complementaria",
    "CD_SP_GastosAgencia",
    "CD_SP_Prestamo_Cuota",
)

# Settlement concepts (categories) for credits.
CREDIT_CONCEPT = "COM_CREDITO"
SURETY_CONCEPT = "COM_CAUCION"
SERVICE_CONCEPT = "SERVICIOS"
OTHER_CONCEPT = "OTROS"

# Settlement document types, each followed by its line item type.
ITEM = "RECIBO"
ITEM_LINE = "DETALLE_RECIBO"
INVOICE = "FACTURA"
INVOICE_LINE = "DETALLE_FACTURA"
PAYMENT = "PAGO"
DEPOSIT = "DEPOSITO"

# Key columns of transactions and receipt movements.
TRANSACTION_KEY = ("orderid", "linenumber", "sublinenumber", "eventtypeid")
RECEIPT_KEY = (
    "cod_operacion",
    "cod_aval",
    "num_recibo",
    "num_mvto",
    "cod_gravamen",
    "cod_riesgo",
    "tipo_mvto",
)
