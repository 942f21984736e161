"""Validators for Spanish tax ids and bank accounts. Each returns a status: NULL, FORMAT, CHECK or OK."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from corretaje.functions import is_true
from corretaje.functions.text import fits

# Personal ids: check letters indexed by remainder, and the digit substituted for each prefix letter.
PERSONAL_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
PERSONAL_ID_PREFIXES = "KLMXYZ"
PERSONAL_PREFIX_DIGITS = "000012"

# Company ids: valid prefixes, those requiring a check digit or a check letter, and the letter for each check digit.
COMPANY_ID_PREFIXES = "ABCDEFGHJNPQRSUVW"
CHECK_DIGIT_PREFIXES = "ABEH"
CHECK_LETTER_PREFIXES = "NPQRSW"
COMPANY_CHECK_LETTERS = "JABCDEFGHI"

# Luhn lookup table: the digit sum of 2 * d for each digit d.
DOUBLED_DIGIT_SUMS = "0246813579"


def _validation_status(text: Column, pattern: str, is_checksum_valid: Column) -> Column:
    checksum_status = F.when(is_checksum_valid, "OK").otherwise("CHECK")
    return (
        F.when(text.isNull(), "NULL")
        .when(~fits(text, pattern), "FORMAT")
        .otherwise(checksum_status)
    )


def _letter_at(letters: str, index: Column) -> Column:
    return F.substring(F.lit(letters), index + 1, 1)


def is_company_id(tax_id: Column) -> Column:
    return is_true(F.substring(tax_id, 1, 1).isin(*COMPANY_ID_PREFIXES))


def personal_id_verdict(tax_id: Column) -> Column:
    """Validate a NIF or NIE: the check letter must correspond to the number modulo 23."""
    number = F.translate(
        F.substring(tax_id, 1, 8), PERSONAL_ID_PREFIXES, PERSONAL_PREFIX_DIGITS
    ).try_cast("int")
    pattern = f"[0-9{PERSONAL_ID_PREFIXES}][0-9]{{7}}[{PERSONAL_CHECK_LETTERS}]"
    return _validation_status(
        tax_id,
        pattern,
        tax_id.endswith(_letter_at(PERSONAL_CHECK_LETTERS, number % 23)),
    )


def company_id_verdict(tax_id: Column, *, strict: bool = False) -> Column:
    """Validate a CIF: it must end in the Luhn check digit of its seven digits, or the equivalent check letter.

    Some prefixes require a check digit (unless the number starts with 00), and others require a check letter. The load
    jobs accept any check character for the latter; set `strict` to validate those too.
    """
    numeric = F.translate(tax_id, COMPANY_CHECK_LETTERS, digits)
    doubled = F.translate(tax_id, digits, DOUBLED_DIGIT_SUMS)
    luhn_sum = sum(
        F.substring(numeric if pos % 2 else doubled, pos, 1).try_cast("int")
        for pos in range(2, 10)
    )
    has_invalid_suffix = fits(
        tax_id,
        f"[{CHECK_DIGIT_PREFIXES}](?!00).*[A-J]|[{CHECK_LETTER_PREFIXES}].*[0-9]",
    )
    is_valid = (luhn_sum % 10 == 0) & ~has_invalid_suffix
    if not strict:
        is_valid |= F.substring(tax_id, 1, 1).isin(*CHECK_LETTER_PREFIXES)
    return _validation_status(
        tax_id, f"[{COMPANY_ID_PREFIXES}][0-9]{{7}}[A-J0-9]", is_valid
    )


def normalize_iban(iban: Column) -> Column:
    """Remove spaces and hyphens from an IBAN."""
    return F.translate(iban, " -", "")


def iban_check_digits(normalized_iban: Column) -> Column:
    return F.substring(normalized_iban, 3, 2).try_cast("int")


def validate_iban(iban: Column) -> Column:
    """Validate a normalized 24-character IBAN using the ISO 7064 mod-97 checksum."""
    country_digits = [F.conv(F.substring(iban, pos, 1), 36, 10) for pos in (1, 2)]
    number = F.concat(F.substring(iban, 5, 20), *country_digits, F.lit("00")).try_cast(
        "decimal(26,0)"
    )
    return _validation_status(
        iban, "[A-Z]{2}[0-9]{22}", iban_check_digits(iban) == 98 - number % 97
    )
