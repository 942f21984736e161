"""Validation of stored tax IDs and bank accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import identifiers


def _distinct_tax_ids(
    agents: DataFrame, portfolio: DataFrame, condition: Column
) -> DataFrame:
    """Deduplicate agent and policyholder tax IDs, keeping a row count, so that each is validated only once."""
    agent_ids = agents.select(
        F.lit("AGENT").alias("origen"), F.col("num_identificacion").alias("tax_id")
    )
    holder_ids = portfolio.select(F.lit("HOLDER"), "nif_tomador")
    return (
        agent_ids.union(holder_ids)
        .where(condition)
        .groupBy("origen", "tax_id")
        .agg(F.count("*").alias("n_rows"))
    )


def _with_validation_result(
    df: DataFrame, reason: Column, **extra_checks: Column
) -> DataFrame:
    """Add `valid`, `reason` and one flag per extra check, which is true if the row is valid and passes that check."""
    is_valid = F.col("reason") == "OK"
    extra_flags = [
        (is_valid & condition).alias(name) for name, condition in extra_checks.items()
    ]
    return df.withColumn("reason", reason).select(
        *df.columns, is_valid.alias("valid"), *extra_flags, "reason"
    )


def validate_personal_ids(agents: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Validate every tax ID that is not a company ID, including missing values."""
    tax_id = F.col("tax_id")
    personal_ids = _distinct_tax_ids(
        agents, portfolio, ~identifiers.is_company_id(tax_id)
    )
    return _with_validation_result(
        personal_ids, identifiers.personal_id_verdict(tax_id)
    )


def validate_company_ids(agents: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Validate every company ID. `valid_strict` also checks entity types whose control letter the loads do not verify."""
    tax_id = F.col("tax_id")
    company_ids = _distinct_tax_ids(
        agents, portfolio, identifiers.is_company_id(tax_id)
    )
    passes_strict_check = identifiers.company_id_verdict(tax_id, strict=True) == "OK"
    return _with_validation_result(
        company_ids,
        identifiers.company_id_verdict(tax_id),
        valid_strict=passes_strict_check,
    )


def validate_bank_accounts(agents: DataFrame) -> DataFrame:
    """Validate every agent's IBAN. `valid_legacy` is false for check digits below 10, which legacy loads wrongly reject."""
    accounts = agents.select(
        "positionseq",
        "iban",
        identifiers.normalize_iban(F.col("iban")).alias("clean_iban"),
    )
    iban = F.col("clean_iban")
    has_no_leading_zero = identifiers.iban_check_digits(iban) >= 10
    return _with_validation_result(
        accounts, identifiers.validate_iban(iban), valid_legacy=has_no_leading_zero
    )


def count_source_rows_by(audit: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the source rows represented by the audit results, grouped by `columns`."""
    n_rows = F.sum("n_rows") if "n_rows" in audit.columns else F.count("*")
    return audit.groupBy(*columns).agg(n_rows.alias("n_rows"))
