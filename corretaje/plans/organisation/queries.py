"""Entry points for the sales organisation.

Lookups return one row per request. `status` is OK if there is exactly one match, otherwise NOT_FOUND or AMBIGUOUS.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from corretaje.defaults import AS_OF
from corretaje.operators.lookups import filter_valid_on
from corretaje.plans.organisation import identities, resolving, structure
from corretaje.sources.back_office import BackOffice
from corretaje.sources.feeds import read_feed
from corretaje.sources.warehouse import replace


def position_by_tax_id(
    spark: SparkSession, data_dir: str, *, open_ended_managers: bool = False
) -> DataFrame:
    """Resolve each transaction line's tax ID to a position as of the line's date, with three levels of managers."""
    office = BackOffice(spark, data_dir)
    requests = read_feed(office.lines, "TXN")
    return resolving.resolve_by_tax_id(
        requests, office.positions, open_ended_managers=open_ended_managers
    )


def position_by_code(
    spark: SparkSession, data_dir: str, *, open_ended_managers: bool = False
) -> DataFrame:
    """Resolve each transaction line's agent code to a non-broker position, with three levels of managers."""
    office = BackOffice(spark, data_dir)
    requests = read_feed(office.lines, "TXN")
    return resolving.resolve_by_code(
        requests, office.positions, open_ended_managers=open_ended_managers
    )


def collector_redirect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect transaction lines from a collector, who has no plan, to the same payee's selling position."""
    office = BackOffice(spark, data_dir)
    return resolving.redirect_collectors(
        read_feed(office.lines, "TXN"), office.positions
    )


def resolve_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the position and managers paid for each transaction line: look up its code, then redirect collectors."""
    office = BackOffice(spark, data_dir)
    return resolving.resolve_paid_positions(
        read_feed(office.lines, "TXN"), office.positions
    )


def resolve_business_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the business unit, position and title for each transaction line's agent code."""
    office = BackOffice(spark, data_dir)
    return resolving.lookup_business_units(
        read_feed(office.lines, "TXN"), office.positions, office.catalog
    )


def fallback_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction line's agency and company managers by their own codes, for when the agent has none."""
    office = BackOffice(spark, data_dir)
    return resolving.lookup_managers_by_code(
        read_feed(office.lines, "TXN"), office.positions, office.catalog
    )


def resolve_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the broker of each transaction's sales outlet as of the transaction date."""
    office = BackOffice(spark, data_dir)
    return resolving.lookup_brokers(office.transactions, office.positions)


def credit_position_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each credit with its position's title, manager and unit as of the date it was earned."""
    office = BackOffice(spark, data_dir)
    return resolving.lookup_credited_versions(
        office.credits, office.transactions, office.positions
    )


def organisation_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the organisation: the live version of each position effective on `as_of`."""
    columns = "positionseq name titlename managerseq businessunitmap effectivestartdate effectiveenddate".split()
    return filter_valid_on(BackOffice(spark, data_dir).positions, as_of).select(columns)


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each position's own commissions and its team's, rolled up to any depth. Reporting cycles are flagged."""
    office = BackOffice(spark, data_dir)
    return structure.compute_team_totals(office.positions, office.credits, as_of)


def participant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the portal users who have an email address, by principal agent."""
    office = BackOffice(spark, data_dir)
    return structure.users_by_principal(office.positions, office.agents)


def unknown_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that have transactions assigned but are missing from the agent table, and so cannot be paid."""
    office = BackOffice(spark, data_dir)
    return structure.find_unknown_positions(office.transactions, office.agents)


def version_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between versions of positions and plans. As-of lookups fail on those dates."""
    office = BackOffice(spark, data_dir)
    return structure.find_gaps_and_overlaps(office.positions, office.rate_plans)


def _write_audit_counts(
    office: BackOffice, audit: DataFrame, table: str, *columns: str
) -> DataFrame:
    office.warehouse.publish(
        replace(table, identities.count_source_rows_by(audit, columns))
    )
    return audit


def audit_personal_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the personal tax IDs of agents and policyholders. Writes counts to `personal_id_counts`."""
    office = BackOffice(spark, data_dir, out_dir)
    audit = identities.validate_personal_ids(office.agents, office.portfolio)
    return _write_audit_counts(office, audit, "personal_id_counts", "origen", "reason")


def audit_company_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the company tax IDs of agents and policyholders. Writes counts to `company_id_counts`."""
    office = BackOffice(spark, data_dir, out_dir)
    audit = identities.validate_company_ids(office.agents, office.portfolio)
    return _write_audit_counts(office, audit, "company_id_counts", "origen", "reason")


def audit_bank_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each agent's bank account ahead of payment. Writes counts to `bank_account_counts`."""
    office = BackOffice(spark, data_dir, out_dir)
    return _write_audit_counts(
        office,
        identities.validate_bank_accounts(office.agents),
        "bank_account_counts",
        "reason",
    )
