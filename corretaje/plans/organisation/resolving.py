"""As-of lookups of the position, managers, business unit and broker for a feed record or a transaction.

Versioned organisation records are first flattened into timelines, so joins never fan out a request, even when
versions overlap. A manager chain is unique if and only if no level has more than one match, so levels are looked up
sequentially instead of enumerating every chain.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.functions import any_of, is_true
from corretaje.functions.dates import is_not_removed
from corretaje.operators.joins import attach, flag_matches
from corretaje.operators.lookups import (
    FOUND_COLUMN,
    OK,
    lookup_as_of,
    lookup_status,
    matches,
    build_timeline,
)
from corretaje.sources.catalog import get_live_entries
from corretaje.sources.workspace import materialize

# Titles that the lookups handle specially, and the prefix of titles that belong to no business unit.
BROKER_TITLE = "TTL_CO_CORREDOR"
COLLECTOR_TITLE = "TTL_COBRADOR_SIN_PLAN"
OUTLET_TITLE = "TTL_PV_PUNTO_VENTA"
COMPANY_MANAGER_TITLE = "TTL_SM_SOCIEDAD_MEDIACION"
AGENCY_MANAGER_TITLE = "TTL_AS_AGENCIA_SOCIEDAD_MEDIACION"
NON_UNIT_TITLE_MARKER = "TTLS"

# The outlet-to-broker relation type, the unit whose records carry manager codes, and the feeds' missing-code sentinel.
TERRITORIAL_HIERARCHY = "Jerarquia Territorial"
OWN_NETWORK_MASK = 1
MISSING_CODE = "NULL"

# Generic columns of the position table.
AGENT_CODE_COLUMN = "genericattribute1"
ROLE_START_COLUMN = "genericdate6"
ROLE_END_COLUMN = "genericdate5"

_LEVELS = {1: "level1", 2: "level2", 3: "level3"}
_MANAGER_COLUMNS = ["name", "titlename", "managerseq"]
_AGENT_COLUMNS = [*_MANAGER_COLUMNS, "businessunitmap"]


def _build_role_timeline(
    positions: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    """Build a timeline of non-removed versions clipped to their role dates. The start is required, the end optional."""
    with_role_start = positions.where(
        is_not_removed() & F.col(ROLE_START_COLUMN).isNotNull()
    )
    start = F.greatest("effectivestartdate", ROLE_START_COLUMN)
    end = F.least("effectiveenddate", ROLE_END_COLUMN)
    return build_timeline(with_role_start, [key], value_columns, start=start, end=end)


def _resolve_manager_chain(
    df: DataFrame, managers: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Resolve three manager levels above the `agent` lookup result.

    Returns `id`, `status`, the position and manager columns (null unless the status is OK) and `passthrough_columns`.
    """
    column_mapping = {
        "positionname": "agent.name",
        "titlename": "agent.titlename",
        "businessunitmap": "agent.businessunitmap",
    }
    previous_level = "agent"
    for number, level in _LEVELS.items():
        df = lookup_as_of(
            df,
            managers,
            {"positionseq": f"{previous_level}.managerseq"},
            "fecha_jerarquia",
            level,
        )
        column_mapping |= {
            f"manager{number}": f"{level}.name",
            f"title{number}": f"{level}.titlename",
        }
        previous_level = level
    with_status = df.withColumn(
        "status", lookup_status("agent", optional=list(_LEVELS.values()))
    )
    chain_columns = [
        F.when(F.col("status") == OK, F.col(source)).alias(name)
        for name, source in column_mapping.items()
    ]
    return with_status.select("id", "status", *chain_columns, *passthrough_columns)


def _resolve_position_and_managers(
    requests: DataFrame,
    candidates: DataFrame,
    positions: DataFrame,
    on: Mapping[str, str],
    open_ended_managers: bool,
) -> DataFrame:
    [key] = on
    with_agent = lookup_as_of(
        requests,
        _build_role_timeline(candidates, key, _AGENT_COLUMNS),
        on,
        "fecha",
        "agent",
    )
    managers = (
        positions
        if open_ended_managers
        else positions.where(F.col(ROLE_END_COLUMN).isNotNull())
    )
    return _resolve_manager_chain(
        with_agent, _build_role_timeline(managers, "positionseq", _MANAGER_COLUMNS)
    )


def resolve_by_tax_id(
    requests: DataFrame, positions: DataFrame, *, open_ended_managers: bool = False
) -> DataFrame:
    """Resolve the position and three manager levels for each request (`id`, `nif`, `fecha`, `fecha_jerarquia`).

    Only positions with a title match. Managers with no role end date are excluded unless `open_ended_managers` is set.
    """
    titled_positions = positions.where(F.col("titlename").isNotNull())
    return _resolve_position_and_managers(
        requests, titled_positions, positions, {"nif": "nif"}, open_ended_managers
    )


def resolve_by_code(
    requests: DataFrame, positions: DataFrame, *, open_ended_managers: bool = False
) -> DataFrame:
    """Resolve requests like `resolve_by_tax_id`, but match on the agent code `codigo` and exclude brokers."""
    agents = positions.where(F.col("titlename") != BROKER_TITLE)
    return _resolve_position_and_managers(
        requests, agents, positions, {AGENT_CODE_COLUMN: "codigo"}, open_ended_managers
    )


def _with_agent(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up each request's agent by code, excluding brokers, and add the `agent` and `payeeseq` columns."""
    agents = _build_role_timeline(
        positions.where(F.col("titlename") != BROKER_TITLE),
        AGENT_CODE_COLUMN,
        [*_AGENT_COLUMNS, "payeeseq"],
    )
    return lookup_as_of(
        requests, agents, {AGENT_CODE_COLUMN: "codigo"}, "fecha", "agent"
    ).select("*", "agent.payeeseq")


def _resolve_selling_chains(
    collector_requests: DataFrame, positions: DataFrame
) -> DataFrame:
    """Resolve the chain of the same payee's open-ended selling position for collector requests (`named`, `payeeseq`)."""
    live_positions = positions.where(is_not_removed())
    selling_positions = live_positions.where(
        F.col(ROLE_END_COLUMN).isNull()
        & ~F.col("titlename").isin(BROKER_TITLE, COLLECTOR_TITLE)
    )
    with_agent = lookup_as_of(
        collector_requests,
        build_timeline(selling_positions, ["payeeseq"], _AGENT_COLUMNS),
        ["payeeseq"],
        "fecha",
        "agent",
    )
    return _resolve_manager_chain(
        with_agent,
        build_timeline(live_positions, ["positionseq"], _MANAGER_COLUMNS),
        "named",
    )


def redirect_collectors(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Redirect collector requests to the payee's selling position, or keep the collector if there is no unique match."""
    with_named_agent = _with_agent(requests, positions).withColumnRenamed(
        "agent", "named"
    )
    return _resolve_selling_chains(
        with_named_agent.where(F.col("named.titlename") == COLLECTOR_TITLE), positions
    ).select(
        "id",
        F.col("named.name").alias("collector"),
        "status",
        F.coalesce("positionname", "named.name").alias("positionname"),
        F.coalesce("titlename", "named.titlename").alias("titlename"),
        *(f"manager{number}" for number in _LEVELS),
    )


def resolve_paid_positions(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Resolve requests like `resolve_by_code`, replacing a collector's chain with that of its selling position.

    Replaced rows are flagged as `redirected`. If the second lookup fails, the request keeps the collector's chain and
    takes the failed lookup's status. Every request is resolved once; only collector requests need the second lookup.
    """
    managers = _build_role_timeline(
        positions.where(F.col(ROLE_END_COLUMN).isNotNull()),
        "positionseq",
        _MANAGER_COLUMNS,
    )
    redirect_columns = ["fecha", "fecha_jerarquia", "payeeseq"]
    resolved = materialize(
        _resolve_manager_chain(
            _with_agent(requests, positions), managers, *redirect_columns
        )
    )
    chain_columns = resolved.drop("id", "status", *redirect_columns).columns
    is_collector = is_true(F.col("titlename") == COLLECTOR_TITLE)

    collector_requests = resolved.where(is_collector).select(
        "id", *redirect_columns, F.struct(*chain_columns).alias("named")
    )
    is_resolved = F.col("status") == OK
    output_columns = [
        F.when(is_resolved, F.col(name)).otherwise(F.col("named")[name])
        for name in chain_columns
    ]
    redirects = _resolve_selling_chains(collector_requests, positions).select(
        "id", "status", *output_columns, is_resolved
    )
    return (
        resolved.where(~is_collector)
        .select("id", "status", *chain_columns, F.lit(False).alias("redirected"))
        .union(redirects)
    )


def filter_unit_members(positions: DataFrame) -> DataFrame:
    """Return the non-removed position versions whose title belongs to a business unit."""
    return positions.where(
        is_not_removed() & ~F.col("titlename").startswith(NON_UNIT_TITLE_MARKER)
    )


def lookup_business_units(
    requests: DataFrame, positions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Look up the position and business unit for each request (`id`, `codigo`, `fecha`), ignoring role dates."""
    units = (
        get_live_entries(catalog, "BUSINESSUNIT")
        .select("mask", "name")
        .toDF("businessunitmap", "businessunit")
    )
    members = (
        filter_unit_members(positions)
        .withColumnRenamed("name", "positionname")
        .join(units, "businessunitmap", "left")
    )
    member_timeline = build_timeline(
        members,
        [AGENT_CODE_COLUMN],
        ["businessunitmap", "businessunit", "positionname", "titlename"],
    )
    with_member = lookup_as_of(
        requests, member_timeline, {AGENT_CODE_COLUMN: "codigo"}, "fecha", "member"
    )
    return with_member.select(
        "id", lookup_status("member").alias("status"), "member.*"
    ).drop("matches")


def lookup_managers_by_code(
    requests: DataFrame, positions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Look up the agency and company managers of own-network requests by `cod_agencia` and `cod_sociedad`."""
    own_network = get_live_entries(catalog, "BUSINESSUNIT").where(
        F.col("mask") == OWN_NETWORK_MASK
    )
    df = flag_matches(requests, own_network, {"name": "unidad"}, "applies")
    output_columns, error_conditions = [], []
    for number, code_column, title in [
        (2, "cod_agencia", AGENCY_MANAGER_TITLE),
        (3, "cod_sociedad", COMPANY_MANAGER_TITLE),
    ]:
        needs_lookup = F.col("applies") & is_true(F.col(code_column) != MISSING_CODE)
        manager_timeline = build_timeline(
            positions.where(is_not_removed() & (F.col("titlename") == title)),
            [AGENT_CODE_COLUMN],
            ["name"],
        )
        df = lookup_as_of(
            df,
            manager_timeline,
            {AGENT_CODE_COLUMN: code_column},
            "fecha",
            _LEVELS[number],
        )
        manager = F.col(_LEVELS[number])["name"]
        output_columns += [
            F.when(needs_lookup, manager).alias(f"manager{number}"),
            F.when(needs_lookup, title).alias(f"title{number}"),
        ]
        error_conditions.append(needs_lookup & manager.isNull())
    status = (
        F.when(~F.col("applies"), "SKIPPED")
        .when(any_of(error_conditions), "ERROR")
        .otherwise(OK)
    )
    return df.select("id", status.alias("status"), *output_columns)


def _build_broker_timeline(live_positions: DataFrame) -> DataFrame:
    """Build a broker timeline per outlet `name` by intersecting the outlet, territorial edge and child date ranges."""
    edge = F.col("edge")
    edges = live_positions.withColumn("edge", F.explode("relations")).where(
        (edge["relationtype"] == TERRITORIAL_HIERARCHY)
        & is_not_removed(edge["removedate"])
        & (edge["effectivestartdate"] < edge["effectiveenddate"])
    )
    children = build_timeline(live_positions, ["name"]).where(matches(FOUND_COLUMN) > 0)
    start = F.greatest("effectivestartdate", edge["effectivestartdate"], "valid_from")
    end = F.least("effectiveenddate", edge["effectiveenddate"], "valid_to")
    broker_edges = attach(
        edges, children, {"name": edge["childpositionname"]}, "inner", where=start < end
    )
    return build_timeline(
        broker_edges.withColumns(
            {
                "broker": edge["childpositionname"],
                "child_versions": matches(FOUND_COLUMN),
            }
        ),
        ["name"],
        ["broker"],
        start=start,
        end=end,
        copies="child_versions",
    )


def lookup_brokers(transactions: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the broker of each outlet assigned to a transaction, as of the compensation date."""
    live_positions = positions.where(is_not_removed())
    assignments = transactions.select(
        "salestransactionseq",
        F.to_date("compensationdate").alias("day"),
        F.explode(F.array_distinct("assignments.positionname")).alias("outlet"),
    )
    outlets = build_timeline(
        live_positions.where(F.col("titlename") == OUTLET_TITLE), ["name"]
    )
    outlet_assignments = lookup_as_of(
        assignments, outlets, {"name": "outlet"}, "day", "as_outlet"
    ).where(matches("as_outlet") > 0)
    with_broker = lookup_as_of(
        outlet_assignments,
        _build_broker_timeline(live_positions),
        {"name": "outlet"},
        "day",
        "route",
    )
    return with_broker.select(
        "salestransactionseq",
        "outlet",
        lookup_status("route").alias("status"),
        "route.broker",
    )


def lookup_credited_versions(
    credits: DataFrame, transactions: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return one row per credit with its position version as of the transaction's compensation date."""
    compensation_dates = transactions.select(
        "salestransactionseq", F.to_date("compensationdate").alias("fecha")
    )
    live_positions = positions.where(is_not_removed()).withColumnRenamed(
        "name", "positionname"
    )
    versions = build_timeline(
        live_positions,
        ["positionseq"],
        ["positionname", "titlename", "managerseq", "businessunitmap"],
    )
    dated_credits = credits.join(compensation_dates, "salestransactionseq", "left")
    with_version = lookup_as_of(
        dated_credits, versions, ["positionseq"], "fecha", "version"
    )
    return with_version.select(
        "creditseq",
        "positionseq",
        "fecha",
        matches("version").alias("n_versions"),
        lookup_status("version").alias("status"),
        "version.*",
    ).drop("matches")
