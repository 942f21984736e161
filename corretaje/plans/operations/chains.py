"""State machine for load chains. A chain is the files one sender must deliver on one day, plus the downstream steps.

A chain starts at its first LOADING or LOAD_ERROR event, and its state never decreases afterwards. While it is loading,
each event is a file arrival: a duplicate file is a load error, and the last expected file completes the chain. After
loading, each event moves the chain to the state it reports.

Although these rules are sequential, only a chain's first few events per state can cause a transition. Only those are
folded into the state history. All other events are checked against that history, so no task ever holds all events of
a high-volume chain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions import is_true
from corretaje.operators.joins import attach
from corretaje.sources.back_office import filter_by_kind

# The first three chain states. States 4 to 6 are calculation, 7 to 9 are output, and -1 means deleted.
LOADING = 1
COMPLETE = 2
LOAD_ERROR = 3

EXPECTED_FILES = 5

# Prefix shared by chain names and their file names.
CHAIN_PREFIX = "ODL"

EVENT_COLUMNS = ["id", "fecha_hora", "cadena", "raiz", "estado"]


def extract_chain_events(records: DataFrame) -> DataFrame:
    return filter_by_kind(records, "CONTROL").select(EVENT_COLUMNS).dropna()


def _event_order_key() -> Column:
    return F.struct("fecha_hora", "id")


def _is_late() -> Column:
    return _event_order_key() <= F.col("last_moment")


def _can_start() -> Column:
    return F.col("estado").isin(LOADING, LOAD_ERROR)


def _changes_chain(current_state: Column, reported_state: Column) -> Column:
    """Return whether an event changes the state of a started chain or adds a file to it."""
    return (reported_state > current_state) | (current_state == LOADING) & (
        reported_state == LOADING
    )


def _snapshot(event: Column, state: Column, files: Column) -> Column:
    return F.struct(
        event["moment"].alias("moment"), state.alias("estado"), files.alias("files")
    )


def _apply_event(
    snapshot: Column, event: Column, expected_files: int, exact_names: bool
) -> Column:
    """Apply one event to the snapshot of a started chain and return the new snapshot."""
    files, file = snapshot["files"], event["file"]
    is_duplicate = (
        F.array_contains(files, file)
        if exact_names
        else F.array_join(files, "_").contains(file)
    )
    next_state = F.when(F.size(files) + 1 >= expected_files, COMPLETE).otherwise(
        LOADING
    )
    return (
        F.when(
            snapshot["estado"] > LOADING,
            _snapshot(event, F.greatest(snapshot["estado"], event["estado"]), files),
        )
        .when(is_duplicate, _snapshot(event, F.lit(LOAD_ERROR), files))
        .otherwise(_snapshot(event, next_state, F.array_append(files, file)))
    )


def _collect_candidate_events(
    events: DataFrame, started_chains: DataFrame | None, expected_files: int
) -> DataFrame:
    """Collect a sorted `events` array per `cadena`, holding the events from its start onward that could change it."""
    start_events = events.where(_can_start()).select(
        "cadena", _event_order_key().alias("start")
    )
    if started_chains is not None:
        start_events = start_events.union(
            started_chains.select("cadena", F.col("course")[0]["moment"])
        )
    starts = start_events.groupBy("cadena").agg(F.min("start").alias("start"))
    is_eligible = (F.col("estado") >= LOADING) & (_event_order_key() >= F.col("start"))
    eligible = attach(events, starts, ["cadena"], "inner", where=is_eligible)
    # Loading consumes at most `expected_files` events, so per state the next one is the last that can advance the chain.
    # Spark applies this limit in each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("cadena", "estado").orderBy("fecha_hora", "id")
    )
    candidates = eligible.withColumn("place", row_number).where(
        F.col("place") <= expected_files + 1
    )
    event = F.struct(
        _event_order_key().alias("moment"),
        "estado",
        F.concat(F.lit(CHAIN_PREFIX), "raiz").alias("file"),
    )
    return candidates.groupBy("cadena").agg(
        F.sort_array(F.collect_list(event)).alias("events")
    )


def _build_state_histories(
    events: DataFrame,
    prior_summaries: DataFrame | None,
    expected_files: int,
    exact_names: bool,
) -> DataFrame:
    """Build the state history (`course`) of each started `cadena`: one snapshot per event that changed it, in order."""

    def update_history(history: Column, event: Column) -> Column:
        current = F.element_at(history, -1)
        appended = F.array_append(
            history, _apply_event(current, event, expected_files, exact_names)
        )
        return F.when(
            _changes_chain(current["estado"], event["estado"]), appended
        ).otherwise(history)

    first = F.col("events")[0]
    rest = F.slice("events", 2, F.size("events"))
    new_history = F.aggregate(
        rest,
        F.array(_snapshot(first, first["estado"], F.array(first["file"]))),
        update_history,
    )
    if prior_summaries is None:
        return _collect_candidate_events(events, None, expected_files).select(
            "cadena", new_history.alias("course")
        )

    started_chains = prior_summaries.select("cadena", "course").dropna()
    on_time_events = attach(
        events,
        prior_summaries.select("cadena", "last_moment"),
        ["cadena"],
        "left_anti",
        where=_is_late(),
    )
    history = (
        F.when(F.isnull("course"), new_history)
        .when(F.isnull("events"), F.col("course"))
        .otherwise(F.aggregate("events", F.col("course"), update_history))
    )
    joined = _collect_candidate_events(
        on_time_events, started_chains, expected_files
    ).join(started_chains, "cadena", "full")
    return joined.select("cadena", history.alias("course"))


def replay_events(
    events: DataFrame,
    prior_summaries: DataFrame | None = None,
    *,
    expected_files: int = EXPECTED_FILES,
    exact_names: bool = False,
) -> DataFrame:
    """Return each event with an `ignored` flag and its chain's state history (`course`, null if it never starts).

    A chain resumes from its row in `prior_summaries`, if it has one. In that case none of the events may invalidate
    that summary (see `find_invalidating_events`).
    A file is a duplicate if its name is a substring of the chain's file list (e.g. REC matches RECIBOS). With
    `exact_names`, only an exact match is a duplicate.
    """
    history = F.col("course")
    is_before_start = ~is_true(_event_order_key() >= history[0]["moment"])
    is_regression = F.exists(
        history,
        lambda entry: (entry["estado"] > F.col("estado"))
        & (entry["moment"] < _event_order_key()),
    )
    with_history = attach(
        events,
        _build_state_histories(events, prior_summaries, expected_files, exact_names),
        ["cadena"],
    )
    return with_history.select(
        *EVENT_COLUMNS, (is_before_start | is_regression).alias("ignored"), "course"
    )


def summarise_chains(
    replayed: DataFrame, prior_summaries: DataFrame | None = None
) -> DataFrame:
    """Return one compact row per chain, started or not, with the state needed to process later events incrementally."""
    summaries = replayed.groupBy("cadena", "course").agg(
        F.max(_event_order_key()).alias("last_moment"),
        F.max(F.when(~F.col("ignored"), F.col("fecha_hora"))).alias("fec_modif"),
        F.count_if("ignored").alias("n_ignored"),
    )
    if prior_summaries is None:
        return summaries
    combined = summaries.unionByName(
        prior_summaries.select(summaries.drop("course").columns),
        allowMissingColumns=True,
    )
    latest_values = (
        F.max(name).alias(name) for name in ("course", "last_moment", "fec_modif")
    )
    return combined.groupBy("cadena").agg(
        *latest_values, F.sum("n_ignored").alias("n_ignored")
    )


def find_invalidating_events(
    events: DataFrame, prior_summaries: DataFrame
) -> DataFrame:
    """Return the late events that would have changed their chain, and therefore invalidate its prior summary.

    Other late events are only counted, because they do not affect how subsequent events are interpreted.
    """
    late_events = attach(
        events,
        prior_summaries.select("cadena", "course", "last_moment"),
        ["cadena"],
        "inner",
        where=_is_late(),
    )
    state_before = F.try_element_at(
        F.filter("course", lambda entry: entry["moment"] < _event_order_key()),
        F.lit(-1),
    )["estado"]
    return late_events.where(
        F.coalesce(_changes_chain(state_before, F.col("estado")), _can_start())
    ).select(events.columns)


def build_control_rows(summaries: DataFrame) -> DataFrame:
    """Return one row per started chain with its state, files, last modification time and number of ignored events."""
    last_snapshot = F.element_at("course", -1)
    return summaries.where(F.isnotnull("course")).select(
        chain_name().alias("cadena"),
        last_snapshot["estado"].alias("estado"),
        F.size(last_snapshot["files"]).alias("num_fich"),
        F.array_join(last_snapshot["files"], "_").alias("fich_proc"),
        "fec_modif",
        "n_ignored",
    )


def chain_name() -> Column:
    """Return the name of an event's chain as it appears in the control table."""
    return F.concat(F.lit(f"{CHAIN_PREFIX}_"), "cadena")


def build_warnings(replayed: DataFrame) -> DataFrame:
    """Return the ignored events, each with a warning message."""
    message = F.format_string(
        "Chain %s ignored state %d from %s", chain_name(), "estado", "raiz"
    )
    return replayed.where("ignored").select(
        *EVENT_COLUMNS, F.lit("warning").alias("nivel"), message.alias("texto")
    )
