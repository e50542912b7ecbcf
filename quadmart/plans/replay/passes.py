"""Evaluate requests iteratively until each verdict reflects the state as of its turn."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from quadmart.functions.conditions import any_of
from quadmart.market import Market
from quadmart.operators.frames import union_all
from quadmart.operators.joins import skew_join
from quadmart.plans.replay import cells, rules
from quadmart.plans.writes.deletes import DELETE_TABLES_BY_KIND
from quadmart.plans.writes.inserts import enforce_statement_atomicity
from quadmart.runtime.scratch import Scratch

_VERDICT_COLUMNS = ["turn", "kind", "reason", "rating", "loan_owner_id"]
_EVALUATED_COLUMNS = [*_VERDICT_COLUMNS, "batch_id", "entries"]

_log = logging.getLogger(__name__)


def settle(
    market: Market,
    requests_df: DataFrame,
    initial_state_df: DataFrame,
    last_ids: dict[str, int],
    scratch: Scratch,
) -> DataFrame:
    """Iterate to a fixed point and return the final verdict for each turn.

    The first pass evaluates every request. Later passes sort and evaluate only the requests that
    the previous pass invalidated.
    """
    written_values = rules.written_values(last_ids)
    rejection_reason = rules.refusal()
    entries = rules.entries(cells.get_max_ids(initial_state_df), last_ids)
    null_id = lit(None).cast("long")
    provisional_df = _initialise_verdicts(requests_df, initial_state_df).withColumns(
        written_values | {"new_id": null_id}
    )
    stale_df = scratch.keep(
        provisional_df.withColumn("entries", entries).select(*_EVALUATED_COLUMNS)
    )
    history_df = stale_df.select("turn", inline("entries"))
    base_state_df = initial_state_df
    evaluated_df = None

    while True:
        with_state_df = requests_df.join(
            stale_df.select("turn", col("entries").alias("before")), "turn"
        )
        with_state_df = with_state_df.join(
            cells.observe(base_state_df, history_df, rules.VIEW_FIELDS), "turn", "left"
        )
        row_verdicts_df = scratch.keep(
            with_state_df.withColumns(written_values).withColumn(
                "reason", rejection_reason
            )
        )
        reevaluated_df = enforce_statement_atomicity(
            market, row_verdicts_df
        ).withColumn("entries", entries)
        has_changed = col("entries") != col("before")
        reevaluated_df, metrics = scratch.keep_measured(
            reevaluated_df.select(*_EVALUATED_COLUMNS, "before"),
            judged=count("*"),
            changed=count_if(has_changed),
        )
        _log.info(
            "%d requests judged, %d with a new effect",
            metrics["judged"],
            metrics["changed"],
        )

        evaluated_df = (
            reevaluated_df
            if evaluated_df is None
            else _upsert_verdicts(evaluated_df, reevaluated_df, scratch)
        )
        if not metrics["changed"]:
            return evaluated_df.select(*_VERDICT_COLUMNS)
        stale_df = _find_stale_requests(
            evaluated_df, reevaluated_df.filter(has_changed), scratch
        )
        if stale_df.isEmpty():
            return evaluated_df.select(*_VERDICT_COLUMNS)
        base_state_df, history_df = _get_state_and_entries(
            stale_df, evaluated_df, initial_state_df, scratch
        )


def _initialise_verdicts(
    requests_df: DataFrame, initial_state_df: DataFrame
) -> DataFrame:
    """Set the observed state to null and provisionally accept all valid requests except deletes."""
    null_state = {
        f"{view}_{name}": lit(None).cast(initial_state_df.schema[name].dataType)
        for view, field_names in rules.VIEW_FIELDS.items()
        for name in field_names
    }
    is_likely_rejected = (
        ~col("conforms") | col("fails_check") | col("kind").isin(*DELETE_TABLES_BY_KIND)
    )
    return requests_df.withColumns(
        {**null_state, "reason": when(is_likely_rejected, "unlikely")}
    )


def _upsert_verdicts(
    existing_df: DataFrame, updates_df: DataFrame, scratch: Scratch
) -> DataFrame:
    unchanged_df = existing_df.select(*_EVALUATED_COLUMNS).join(
        updates_df, "turn", "left_anti"
    )
    return scratch.keep(unchanged_df.union(updates_df.select(*_EVALUATED_COLUMNS)))


def _find_stale_requests(
    evaluated_df: DataFrame, changed_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the stale requests, along with all other requests in the same statements.

    A request is stale if its read set changed or it follows a change that it depends on. An
    additional sale, for example, does not invalidate a listing's other sales.
    """
    entries_diff = concat(
        array_except("entries", "before"), array_except("before", "entries")
    )
    turn = col("turn")
    dependencies = rules.state_dependencies()
    first_write_turns = [
        F.min(when(is_write, turn)).alias(name)
        for name, (is_write, _) in dependencies.items()
    ]
    changed_cells_df = (
        changed_df.select("turn", inline(entries_diff))
        .groupBy("cell")
        .agg(*first_write_turns)
    )
    statement_key = struct(
        "batch_id", when(isnull("batch_id"), turn).alias("turn")
    ).alias("unit")
    reads_df = evaluated_df.select("turn", "kind", statement_key, _explode_read_set())
    is_read_after_write = any_of(
        is_read & (turn > col(name)) for name, (_, is_read) in dependencies.items()
    )
    stale_reads_df = skew_join(reads_df, scratch.keep(changed_cells_df), "cell").filter(
        is_read_after_write
    )
    read_set_changed_df = changed_df.filter(col("entries.cell") != col("before.cell"))
    stale_statements_df = scratch.keep(
        stale_reads_df.select("unit")
        .union(read_set_changed_df.select(statement_key))
        .distinct()
    )
    return scratch.keep(
        evaluated_df.select(*_EVALUATED_COLUMNS, statement_key).join(
            stale_statements_df, "unit", "left_semi"
        )
    )


def _get_state_and_entries(
    stale_df: DataFrame,
    evaluated_df: DataFrame,
    initial_state_df: DataFrame,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the initial state of the cells that stale requests read, and the entries to replay.

    These are the requests' own entries, plus the earlier writes they depend on (with a null view).
    """
    turn = col("turn")
    dependencies = rules.state_dependencies()
    last_read_turns = [
        F.max(when(is_read, turn)).alias(name)
        for name, (_, is_read) in dependencies.items()
    ]
    required_cells_df = scratch.keep(
        stale_df.select("turn", "kind", _explode_read_set())
        .groupBy("cell")
        .agg(*last_read_turns)
    )
    entries_df, stale_entries_df = (
        df.select("turn", inline("entries")) for df in (evaluated_df, stale_df)
    )
    writes_df = entries_df.filter(
        any_of(is_write for is_write, _ in dependencies.values())
    ).drop("view")
    is_write_before_read = any_of(
        is_write & (turn < col(name)) for name, (is_write, _) in dependencies.items()
    )
    required_writes_df = (
        skew_join(writes_df, required_cells_df, "cell")
        .filter(is_write_before_read)
        .drop(*dependencies)
    )
    history_df = union_all(
        [stale_entries_df, required_writes_df.join(stale_df, "turn", "left_anti")]
    )
    return scratch.keep(
        initial_state_df.join(required_cells_df, "cell", "left_semi")
    ), scratch.keep(history_df)


def _explode_read_set() -> Column:
    """Explode entries into ``cell`` and ``view`` rows without reading their state fields."""
    return inline(arrays_zip("entries.cell", "entries.view"))
