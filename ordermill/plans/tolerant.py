"""Loads a batch's valid rows and quarantines its bad records."""

from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ordermill.cleaning.screening import (
    IS_ACCEPTED,
    to_quarantine_rows,
    raw_json,
    rejection_detail,
)
from ordermill.concurrency import run_concurrently
from ordermill.operators.frames import aggregate, all_not_null, union_all
from ordermill.plans import emails
from ordermill.plans.deliveries import Delivery
from ordermill.plans.pipeline import Pipeline, Verdict
from ordermill.quality.validation import has_violation, get_row_checks
from ordermill.schema import Feeds, Table
from ordermill.storage.layouts import CURATED
from ordermill.storage.scratch import scratch_tables


class TolerantPipeline(Pipeline):
    """A pipeline that never rejects a whole batch. Each raw row gets the first matching outcome:

    - unreadable: the line is malformed or belongs to a CSV file that cannot be read;
    - rejected: the row is dropped during cleaning;
    - invalid: it has a missing, unparseable or invalid value, or a duplicate key;
    - skipped: its key already exists in the target table;
    - conflicting: its email already exists, or its parent row does not;
    - inserted.

    Rows that are neither skipped nor inserted are quarantined.
    """

    tolerant = True

    def _load(self, delivery: Delivery) -> Verdict:
        with scratch_tables() as persist:
            return self._sort_out(delivery, persist)

    def _sort_out(
        self, delivery: Delivery, persist: Callable[[DataFrame], DataFrame]
    ) -> Verdict:
        spark = self.warehouse.spark
        tables = list(delivery.rows)
        excluded = {tables[0]: persist(self._held_back(tables[0], delivery, None))}
        # Validate each child table while its parent is being written.
        for parent, child in zip(tables, tables[1:]):
            excluded[child], _ = run_concurrently(
                spark,
                partial(persist, self._held_back(child, delivery, excluded[parent])),
                partial(self._insert_others, parent, delivery, excluded[parent]),
            )
        outcome_counts, *_ = run_concurrently(
            spark,
            partial(_count_outcomes, excluded),
            partial(self._insert_others, tables[-1], delivery, excluded[tables[-1]]),
            partial(self._set_aside, delivery, excluded),
        )
        return Verdict(held_back=outcome_counts)

    def _held_back(
        self, table: Table, delivery: Delivery, excluded_parents: DataFrame | None
    ) -> DataFrame:
        """Return the cleaned keys excluded from insert, with `outcome`, `copies` and `is_stored`.

        Only keys are shuffled. If a row passed cleaning, so did its parent, so the parent is
        missing if and only if it is excluded and not already stored. Joining to this small set
        avoids a join to the full parent table.
        """
        key_columns = list(table.key)
        conflict_columns = _conflict_columns(table)
        keys_df = _summarise_cleaned_keys(table, delivery)
        outcome_expr = """CASE WHEN faulty OR copies > 1 THEN 'invalid' WHEN is_stored THEN 'skipped'
            WHEN conflict THEN 'conflicting' END AS outcome"""
        stored_keys = self._stored(table).selectExpr(*key_columns, "true AS is_stored")
        keys_df = self.warehouse.aligned(CURATED[table], keys_df).join(
            stored_keys, key_columns, "left"
        )
        if table.parent:
            missing_parents = excluded_parents.filter("is_stored IS NULL").selectExpr(
                *conflict_columns, "true AS conflict"
            )
            keys_df = keys_df.join(missing_parents, conflict_columns, "left")
        else:
            keys_df = emails.mark_taken(self.warehouse, keys_df, "conflict")
        return keys_df.selectExpr(
            *key_columns, outcome_expr, "copies", "is_stored"
        ).filter("outcome IS NOT NULL")

    def _insert_others(
        self, table: Table, delivery: Delivery, excluded_keys: DataFrame
    ) -> None:
        accepted_df = delivery.rows[table].filter(
            f"{IS_ACCEPTED} AND {all_not_null(table.key)}"
        )
        self._insert(
            table,
            self.warehouse.other_keys(CURATED[table], accepted_df, excluded_keys),
            delivery,
        )

    def _set_aside(self, delivery: Delivery, excluded: Feeds) -> None:
        dfs = (
            _build_quarantine_rows(table, delivery.rows[table], keys_df)
            for table, keys_df in excluded.items()
        )
        self._quarantine(union_all(dfs), delivery)


def _conflict_columns(table: Table) -> list[str]:
    return list(table.parent.key) if table.parent else [table.unique]


def _summarise_cleaned_keys(table: Table, delivery: Delivery) -> DataFrame:
    """Return one row per cleaned key with its `copies` count, `faulty` flag and conflict columns.

    A key is `faulty` if any of its rows has a violation. The aggregation is skipped when
    validation has ruled out duplicate and missing keys.
    """
    accepted_df = delivery.rows[table].filter(IS_ACCEPTED)
    counts = delivery.counts[table]
    conflict_columns = [
        column for column in _conflict_columns(table) if column not in table.key
    ]
    if not (counts.repeated_keys or counts.bad_values):
        return accepted_df.selectExpr(
            *table.key,
            "1L AS copies",
            f"{has_violation(table)} AS faulty",
            *conflict_columns,
        )
    return aggregate(
        accepted_df,
        table.key,
        "count(*) AS copies",
        f"any({has_violation(table)}) AS faulty",
        *(f"any_value({column}) AS {column}" for column in conflict_columns),
    )


def _count_outcomes(excluded: Feeds) -> Counter[tuple[str, str]]:
    """Count the excluded rows by table name and outcome."""
    excluded_keys = union_all(
        keys_df.selectExpr(f"'{table.name}' AS table_name", "outcome", "copies")
        for table, keys_df in excluded.items()
    )
    totals = aggregate(
        excluded_keys, ["table_name", "outcome"], "sum(copies)"
    ).collect()
    return Counter(
        {(table_name, outcome): row_count for table_name, outcome, row_count in totals}
    )


def _build_quarantine_rows(
    table: Table, screened_df: DataFrame, excluded_keys: DataFrame
) -> DataFrame:
    """Return a batch's rejected, invalid and conflicting rows in the quarantine schema."""
    conflict_reason = "missing_parents" if table.parent else "taken_emails"
    checks = [
        *((check.test, check.kind, [check.column]) for check in get_row_checks(table)),
        ("copies > 1", "repeated_keys", table.key),
        ("outcome = 'conflicting'", conflict_reason, _conflict_columns(table)),
    ]
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{kind}'" for condition, kind, _ in checks
    )
    detail_cases = " ".join(
        f"WHEN {condition} THEN {raw_json(table, columns)}"
        for condition, _, columns in checks
    )
    flagged_df = screened_df.join(
        excluded_keys.filter("outcome <> 'skipped'"), list(table.key), "left"
    ).selectExpr("*", f"coalesce(reject_reason, CASE {reason_cases} END) AS reason")
    return to_quarantine_rows(
        table,
        flagged_df.filter("reason IS NOT NULL"),
        outcome=f"IF({IS_ACCEPTED}, coalesce(outcome, 'invalid'), 'rejected')",
        reason="reason",
        detail=f"coalesce({rejection_detail(table)}, CASE {detail_cases} END)",
    )
