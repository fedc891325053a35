"""Reusable DataFrame operators."""

from stratum.operators.cdc import ChangeSpec, collapse_events, open_versions, rejected_events, scd1, scd2
from stratum.operators.intervals import band_join
from stratum.operators.latest import latest_per_key
from stratum.operators.lookup import latest_edits, lookup_as_of, lookup_by_run
from stratum.operators.ordering import with_successor
from stratum.operators.quality import Rule, apply_rules, enforce, rule_report, rule_report_by
from stratum.operators.runs import assign_run, maybe_broadcast, run_intervals

__all__ = [
    "ChangeSpec", "collapse_events", "open_versions", "rejected_events", "scd1", "scd2",
    "band_join", "latest_per_key", "latest_edits", "lookup_as_of", "lookup_by_run",
    "with_successor", "Rule", "apply_rules", "enforce", "rule_report", "rule_report_by",
    "assign_run", "maybe_broadcast", "run_intervals",
]
