"""Row-level operators: deduplication, numbering, gap filling, joins and key checks."""

from stellate.operators.constraints import (
    DeleteRestricted,
    ForeignKey,
    PrimaryKey,
    cascade_delete,
    orphan_count,
    orphan_counts,
    orphans,
    primary_key_groups,
    primary_key_violation_count,
    restrict_delete,
)
from stellate.operators.dedup import first_of_each, flag_first, keep_first
from stellate.operators.discovery import FoundKey, candidate_keys, discover_keys
from stellate.operators.keys import (
    Numbered,
    dense_number,
    dense_number_counted,
    row_index,
    surrogate_keys,
    surrogate_keys_counted,
    surrogate_keys_first_seen,
    surrogate_keys_first_seen_counted,
)
from stellate.operators.relational import (
    bounded_broadcast,
    distinct_first_seen,
    fingerprint,
    partition_count,
    sort_with_position,
    table_shapes,
    top_k,
)
from stellate.operators.series import fill_gaps_nearest, latest_known

__all__ = [
    "FoundKey", "candidate_keys", "discover_keys",
    "DeleteRestricted", "ForeignKey", "Numbered", "dense_number_counted", "surrogate_keys_counted",
    "surrogate_keys_first_seen_counted", "PrimaryKey", "bounded_broadcast", "cascade_delete",
    "dense_number", "distinct_first_seen", "fill_gaps_nearest", "first_of_each", "keep_first",
    "fingerprint", "flag_first", "latest_known", "orphan_count", "orphan_counts", "orphans", "partition_count",
    "primary_key_groups", "primary_key_violation_count", "restrict_delete", "row_index",
    "sort_with_position", "surrogate_keys", "surrogate_keys_first_seen", "table_shapes", "top_k",
]
