"""Table operators Spark on plain Parquet lacks: identity columns, MERGE,
UPDATE ... FROM and constraint checks, each built from DataFrame operations."""

from craftdw.operators.checks import key_violations, null_violations, table_diff
from craftdw.operators.identity import assign_identity, max_id
from craftdw.operators.merge import MergeResult, merge_upsert, survivors, update_from

__all__ = [
    "MergeResult",
    "assign_identity",
    "key_violations",
    "max_id",
    "merge_upsert",
    "null_violations",
    "survivors",
    "table_diff",
    "update_from",
]
