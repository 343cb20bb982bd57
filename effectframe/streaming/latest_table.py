"""A merge-on-read table that keeps the latest row per key, optimized for frequent small upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from effectframe.operators.joins import IdBitmap
from effectframe.operators.merge import latest_per_key
from effectframe.sources.store import TableStore

_MAX_PARTS = 40


@dataclass(frozen=True)
class UpsertTable:
    """An LSM-style table in which partition k holds the latest rows of ``2 ** k`` consecutive batches.

    Partitions are compacted like carries in a binary counter, so after n batches there are log n
    directories and each row has been written at most log n times. The highest ``version`` per
    integer ``key`` wins, so late, replayed and stale rows do not affect correctness.
    """

    store: TableStore
    name: str
    key: str
    version: Sequence[str]

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the next batch, which may contain multiple versions of a key. Batch IDs start at 0."""
        target_part = (batch_id ^ batch_id + 1).bit_length() - 1
        dfs_to_compact = [
            self.store.read(self.name, part) for part in range(target_part)
        ]
        self.store.write_part(
            self.name, target_part, self._latest(batch_df, *dfs_to_compact)
        )

    def read(self) -> DataFrame:
        """Return the latest row per key. Rows in the largest partition are merged only if their key is in another."""
        part_dfs = [
            self.store.read(self.name, part)
            for part in range(_MAX_PARTS)
            if self.store.exists(self.name, part)
        ]
        *delta_dfs, base_df = part_dfs or [self.store.read(self.name)]
        if not delta_dfs:
            return base_df
        changed_keys = IdBitmap(reduce(DataFrame.unionByName, delta_dfs), self.key)
        return changed_keys.unlisted(base_df).unionByName(
            self._latest(changed_keys.listed(base_df), *delta_dfs)
        )

    def _latest(self, *dfs: DataFrame) -> DataFrame:
        return latest_per_key(
            reduce(DataFrame.unionByName, dfs), self.key, self.version
        )
