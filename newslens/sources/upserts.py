"""A keyed table with upsert support on plain Parquet."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from newslens.sources import storage
from newslens.sources.batches import Batch

# Fixed overhead of reading each load, matching Spark's estimated cost of opening a file.
_OPEN_COST_BYTES = 4 * 2**20
_MAX_READ_AMPLIFICATION = 1.25


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table updated by incremental loads.

    ``merge`` reduces rows with the table's schema to one current row per key, and must be independent of row order
    and grouping. Each load writes only its own merged rows, so write cost scales with the load rather than the
    table. Loads are compacted into the base of a new generation once there are ``compact_after`` of them and they
    add 25% to the read cost. Nothing is overwritten, so a failed load leaves the table unchanged. Only the latest
    generation is read. A running stream deletes all but the last two generations it created; those from earlier
    runs are left to a retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16
    _made: storage.RollingPaths = field(
        default_factory=storage.RollingPaths, init=False, repr=False, compare=False
    )

    def upsert(self, df: DataFrame, load_id: object) -> bool:
        """Upsert ``df`` into the table. Return False without writing if ``load_id`` already exists."""
        if self._find_load(load_id):
            return False
        if self._is_worth_compacting():
            self.compact()
            # Streams only retry their last batch, so older loads can be deleted. Other loads must stay for idempotency.
            if isinstance(load_id, Batch):
                self._made.remove_oldest(self.spark, keep=2)
        load_path = f"{self._folder(self._generation())}/load-{load_id}"
        return storage.write_once(self.spark, load_path, self.merge(df).write.parquet)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key. ``key_filter`` may drop entire keys before the merge."""
        paths = self._parts()
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = key_filter(self.spark.read.schema(self.schema).parquet(*paths))
        return df if len(paths) == 1 else self.merge(df).select(df.columns)

    def read_load(self, load_id: object) -> DataFrame:
        """Read the merged rows written by a single load."""
        return self.spark.read.schema(self.schema).parquet(*self._find_load(load_id))

    def compact(self) -> None:
        """Write the current rows as the base of a new generation."""
        next_dir = self._folder(self._generation() + 1)
        self._made.write_once(
            self.spark,
            next_dir,
            lambda tmp_dir: self.read().write.parquet(f"{tmp_dir}/base"),
        )

    def _is_worth_compacting(self) -> bool:
        """Check read amplification every ``compact_after`` loads to avoid rewriting a large base for small loads."""
        num_parts = len(self._parts())
        current_dir = self._folder(self._generation())
        if not num_parts or num_parts % self.compact_after:
            return False
        base_bytes = sum(
            storage.size_in_bytes(self.spark, path)
            for path in storage.find(self.spark, current_dir, "base")
        )
        return (
            storage.size_in_bytes(self.spark, current_dir)
            + num_parts * _OPEN_COST_BYTES
            > base_bytes * _MAX_READ_AMPLIFICATION
        )

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation:08d}"

    def _generation(self) -> int:
        generation_dirs = storage.find(self.spark, self.path, "generation-*")
        return int(generation_dirs[-1].rpartition("-")[2]) if generation_dirs else 0

    def _find_load(self, load_id: object) -> list[str]:
        return storage.find(self.spark, self.path, f"generation-*/load-{load_id}")

    def _parts(self) -> list[str]:
        return storage.find(
            self.spark, self._folder(self._generation()), "{base,load-*}"
        )
