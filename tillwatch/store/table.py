"""Parquet tables with atomic, idempotent appends and upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.filesystem import Location
from tillwatch.store.parts import Part, PartFolder

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# Compacted part kinds: MERGED replaces all earlier upserts, and BUNDLED replaces small appends.
MERGED, BUNDLED = "merged", "bundled"

# Upserting a row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"

_CREATED = "created"

# Upserts are merged on every read, so the writer compacts them once this many accumulate.
MAX_OPEN_UPSERTS = 16

# Likewise, appends below this size are compacted into one part once this many accumulate.
MAX_SMALL_APPENDS = 16
SMALL_APPEND_BYTES = 64 * 2**20


class Table(PartFolder):
    """A merge-on-read table: the latest full overwrite plus subsequent appends and upserts.

    Every write takes a label and is a no-op if that label is already committed. This prevents a
    retried step or a replayed micro-batch from double counting.

    Args:
        columns: the columns returned by every read.
        key: the non-null columns that an upsert matches on.
        details: optional columns populated by some writers, otherwise null.
        defaults: SQL expressions for columns a writer omits; those without a default become null.
        partition_by: the partition columns within each part.
        created_as: narrower column types that apply until the first rows are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        key: Sequence[str] = (),
        details: schemas.Columns | None = None,
        defaults: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        created_as: schemas.Columns | None = None,
    ):
        super().__init__(spark, path)
        self.columns = columns
        self.key = list(key)
        self._details = details or {}
        self._defaults = defaults or {}
        self._partition_by = list(partition_by)
        self._created_as = created_as or {}
        self._sizes: dict[Part, int] = {}

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.parts():
            empty_df = schemas.conform_to_schema(
                self._scan([]), self.columns | self._created_as, self.path
            )
            self.add(REPLACE, _CREATED, empty_df.write.format("parquet"))

    def read(self, details: bool = False) -> DataFrame:
        """Return a snapshot of the table. Later writes don't affect the returned DataFrame."""
        base_parts, upsert_parts = self._live_parts()
        rows = self._scan(base_parts)
        if [part.label for part in base_parts + upsert_parts] == [_CREATED]:
            casts = {
                name: F.col(name).cast(dtype)
                for name, dtype in self._created_as.items()
            }
            rows = rows.withColumns(casts)
        if upsert_parts:
            changes = self._scan(upsert_parts)
            unchanged = rows.join(changes.select(*self.key), self.key, "left_anti")
            latest = (
                changes if len(upsert_parts) == 1 else self._latest_per_key(changes)
            )
            rows = unchanged.unionByName(
                latest.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True))
            )
        return rows.select(*self.columns, *(self._details if details else ()))

    def read_part(self, label: str) -> DataFrame:
        """Return the rows of one recent or live write, including detail columns."""
        return self._scan(self.parts(label)).select(*self.columns, *self._details)

    def read_latest(self, label_suffix: str) -> DataFrame:
        """Return the latest appends with this label suffix, plus any rows compacted with them."""
        base_parts, _ = self._live_parts()
        latest_parts = [
            part for part in base_parts if part.label.endswith(label_suffix)
        ]
        return self._scan(latest_parts).select(*self.columns)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._write(APPEND, rows, label)
        append_parts = [part for part in self._live_parts()[0] if part.kind != REPLACE]
        if len(append_parts) >= MAX_SMALL_APPENDS:
            small_parts = [
                part
                for part in append_parts
                if self._size_of(part) < SMALL_APPEND_BYTES
            ]
            if len(small_parts) >= MAX_SMALL_APPENDS:
                compacted = self._scan(small_parts).hint(
                    "rebalance", *self._partition_by
                )
                self._write(BUNDLED, compacted, f"up-to-{label}", small_parts)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert or overwrite one row per key, without rewriting the rest of the table.

        Only one job may upsert at a time. Another job may append concurrently.
        """
        self._write(UPSERT, rows, label)
        _, upsert_parts = self._live_parts()
        if len(upsert_parts) >= MAX_OPEN_UPSERTS:
            latest = self._latest_per_key(self._scan(upsert_parts))
            self._write(MERGED, latest, f"up-to-{label}", upsert_parts)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``. Earlier parts stay on disk for active readers."""
        self._write(REPLACE, rows, label or f"version-{self.next_number()}")

    def live(self, parts: Sequence[Part]) -> list[Part]:
        """Return the parts not yet superseded. If two compactions overlap, keep the first."""
        live_parts: dict[str, Part] = {}
        for part in parts:
            if part.kind == REPLACE:
                live_parts.clear()
            if live_parts.keys() >= set(part.covers):
                for name in part.covers:
                    del live_parts[name]
                live_parts[part.name] = Part(part.number, part.kind, part.label)
        return list(live_parts.values())

    def retired_paths(self) -> list[str]:
        """Return the paths of superseded parts no longer in the log, which the owner may delete."""
        _, committed, uncommitted = self._known()
        tracked = {part.name for part in (*committed, *uncommitted)}
        names = (name for name in self._folder.names(".") if name.startswith("part="))
        latest_name = max(tracked, default="")
        return [
            f"{self.path}/{name}"
            for name in names
            if name not in tracked and name < latest_name
        ]

    def _live_parts(self) -> tuple[list[Part], list[Part]]:
        """Return the live base parts and the upsert parts to merge into them on read."""
        live_parts = self.live(self.parts())
        upsert_parts = [part for part in live_parts if part.kind in (UPSERT, MERGED)]
        return [part for part in live_parts if part not in upsert_parts], upsert_parts

    def _size_of(self, part: Part) -> int:
        if part not in self._sizes:
            self._sizes[part] = Location(self.spark, self.path_of(part)).size_bytes()
        return self._sizes[part]

    def _latest_per_key(self, changes: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("part"))
        ranked = changes.withColumn("_age", F.row_number().over(newest_first))
        return ranked.filter(F.col("_age") == 1).drop("_age")

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        read_schema = (
            self.columns
            | self._details
            | {TOMBSTONE_COLUMN: "boolean", "part": "string"}
        )
        if not parts:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in read_schema.items()
            ]
            return self.spark.range(0).limit(0).selectExpr(*null_exprs)
        reader = self.spark.read.schema(schemas.to_ddl(read_schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self.path_of, parts))

    def _write(
        self, kind: str, rows: DataFrame, label: str, superseded: Sequence[Part] = ()
    ) -> None:
        if self.has(label):
            return
        if missing := schemas.missing_columns(rows, self.key):
            raise schemas.MissingColumnsError(f"the write to {self.path}", missing)
        input_exprs = {name: f"`{name}`" for name in rows.columns}
        optional = self._details | {TOMBSTONE_COLUMN: "boolean"}
        write_schema = self.columns | {
            name: optional[name] for name in optional if name in input_exprs
        }
        exprs = {**self._defaults, **input_exprs}
        casts = [
            f"CAST({exprs.get(name, 'NULL')} AS {write_schema[name]})"
            for name in write_schema
        ]
        typed_df = rows.selectExpr(*casts).toDF(*write_schema)
        writer = typed_df.write.format("parquet").option("compression", "zstd")
        self.add(kind, label, writer.partitionBy(*self._partition_by), superseded)
