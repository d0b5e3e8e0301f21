"""Parquet tables whose writes become visible once committed through ``versions``."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.types import StructType

from betaloom.errors import MissingTableError, UnknownIndexError
from betaloom.filesystem import Location
from betaloom.functions.file_names import sanitize_file_name
from betaloom.runtime import run_concurrently, create_local_df
from betaloom.sinks.parquet_files import cut_parquet_files
from betaloom.sinks.parquet_table import SCHEMA_FILE
from betaloom.sinks.versions import Change, Layer, Merge, Versions, depth_of, new_name

# Read up to this many index partitions directly by path. Beyond that, a full table scan is cheaper.
MAX_NAMED_PARTITIONS = 256

_BUCKETS_FILE = "_buckets"
_PACKED_FOLDER = "_packed/rows"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class VersionedTable:
    """A table at its latest version or, if ``change`` is set, as seen by that transaction.

    Writes outside a transaction are committed immediately. ``made_by`` names the job to run if the table is missing,
    and ``options`` are passed to the Parquet writer.
    """

    versions: Versions
    change: Change | None
    name: str
    made_by: str = ""
    sort_by: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)

    @property
    def location(self) -> Location:
        return self.versions.root / self.name

    def folders(self) -> list[Location]:
        """Return the table's data folders, oldest first."""
        return [self._folder(layer.name) for layer in self._layers()]

    def exists(self) -> bool:
        return bool(self._state.layers(self.name))

    def last_write(self) -> str | None:
        """Return the ID of the latest write, which is stable as long as the data is unchanged."""
        return self._top(self.name)

    def is_current(self) -> bool:
        """Return whether the table exists and none of its upstream tables has changed since it was written."""
        return self.exists() and all(
            self._top(name) == write_id
            for name, write_id in self._layers()[-1].sources.items()
        )

    def read(self) -> DataFrame:
        """Read all rows with the schema of the latest write. Columns missing from older rows are null."""
        return self._all_rows(self._layers())

    def replace(
        self, rows: DataFrame, derived_from: Sequence[VersionedTable] = ()
    ) -> None:
        """Overwrite the table with ``rows``."""
        sources = {table.name: table.last_write() for table in derived_from}
        with self._state.changing() as change:
            change.add(self.name, Layer(self._new_layer(rows), None, sources))

    def stored(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back."""
        with self._state.changing() as change:
            change.add(self.name, layer := Layer(self._new_layer(rows), None, {}))
        return self._all_rows([layer])

    def replace_keys(
        self, rows: DataFrame, replaced_keys: DataFrame, key: Sequence[str]
    ) -> None:
        """Replace all rows whose key is in ``replaced_keys``, which must include every key in ``rows``.

        Only the new rows and the keys are written, so the cost is independent of table size.
        """
        with self._state.changing() as change:
            change.add(
                self.name,
                Layer(self._new_layer(rows), change.claim(replaced_keys, key), {}),
            )

    def replace_indices(self, rows: DataFrame, indices: DataFrame) -> None:
        """Overwrite the rows of the given indices, leaving other indices unchanged."""
        self.replace_keys(rows, indices, ["index_name"])

    def merge_small_layers(self, min_layers: int, large_bytes: int) -> list[Merge]:
        """Compact each group of at least ``min_layers`` consecutive small layers with the same data and key schemas.

        Must be called within a transaction.
        """

        def get_compaction_key(layer: Layer) -> tuple[str, str] | None:
            is_small = layer.claim and self._folder(layer.name).size() < large_bytes
            return (
                (layer.claim.schema, self._schema(layer).simpleString())
                if is_small
                else None
            )

        def merge_layers(layers: list[Layer]) -> Merge:
            (keys,) = self.versions.claimed_keys([layer.claim for layer in layers])
            claim = self.change.claim(keys, keys.drop("depth").columns)
            name = self._new_layer(self._all_rows(layers))
            return Merge(
                frozenset(layer.name for layer in layers),
                Layer(name, claim, {}, layers[-1].write),
            )

        groups = (
            list(group)
            for group_key, group in groupby(self._layers(), get_compaction_key)
            if group_key
        )
        return [merge_layers(group) for group in groups if len(group) >= min_layers]

    @property
    def _state(self) -> Change | Versions:
        return self.change or self.versions

    def _top(self, table: str) -> str | None:
        return layers[-1].write if (layers := self._state.layers(table)) else None

    def _layers(self) -> list[Layer]:
        if not (layers := self._state.layers(self.name)):
            hint = f"; run {self.made_by} first" if self.made_by else ""
            raise MissingTableError(
                f"There is no complete table at {self.location}{hint}"
            )
        return layers

    def _folder(self, layer_name: str) -> Location:
        return self.location / f"layer={layer_name}"

    def _schema(self, layer: Layer) -> StructType:
        return StructType.fromJson(
            json.loads((self._folder(layer.name) / SCHEMA_FILE).read_text())
        )

    def _all_rows(self, layers: Sequence[Layer]) -> DataFrame:
        return self._rows(layers, [self._folder(layer.name) for layer in layers])

    def _rows(self, layers: Sequence[Layer], folders: Sequence[Location]) -> DataFrame:
        schema = self._schema(layers[-1])
        claims = [layer.claim for layer in layers]
        key_fields = [
            key
            for ddl in {claim.schema for claim in claims[1:]}
            for key in StructType.fromDDL(ddl)
        ]
        columns = {column.name: column for column in [*schema, *key_fields]}
        reader = self.location.spark.read.schema(
            StructType(list(columns.values())).add("layer", "string")
        )
        rows = reader.option("basePath", self.location.uri).parquet(
            *(folder.uri for folder in folders)
        )
        if len(layers) > 1:
            depth = depth_of(
                "layer", {layer.name: depth for depth, layer in enumerate(layers)}
            )
            rows = self.versions.unreplaced(rows.withColumn("depth", depth), claims)
        return rows.drop(*set(rows.columns).difference(schema.names))

    def _new_layer(self, rows: DataFrame) -> str:
        folder = self._folder(name := new_name())
        self._write(rows, folder)
        (folder / SCHEMA_FILE).write_text(rows.schema.json())
        return name

    def _write(self, rows: DataFrame, folder: Location) -> None:
        sorted_df = (
            rows.orderBy(*(name for name in self.sort_by if name in rows.columns))
            if self.sort_by
            else rows
        )
        sorted_df.write.options(**self.options).parquet(
            folder.uri, compression="snappy"
        )


@dataclass(frozen=True)
class PerIndexTable(VersionedTable):
    """A table partitioned by index. Partition names are sanitised; the rows keep the original index name.

    Each layer also stores its rows in a few large packed files, which tasks split into the partitions. Reads of many
    indices scan the packed files, so the driver never lists, moves or opens a file per index. Set ``clustered`` to
    skip the shuffle when each index's rows are already colocated in a few tasks. The optional ``meanwhile`` callback
    receives a new layer's packed rows and runs concurrently with the split.
    """

    clustered: bool = False
    meanwhile: Callable[[DataFrame], object] | None = None

    def replace_indices(
        self, rows: DataFrame, indices: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the given indices (by default, those present in ``rows``) and read the new rows back."""
        with self._state.changing() as change:
            written_df = self._all_rows(
                [layer := Layer(self._new_layer(rows), None, {})]
            )
            claim = change.claim(
                written_df if indices is None else indices, ["index_name"]
            )
            change.add(self.name, layer._replace(claim=claim))
        return written_df

    def merge_small_layers(self, min_layers: int, large_bytes: int) -> list[Merge]:
        """Compact small layers without rebalancing, since stored layers are already clustered by index."""
        return VersionedTable.merge_small_layers(
            replace(self, clustered=True), min_layers, large_bytes
        )

    def read(self, indices: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose ``index_name`` appears in ``indices``.

        When few indices are requested, other partitions are pruned without being listed or opened.
        """
        if indices is None:
            return super().read()
        layers = self._layers()
        requested = (
            indices.select("index_name").filter("index_name IS NOT NULL").distinct()
        )
        candidates = requested.withColumn("depth", lit(0))
        for keys in self.versions.claimed_keys(
            [None, *(layer.claim for layer in layers[1:])]
        ):
            candidates = candidates.union(
                keys.join(requested, "index_name", "left_semi")
                .select(*candidates.columns)
                .distinct()
            )
        partitions = candidates.withColumn(
            "index", sanitize_file_name(col("index_name"))
        ).take(MAX_NAMED_PARTITIONS + 1)
        if len(partitions) > MAX_NAMED_PARTITIONS:
            return self._all_rows(layers).join(requested, "index_name", "left_semi")
        folders = [
            self._folder(layers[row.depth].name) / f"index={row['index']}"
            for row in partitions
        ]
        rows = self._rows(layers, [folder for folder in folders if folder.exists()])
        return rows.filter(
            col("index_name").isin(*{row.index_name for row in partitions})
        )

    def read_index(self, index_name: str) -> DataFrame:
        """Read the rows of one index, raising ``UnknownIndexError`` if there are none."""
        rows = self.read(
            create_local_df(self.location.spark, [(index_name,)], "index_name string")
        )
        if rows.isEmpty():
            raise UnknownIndexError(
                f"Nothing is stored for the index {index_name!r} in {self.location}"
            )
        return rows

    def _all_rows(self, layers: Sequence[Layer]) -> DataFrame:
        packed_paths = [self._folder(layer.name) / _PACKED_FOLDER for layer in layers]
        return (
            self._rows(layers, packed_paths)
            if all(map(Location.exists, packed_paths))
            else super()._all_rows(layers)
        )

    def _write(self, rows: DataFrame, folder: Location) -> None:
        packed_path = folder / _PACKED_FOLDER
        clustered_df = rows if self.clustered else rows.hint("rebalance", "index_name")
        sorted_df = clustered_df.sortWithinPartitions("index_name", *self.sort_by)
        sorted_df.write.options(**self.options).parquet(
            packed_path.uri, compression="snappy"
        )
        partition = concat(
            lit("index="),
            coalesce(sanitize_file_name(col("index_name")), lit(_NULL_PARTITION)),
        )
        actions = [
            partial(
                cut_parquet_files,
                packed_path,
                rows.schema,
                "index_name",
                folder,
                partition,
            )
        ]
        if self.meanwhile:
            actions.append(
                partial(
                    self.meanwhile,
                    folder.spark.read.schema(rows.schema).parquet(packed_path.uri),
                )
            )
        run_concurrently(folder.spark, *actions)


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A bucketed table that Spark reads as already hash-partitioned on ``bucket_by``. Supports full overwrites only.

    Spark gets bucketing metadata only from its catalog, so the table is temporarily registered for each read or write.
    """

    bucket_by: Sequence[str] = ()
    buckets: int = 1

    def _rows(self, layers: Sequence[Layer], folders: Sequence[Location]) -> DataFrame:
        (folder,), schema_ddl = folders, self._schema(layers[-1]).toNullable().toDDL()
        bucket_spec = f"CLUSTERED BY ({', '.join(self.bucket_by)}) INTO {(folder / _BUCKETS_FILE).read_text()} BUCKETS"
        path = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as name:
            folder.spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{path}'"
            )
            return folder.spark.table(name)

    def _write(self, rows: DataFrame, folder: Location) -> None:
        # Repartitioning uses the same hash as bucketing, so each bucket is written as one file.
        writer = rows.repartition(self.buckets, *self.bucket_by).write.option(
            "path", folder.qualified()
        )
        with self._catalog_entry() as name:
            writer.bucketBy(self.buckets, *self.bucket_by).sortBy(
                *self.sort_by
            ).saveAsTable(name, "parquet")
        (folder / _BUCKETS_FILE).write_text(str(self.buckets))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit. Its files and DataFrames remain usable."""
        name = f"betaloom_{uuid4().hex}"
        try:
            yield name
        finally:
            self.location.spark.sql(f"DROP TABLE IF EXISTS {name}")
