"""Tables of which a change rewrites only some parts, and whose parts change all at once.

Each table is cut into buckets by a hash of its key.  A change writes new contents
for some buckets into a folder of its own, then one small listing that says where
every bucket of every table is.  Readers use the newest complete listing, so they
see all of a change or none of it, and a change that stopped half-way is only an
unlisted folder: it can be made again at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.sources import tables as TB

BUCKETS = 32


class VersionedTables:
    """The tables under one folder.  Any number of readers, but only one writer at a time.

    ``schemas`` gives the columns of each table by name.  The number of buckets is fixed
    by the first change.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str], buckets: int = BUCKETS) -> None:
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas
        self.buckets, self.version, self.places = buckets, 0, {}
        self._made, self._superseded = set(), set()
        listing = self._newest_listing()
        if listing:
            self.version = int(listing.split("-")[0])
            rows = spark.read.parquet(f"{self.folder}/versions/{listing}").collect()
            self.places = {(r["name"], r["bucket"]): r["change"] for r in rows if r["name"]}
            self.buckets = next(r["bucket"] for r in rows if not r["name"])

    def _newest_listing(self) -> str | None:
        fs, path = TB._hadoop_fs(self.spark, f"{self.folder}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        done = [n for n in names if TB.path_exists(self.spark, f"{self.folder}/versions/{n}/_SUCCESS")]
        return max(done, key=lambda n: int(n.split("-")[0]), default=None)

    def bucket(self, key: str | None) -> Column:
        """The bucket of a key; a table without one is small and has a single bucket."""
        return F.lit(0) if key is None else F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _path(self, change: str, name: str, bucket: int) -> str:
        return f"{self.folder}/data/{change}/{name}/bucket={bucket}"

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets; nothing else is looked at."""
        wanted = None if buckets is None else set(buckets)
        paths = [self._path(change, n, b) for (n, b), change in self.places.items() if n == name and (wanted is None or b in wanted)]
        reader = self.spark.read.schema(self.schemas[name])
        return reader.parquet(*sorted(paths)) if paths else self.spark.createDataFrame([], self.schemas[name])

    def change(self) -> Change:
        return Change(self)


class Change:
    """New contents for some buckets, unseen until ``commit``."""

    def __init__(self, store: VersionedTables) -> None:
        self.store, self.name, self.places = store, uuid.uuid4().hex, dict(store.places)

    def replace(self, name: str, rows: DataFrame, key: str | None, buckets: Iterable[int]) -> DataFrame:
        """Give ``buckets`` of a table the contents ``rows``, and return them as written.

        All keys of ``rows`` must fall into ``buckets``.
        """
        store, path = self.store, f"{self.store.folder}/data/{self.name}/{name}"
        placed = rows.withColumn("bucket", store.bucket(key))
        placed.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(path)
        fs, folder = TB._hadoop_fs(store.spark, path)
        written = {int(n.split("=")[1]) for n in (s.getPath().getName() for s in fs.listStatus(folder)) if n.startswith("bucket=")}
        for bucket in buckets:
            self.places.pop((name, bucket), None)
        self.places |= {(name, bucket): self.name for bucket in written}
        if not written:
            return store.spark.createDataFrame([], store.schemas[name])
        return store.spark.read.schema(store.schemas[name]).parquet(*(store._path(self.name, name, b) for b in sorted(written)))

    def commit(self) -> None:
        """Switch all readers that come from now on to the new contents.

        Contents that this object's own changes wrote are deleted once they have been
        replaced for two versions; anything older stays.
        """
        store = self.store
        rows = [(name, bucket, change) for (name, bucket), change in self.places.items()]
        listing = store.spark.createDataFrame([*rows, ("", store.buckets, "")], "name string, bucket int, change string")
        listing.coalesce(1).write.parquet(f"{store.folder}/versions/{store.version + 1}-{self.name}")
        for name, bucket, change in store._superseded:
            fs, path = TB._hadoop_fs(store.spark, store._path(change, name, bucket))
            fs.delete(path, True)
        replaced = {(*place, change) for place, change in store.places.items() if self.places.get(place) != change}
        store._superseded = {r for r in replaced if r[2] in store._made}
        store._made.add(self.name)
        store.version, store.places = store.version + 1, self.places
