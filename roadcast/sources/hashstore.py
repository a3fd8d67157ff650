"""Writing (hash_key, field, value) entries to an external hash store.

A later write of the same key and field replaces the earlier one, so replaying
a batch leaves the same content. No row passes through the Spark driver.

* ``write_hashes`` writes to a key-value server from the executors, with one
  client per partition; ``redis_client_factory`` makes Redis clients (needs the
  ``redis`` package).
* ``FolderHashStore`` keeps the entries in a folder on any storage that Spark
  can write. It stands in for the server where none is available.
"""

from __future__ import annotations

from typing import Callable, Protocol

from pyspark.sql import DataFrame, SparkSession

from roadcast import schemas
from roadcast.sources.write_log import WriteLog, latest


COMMANDS_PER_SEND = 5000


class HashClient(Protocol):
    def hset(self, key: str, field: str, value: str) -> None: ...

    def close(self) -> None: ...


def write_hashes(entries: DataFrame, client_factory: Callable[[], HashClient]) -> None:
    """Write every entry with one client per partition."""
    cols = entries.select("hash_key", "field", "value")

    def write_partition(rows):
        client = None
        try:
            for row in rows:
                if client is None:
                    client = client_factory()
                client.hset(row["hash_key"], row["field"], row["value"])
        finally:
            if client is not None:
                client.close()

    cols.foreachPartition(write_partition)


def redis_client_factory(host: str = "localhost", port: int = 6379, db: int = 1) -> Callable[[], HashClient]:
    """Factory of Redis clients for ``write_hashes``; imported lazily on executors."""

    def make():
        import redis

        conn = redis.Redis(host=host, port=port, db=db)
        pipe = conn.pipeline(transaction=False)

        class _Client:
            def hset(self, key, field, value):
                pipe.hset(key, field, value)
                if len(pipe) >= COMMANDS_PER_SEND:
                    pipe.execute()

            def close(self):
                pipe.execute()
                conn.close()

        return _Client()

    return make


class FolderHashStore:
    """Hash store in a folder of numbered writes; each field has the value of the write with the highest number."""

    def __init__(self, folder: str):
        self._log = WriteLog(folder, schemas.KV)

    def write(self, entries: DataFrame, number: int | None = None) -> None:
        """Add entries as write ``number``, by default the next one.

        Streams pass their batch id: a replayed batch then never overrides a
        later one. Clocks play no part, and writers at the same time get
        different numbers.
        """
        self._log.write(entries, number)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current value of every key and field; no rows if nothing was written."""
        return latest(self._log.read(spark), "hash_key", "field").drop("write")

    def compact(self, spark: SparkSession) -> None:
        """Fold the writes so far, so that later reads don't open them all."""
        self._log.compact(spark, lambda rows: latest(rows, "hash_key", "field"))
