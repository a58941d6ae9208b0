"""Warehouse stores that replace several tables together or not at all.

Two stores share one interface, ``write_tables({name: df})`` and
``read_table(name)``:

* ``JdbcStore`` writes each table to a staging table over JDBC, then swaps
  all staging tables in with one database transaction;
* ``ParquetStore`` writes each table as a new version folder, then commits
  by renaming a complete file to the next commit number, which names every
  table's version. The rename fails if the number is taken, so a reader sees
  the old set or the new set and no writer undoes another's commit.

A failed write leaves the previous tables in place in both stores.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

DB_FIELDS = ("databasename", "username", "password", "host")


class WarehouseError(RuntimeError):
    """A warehouse write failed or was refused; the old tables are unchanged."""


def check_db_args(creds) -> None:
    """Refuse database credentials with a missing field, before any connection."""
    if creds is None:
        raise WarehouseError("database credentials are missing")
    get = creds.get if isinstance(creds, dict) else (lambda k: getattr(creds, k, None))
    missing = [f for f in DB_FIELDS if get(f) in (None, "")]
    if missing:
        raise WarehouseError(f"database credentials lack {', '.join(missing)}")


class ParquetStore:
    """Versioned Parquet tables under one root folder with atomic multi-table commits."""

    kind = "parquet"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    def _commits(self):
        d = self._path(f"{self.root}/_commits")
        if not self._fs.exists(d):
            return []
        return sorted(int(s.getPath().getName().split(".")[0]) for s in self._fs.listStatus(d)
                      if s.getPath().getName().endswith(".json") and s.getLen())

    def current(self) -> dict:
        """Table name -> version folder of the latest commit."""
        commits = self._commits()
        if not commits:
            return {}
        stream = self._fs.open(self._path(f"{self.root}/_commits/{commits[-1]:010d}.json"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text)

    def write_tables(self, tables: dict, same: dict | None = None) -> dict:
        """Write every table as a new version, then commit them together; ``same`` names further tables with an equal one."""
        version = uuid.uuid4().hex[:12]
        paths = {}
        try:
            for name, df in tables.items():
                path = f"{self.root}/{name}/v-{version}"
                df.write.mode("errorifexists").parquet(path)
                paths[name] = path
        except Exception as exc:
            raise WarehouseError(f"writing {name} failed; no table was changed") from exc
        paths |= {name: paths[other] for name, other in (same or {}).items()}
        while not self._commit(paths):
            pass
        return paths

    def write_part(self, name: str, part: str, rows: DataFrame, instead_of=()) -> None:
        """Add one part to a table that is kept in parts, or replace it; the parts ``instead_of`` go with the same commit."""
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        while not self._commit({f"{name}/{old}": None for old in instead_of} | {f"{name}/{part}": path}):
            pass

    def write_partitions(self, name: str, rows: DataFrame, by: str, replaced: list | None = None) -> None:
        """Replace partitions of a table together: those with the values ``replaced`` of the column ``by``, or all.

        A partition that gets no row is emptied by the same commit. The column itself is not
        stored, as its values name the folders.
        """
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"
        try:
            rows.write.partitionBy(by).parquet(path)
        except Exception as exc:
            raise WarehouseError(f"writing {name} failed; no partition was changed") from exc
        written = {f.getPath().getName() for f in self._fs.listStatus(self._path(path)) if f.isDirectory()}
        gone = self.partitions(name) if replaced is None else {f"{by}={value}" for value in replaced}
        changes = {f"{name}/{part}": None for part in gone} | {f"{name}/{part}": f"{path}/{part}" for part in written}
        while not self._commit(changes):
            pass

    def partitions(self, name: str) -> dict:
        """Partition (as ``column=value``) -> folder of a table written in partitions."""
        return {key.removeprefix(f"{name}/"): path for key, path in self.current().items() if key.startswith(f"{name}/")}

    def _commit(self, paths: dict) -> bool:
        """Publish the next commit file; false if another writer was first, whose tables are then kept.

        The file is written under another name and renamed when complete, so a
        stop at any point leaves the old commit or the new one.
        """
        before = self._commits()
        state = json.dumps({name: path for name, path in {**self.current(), **paths}.items() if path})
        written = self._path(f"{self.root}/_commits/{uuid.uuid4().hex}.tmp")
        target = self._path(f"{self.root}/_commits/{(before or [0])[-1] + 1:010d}.json")
        out = self._fs.create(written, False)
        try:
            out.write(bytearray(state.encode("utf-8")))
        finally:
            out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(written.toUri() if written.toUri().getScheme() else self._fs.getUri(),
                                                  self.spark._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            files.rename(written, target, options)
        except Exception:
            if not self._fs.exists(target):
                raise
            self._fs.delete(written, False)
            return False
        return True

    def read_table(self, name: str) -> DataFrame:
        state = self.current()
        if name not in state:
            raise WarehouseError(f"table {name} was never committed")
        return self.spark.read.parquet(state[name])


class JdbcStore:
    """Tables in a JDBC database, replaced through staging tables and one swap.

    ``properties`` are passed to Spark's JDBC writer and reader (user,
    password, driver, batchsize, numPartitions ...). Derby URLs use Derby's
    RENAME TABLE; others use ALTER TABLE ... RENAME TO.
    """

    kind = "jdbc"

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self._derby = url.startswith("jdbc:derby:")

    @classmethod
    def from_creds(cls, spark: SparkSession, creds, url: str | None = None, **properties):
        """Build a store from database credentials, checked before connecting."""
        check_db_args(creds)
        get = creds.get if isinstance(creds, dict) else (lambda k: getattr(creds, k))
        url = url or f"jdbc:postgresql://{get('host')}/{get('databasename')}"
        props = {"user": get("username"), "password": get("password"), **properties}
        return cls(spark, url, props)

    def _connection(self):
        jvm = self.spark._jvm
        info = jvm.java.util.Properties()
        for k in ("user", "password"):
            if self.properties.get(k) is not None:
                info.setProperty(k, str(self.properties[k]))
        return jvm.java.sql.DriverManager.getConnection(self.url, info)

    def _exists(self, conn, table: str) -> bool:
        meta = conn.getMetaData()
        for name in (table.upper(), table):
            rs = meta.getTables(None, None, name, None)
            try:
                if rs.next():
                    return True
            finally:
                rs.close()
        return False

    def write_tables(self, tables: dict) -> dict:
        """Stage every table, then drop the old ones and rename the staged ones in one transaction."""
        suffix = uuid.uuid4().hex[:8]
        staged = {}
        try:
            for name, df in tables.items():
                stage = f"{name}_stage_{suffix}"
                df.write.jdbc(self.url, stage, "errorifexists", self.properties)
                staged[name] = stage
        except Exception as exc:
            self._drop(staged.values())
            raise WarehouseError(f"staging {name} failed; no table was changed") from exc
        conn = self._connection()
        try:
            conn.setAutoCommit(False)
            st = conn.createStatement()
            for name, stage in staged.items():
                if self._exists(conn, name):
                    st.executeUpdate(f"DROP TABLE {name}")
                if self._derby:
                    st.executeUpdate(f"RENAME TABLE {stage} TO {name}")
                else:
                    st.executeUpdate(f"ALTER TABLE {stage} RENAME TO {name}")
            conn.commit()
        except Exception as exc:
            conn.rollback()
            self._drop(staged.values())
            raise WarehouseError("swapping staged tables failed; no table was changed") from exc
        finally:
            conn.close()
        return {name: name for name in staged}

    def _drop(self, names) -> None:
        """Remove staging tables this store created in the failed call."""
        names = list(names)
        if not names:
            return
        try:
            conn = self._connection()
        except Exception:
            return
        try:
            st = conn.createStatement()
            for n in names:
                try:
                    st.executeUpdate(f"DROP TABLE {n}")
                except Exception:
                    pass
        finally:
            conn.close()

    def read_table(self, name: str, by: str | None = None) -> DataFrame:
        """The table's rows. With a date column ``by``, several connections read a range of dates each."""
        opts = dict(self.properties)
        if self._derby:
            # Derby keeps strings as CLOB, which cannot be compared in a pushed-down filter.
            opts["pushDownPredicate"] = "false"
        reader = self.spark.read.format("jdbc").options(url=self.url, dbtable=name, **opts)
        return (reader.options(**self._date_ranges(name, by, opts)) if by else reader).load()

    def _date_ranges(self, name: str, by: str, opts: dict) -> dict:
        """Bounds for a read in parts, where rows without a date come with the first; no bounds if no row has a date."""
        column = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(by)
        first, last = self.spark.read.jdbc(
            self.url, f"(SELECT MIN({column}) AS first_day, MAX({column}) AS last_day FROM {name}) bounds", properties=opts).first()
        if first is None:
            return {}
        parts = int(opts.get("numPartitions") or self.spark.sparkContext.defaultParallelism)
        return {"partitionColumn": by, "lowerBound": str(first), "upperBound": str(last), "numPartitions": parts}


class RefusingStore:
    """A store whose every write fails, standing for an unreachable primary warehouse."""

    kind = "refusing"

    def write_tables(self, tables: dict) -> dict:
        raise WarehouseError("the warehouse refused the write")

    def read_table(self, name: str) -> DataFrame:
        raise WarehouseError("the warehouse is unreachable")


def write_with_failover(tables: dict, routes: list) -> dict:
    """Write all tables by the first route that takes all of them.

    ``routes`` is a list of (label, store). Tables are persisted once so a
    retry on the next route does not recompute them. Returns
    {table name: label}; raises WarehouseError when every route fails.
    """
    cached = {name: df.persist() for name, df in tables.items()}
    errors = []
    try:
        for label, store in routes:
            try:
                store.write_tables(cached)
                return {name: (label, store) for name in cached}
            except Exception as exc:
                errors.append(f"{label}: {exc}")
        raise WarehouseError("every warehouse route failed: " + "; ".join(errors))
    finally:
        for df in cached.values():
            df.unpersist()
