"""A lasting set of stored tables that change together.

A table is a list of folders with Parquet files, and a commit is a small JSON file that
lists the folders of every table. A change writes new folders, then one commit, so readers
see all of it or nothing, and a run that stops halfway leaves the tables as they were.
Folders are never written twice: earlier commits stay readable, and what two states have
in common is known without reading it.

A folder can belong to a part of its table (a month, say, or the current rows of a
history), which a later change replaces while the rest of the table stays in place.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.operators.keys import assign_keys
from platewise.sources import fs

#: For stored tables. Each layer holds the order lines once more, so size counts.
CODEC = "zstd"


class Ledger:
    """The tables below ``base``, as the newest commit has them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.made: set[str] = set()  # folders written through this object
        numbers = self.commits()
        self.state = self.at(numbers[-1]) if numbers else {"number": 0, "tables": {}, "keys": {}, "notes": {}}

    def commits(self) -> list[int]:
        return [int(name.split(".")[0]) for name in fs.list_files(self.spark, f"{self.base}/_commits") if name.endswith(".json")]

    def at(self, number: int) -> dict:
        """The state after a commit."""
        return json.loads(fs.read_text(self.spark, self._commit_path(number)))

    def _commit_path(self, number: int) -> str:
        return f"{self.base}/_commits/{number:08d}.json"

    def has(self, name: str) -> bool:
        return name in self.state["tables"]

    def table(self, name: str, parts: Iterable[str] | None = None, state: dict | None = None) -> DataFrame:
        """A table, or only some of its parts; of an earlier ``state`` if one is given."""
        table = (state or self.state)["tables"][name]
        wanted = None if parts is None else set(parts)
        return self.read([f for f in table["folders"] if wanted is None or f["part"] in wanted], table["schema"])

    def read(self, folders: list[dict], schema: dict) -> DataFrame:
        """The rows in ``folders``, which a state lists, without files that were replaced."""
        reader = self.spark.read.schema(StructType.fromJson(schema))
        whole = [f"{self.base}/{f['path']}" for f in folders if not f.get("without")]
        parts = [reader.parquet(*whole)] if whole else []
        parts += [reader.parquet(f"{self.base}/{f['path']}").where(~F.col("_metadata.file_name").isin(f["without"]))
                  for f in folders if f.get("without")]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], StructType.fromJson(schema))

    def purge(self) -> list[str]:
        """Remove folders and files that the newest commit doesn't need.

        Earlier states can't be read after that. Only what this object wrote is removed; the
        rest is returned.
        """
        used = {f["path"]: f.get("without", []) for t in self.state["tables"].values() for f in t["folders"]}
        stale = [f"{path}/{name}" for path, names in used.items() for name in names]
        for table in [*(name.replace(".", "/") for name in self.state["tables"]), *(f"_work/{x}" for x in fs.list_dirs(self.spark, f"{self.base}/_work"))]:
            for folder in fs.list_dirs(self.spark, f"{self.base}/{table}"):
                path = f"{table}/{folder}"
                parts = [f"{path}/{x}" for x in fs.list_dirs(self.spark, f"{self.base}/{path}")]
                stale += [x for x in parts or [path] if x not in used]
        left = []
        for path in stale:
            if any(path == made or path.startswith(f"{made}/") for made in self.made):
                fs.delete(self.spark, f"{self.base}/{path}")
            elif fs.exists(self.spark, f"{self.base}/{path}"):
                left.append(path)
        return left

    def change(self) -> Change:
        return Change(self)


class Change:
    """New rows for some tables. They count once ``commit`` returns."""

    def __init__(self, ledger: Ledger):
        self.ledger, self.state, self._work = ledger, copy.deepcopy(ledger.state), []
        self.state["number"] += 1

    def has(self, name: str) -> bool:
        return name in self.state["tables"]

    def table(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table with what this change has done to it so far."""
        return self.ledger.table(name, parts, self.state)

    def _write(self, name: str, df: DataFrame, by: str | None = None) -> str:
        path = f"{name.replace('.', '/')}/{self.state['number']:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.partitionBy(by) if by else df.write
        writer.option("compression", CODEC).parquet(f"{self.ledger.base}/{path}")
        self.ledger.made.add(path)
        return path

    def _entry(self, name: str, df: DataFrame) -> dict:
        return self.state["tables"].setdefault(name, {"schema": json.loads(df.schema.json()), "folders": []})

    def add(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append rows, to a part if one is given, and return them as stored."""
        folder = {"path": self._write(name, df), "part": part}
        entry = self._entry(name, df)
        entry["folders"].append(folder)
        return self.ledger.read([folder], entry["schema"])

    def replace(self, name: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Put rows in place of a part, or of the whole table, and return them as stored."""
        kept = [f for f in self._entry(name, df)["folders"] if part is not None and f["part"] != part]
        self.state["tables"][name]["folders"] = kept
        return self.add(name, df, part)

    def replace_parts(self, name: str, df: DataFrame, by: str, parts: Iterable[str] = (), as_is: bool = False) -> DataFrame:
        """Put rows in place of ``parts`` and return them as stored; a row's part is the text of
        column ``by``, which isn't. Without ``parts``, rows are appended to theirs. With ``as_is`` no rows
        are shuffled: that saves moving a large table, but each task writes a file for each part it holds."""
        # Rows of a part lie together, so a part has few files, but large ones are split.
        path, old = self._write(name, df if as_is else df.hint("rebalance", by), by), set(parts)
        entry = self._entry(name, df.drop(by))
        new = [{"path": f"{path}/{folder}", "part": folder.partition("=")[2]}
               for folder in fs.list_dirs(self.ledger.spark, f"{self.ledger.base}/{path}") if "=" in folder]
        entry["folders"] = [f for f in entry["folders"] if f["part"] not in old] + new
        return self.ledger.read(new, entry["schema"])

    def add_keyed(self, name: str, df: DataFrame, key: str, part: str | None = None) -> DataFrame:
        """``add`` with a new surrogate key in front; no key is ever given twice."""
        stored = self.add(name, self.with_keys(df, key), part)
        self.used(stored, key)
        return stored

    def with_keys(self, df: DataFrame, key: str) -> DataFrame:
        return assign_keys(df, key, self.state["keys"].get(key, 0) + 1)

    def used(self, stored: DataFrame, key: str) -> None:
        """Remember the largest key of newly stored rows."""
        self.state["keys"][key] = max(self.state["keys"].get(key, 0), stored.agg(F.max(key)).first()[0] or 0)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store rows that several steps of this change read."""
        path = self._write(f"_work.{name}", df)
        self._work.append(path)
        return self.ledger.spark.read.schema(df.schema).parquet(f"{self.ledger.base}/{path}")

    def commit(self, **notes: object) -> None:
        """Make the change count. Another commit since it began makes it fail."""
        self.state["notes"].update(notes)
        fs.write_text(self.ledger.spark, self.ledger._commit_path(self.state["number"]), json.dumps(self.state))
        self.ledger.state = self.state
        self.drop_work()

    def drop_work(self) -> None:
        """Remove what ``keep`` stored."""
        for path in self._work:
            fs.delete(self.ledger.spark, f"{self.ledger.base}/{path}")
            self.ledger.made.discard(path)
        self._work.clear()
