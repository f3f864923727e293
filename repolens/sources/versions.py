"""Numbered versions of a table, each a small file that names the folders holding the table's rows.

Writers add folders and never change them, then publish a version that lists them.  Readers follow the newest
version, so they see a write whole or not at all, and earlier versions stay readable.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from repolens.sources import files

# Starts with '_', so Spark doesn't read it as part of the table.
FOLDER = "_versions"


class VersionLog:
    """The versions of the table at ``path``, counted from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = f"{path}/{FOLDER}"

    def latest(self) -> int:
        """Number of the newest version, 0 before the first."""
        names = (p.rsplit("/", 1)[-1] for p in files.list_files(self.spark, self.folder, ".json"))
        return max((int(n[:-5]) for n in names if n[:-5].isdigit()), default=0)

    def read(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._file(version)))

    def publish(self, version: int, content: dict) -> bool:
        """Publish ``version``, unless another writer has; returns whether it did."""
        return files.create_once(self.spark, self._file(version), json.dumps(content, sort_keys=True))

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
