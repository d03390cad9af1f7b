"""Outputs that readers see change all at once.

A job writes its tables and documents into a slot that nobody reads, then publishes a release: one small
file that lists them.  Readers follow the newest release, so a job that stops at any point leaves them
the earlier outputs, whole, and its next run starts over in the same slot.  There are two slots, which
take turns: the outputs of the release before the current one stay until the next run.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesflow.session import list_files
from salesflow.sinks.files import write_json_document


@dataclass(frozen=True)
class Release:
    """A release in the making: write its outputs under ``folder``, then ``publish`` it."""

    root: str
    number: int

    @property
    def slot(self) -> str:
        return f"slot={self.number % 2}"

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.slot}"

    def publish(self, spark: SparkSession, names: list[str]) -> None:
        """Show readers the named outputs, which are complete under ``folder``, in place of all earlier ones."""
        listed = {"number": self.number, "outputs": {name: f"{self.slot}/{name}" for name in names}}
        draft = write_json_document(spark, listed, f"{self.root}/_drafts/{uuid.uuid4().hex}.json")
        path, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (draft, f"{self.root}/releases/{self.number:08d}.json"))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(target.getParent())
        if not files.rename(path, target):
            raise RuntimeError(f"another job has published release {self.number} of {self.root}")


def _newest(spark: SparkSession, root: str) -> int:
    return max((int(name[:-5]) for name, _, _ in list_files(spark, f"{root}/releases") or [] if name.endswith(".json")), default=0)


def next_release(spark: SparkSession, root: str) -> Release:
    root = root.rstrip("/")
    return Release(root, _newest(spark, root) + 1)


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """Paths of the current outputs by name; none before the first release."""
    root = root.rstrip("/")
    number = _newest(spark, root)
    if not number:
        return {}
    text = "\n".join(row.value for row in spark.read.text(f"{root}/releases/{number:08d}.json").collect())
    return {name: f"{root}/{path}" for name, path in json.loads(text)["outputs"].items()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table."""
    outputs = published(spark, root)
    if name not in outputs:
        raise KeyError(f"{root} has no output {name!r}; it has {sorted(outputs)}")
    return spark.read.parquet(outputs[name])
