"""The manifest file that lists the current data folders of a table or export.

An overwrite deletes the old files first, and an append can fail partway through. Every change is
therefore written to a new folder and committed by atomically replacing the manifest. Data is never
renamed or deleted, so existing DataFrames stay valid and retried tasks can still read their input.
"""

import json
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from kerbflow.support import files

MANIFEST_FILE = "_current.json"


class Manifest(NamedTuple):
    """The current ``folders``, relative to the manifest, and the writer's input ``progress``."""

    folders: Sequence[str]
    progress: dict[str, Any]


def read_manifest(spark: SparkSession, path: str) -> Manifest | None:
    """Read the manifest in the folder ``path``, or return None if there is none."""
    manifest_path = f"{path}/{MANIFEST_FILE}"
    if not files.exists(spark, manifest_path):
        return None
    return Manifest(**json.loads(files.read_text(spark, manifest_path)))


def write_manifest(
    spark: SparkSession, path: str, folders: Sequence[str], **progress: Any
) -> None:
    """Atomically replace the manifest in ``path`` with the given folders and progress."""
    text = json.dumps(Manifest(folders, progress)._asdict(), indent=1)
    files.replace_text(spark, f"{path}/{MANIFEST_FILE}", text)


def list_partition_folders(
    spark: SparkSession, path: str, write_folder: str
) -> list[str]:
    """List the partition folders in ``path/write_folder``, relative to ``path``."""
    names = files.list_child_names(spark, f"{path}/{write_folder}")
    return [f"{write_folder}/{name}" for name in names if "=" in name]


def parse_partition_value(folder: str) -> str:
    """Return the partition value, as a string, of a folder such as ``request_date=2026-04-06``."""
    return folder.rpartition("=")[2]
