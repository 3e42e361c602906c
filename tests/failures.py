"""Fault injection helpers that make a job fail at a chosen write."""

from unittest import mock

from kerbflow.sources.pointer import MANIFEST_FILE
from kerbflow.support import files


class Crash(Exception):
    """Simulates a crash of the whole application."""


def crash_before_commit(output_dir: str):
    """Return a context manager that fails table or export commits after data files are written."""
    original_replace_text = files.replace_text

    def failing_replace_text(spark, path: str, text: str) -> None:
        if path == f"{output_dir}/{MANIFEST_FILE}":
            raise Crash(path)
        original_replace_text(spark, path, text)

    return mock.patch.object(files, "replace_text", failing_replace_text)
