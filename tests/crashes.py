"""Fault injection helpers that simulate a process crash at a chosen write."""

from contextlib import contextmanager
from unittest.mock import patch

from tallyhouse.storage import files


class SimulatedCrash(Exception):
    pass


@contextmanager
def crashing_at(step):
    """Raise on the ``step``-th marker file write (1-based), leaving that file empty.

    Every table write ends with a marker, so varying ``step`` covers all states between writes.
    """
    original_write_json = files.write_json
    written_paths = []

    def write_or_crash(spark, path, content):
        written_paths.append(path)
        if len(written_paths) == step:
            fs, hadoop_path = files.locate(spark, path)
            fs.create(hadoop_path, True).close()
            raise SimulatedCrash(path)
        original_write_json(spark, path, content)

    with patch.object(files, "write_json", write_or_crash):
        yield


def crash_after(target, method_name):
    """Patch a method to run normally and then raise ``SimulatedCrash``."""
    original_method = getattr(target, method_name)

    def call_and_crash(*args, **kwargs):
        original_method(*args, **kwargs)
        raise SimulatedCrash(method_name)

    return patch.object(target, method_name, call_and_crash)
