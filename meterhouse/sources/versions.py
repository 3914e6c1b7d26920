"""Versioned JSON manifests. The latest one defines a dataset's current contents."""

import json
from bisect import bisect_left

from meterhouse.files import Location


class ConcurrentWriteError(RuntimeError):
    """Another job changed the dataset after this one opened it."""


def get_latest_version_number(dataset: Location) -> int:
    """Return the latest version number, or 0. Versions have no gaps, so exponential search works."""
    upper_bound = 1
    while _version_path(dataset, upper_bound).exists():
        upper_bound *= 2
    first_missing = bisect_left(
        range(upper_bound),
        True,
        upper_bound // 2 + 1,
        key=lambda version: not _version_path(dataset, version).exists(),
    )
    return first_missing - 1


def read_version(dataset: Location, version: int) -> dict:
    return json.loads(_version_path(dataset, version).read_text())


def write_version(dataset: Location, version: int, manifest: dict) -> None:
    """Atomically commit a manifest, failing if another job has already written this version."""
    try:
        _version_path(dataset, version).create_text(json.dumps(manifest))
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"{dataset.path} changed while this job ran"
        ) from error


def _version_path(dataset: Location, version: int) -> Location:
    return dataset / "_versions" / f"{version:010}.json"
