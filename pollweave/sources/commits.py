"""Commit log: versioned JSON files that record which folders make up a stored table."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping
from datetime import datetime, timezone
from itertools import count
from typing import Any

from pollweave.sources.files import Folder

Commit = dict[str, Any]


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def first_unused_number(used_numbers: Collection[int]) -> int:
    return next(number for number in count() if number not in used_numbers)


def last_commit(folder: Folder) -> Commit | None:
    """Return the latest commit, if any. Uses binary search, as streams write too many commits to list every batch."""

    def is_missing(version: int) -> bool:
        return not folder.exists(_commit_file_path(version))

    upper_bound = next(2**power for power in count() if is_missing(2**power))
    version = bisect_left(range(1, upper_bound), True, key=is_missing)
    return json.loads(folder.read_text(_commit_file_path(version))) if version else None


def write_commit(
    folder: Folder, previous: Commit | None, content: Mapping[str, Any]
) -> Commit:
    """Write ``content`` as the next version, with a timestamp. Fails if another writer committed after ``previous``."""
    version = previous["version"] + 1 if previous else 1
    commit = {
        "version": version,
        "committed_at": datetime.now(timezone.utc).isoformat(),
        **content,
    }
    folder.create_text(_commit_file_path(version), json.dumps(commit))
    return commit
