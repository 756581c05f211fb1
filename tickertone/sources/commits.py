"""Atomic, idempotent writes."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from tickertone.sources.files import Folder


@dataclass(frozen=True)
class Commits:
    """A log of commits stored as subfolders of `folder`, each named `<kind>=<number>_<load id>`.

    Each write goes to a hidden staging folder and is published by an atomic rename, so readers
    never see partial output. The load ID in the name lets a restarted job skip committed loads.
    Metadata files in `_log` index commits by number and load ID, which avoids directory listings.
    Concurrent writers to the same folder are not supported.
    """

    folder: Folder
    kind: str

    def has(self, load_id: str | None) -> bool:
        """Return whether `load_id` has been committed. Always False if it is None."""
        if load_id is None or not (latest := self.latest()):
            return False
        return parse_load_id(latest) == load_id or self._log.contains(f"id-{load_id}")

    def latest(self) -> Folder | None:
        return next(self.newest_first(), None)

    def count(self) -> int:
        """Return the next commit number. Interrupted commits can leave gaps in the sequence."""

        def is_unused(number: int) -> bool:
            return not self._log.contains(str(number))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )

    def newest_first(self, since: int = 0) -> Iterator[Folder]:
        """Yield the commits numbered `since` or higher, newest first."""
        for number in reversed(range(since, self.count())):
            if self.folder.contains(name := self._log.read_json(str(number))):
                yield self.folder / name

    @contextmanager
    def add(self, load_id: str | None = None) -> Iterator[Folder]:
        """Yield a staging folder and commit it if the block succeeds."""
        if load_id is not None and not re.fullmatch(r"[A-Za-z0-9._-]+", load_id):
            raise ValueError(
                f"a load id holds letters, digits, '.', '_' and '-', not {load_id!r}"
            )
        staging_id = uuid.uuid4().hex
        number = self.count()
        name = f"{self.kind}={number:09d}_{load_id or staging_id}"
        staging_dir = self.folder / "_staging" / staging_id
        yield staging_dir
        # A commit is only final after its rename, so its load ID is logged by the next commit.
        if previous := self.latest():
            self._log.remember(f"id-{parse_load_id(previous)}", lambda: previous.name)
        self._log.write_json(str(number), name)
        staging_dir.move_to(self.folder / name)

    @cached_property
    def _log(self) -> Folder:
        return self.folder / "_log" / self.kind


def parse_commit_number(commit: Folder) -> int:
    return int(commit.name.partition("=")[2].partition("_")[0])


def parse_load_id(commit: Folder) -> str:
    return commit.name.partition("_")[2]
