"""Crash-safe file replacement that neither loses nor duplicates data when interrupted."""

import json
import uuid
from collections.abc import Iterable, Mapping

from ordermill.storage.files import Folder

_SWAPS, _PLAN, _DONE = "_swaps", "_PLAN", "_DONE"


class Swap:
    """A file replacement that records its moves in a write-ahead log before applying them.

    New files are written to `staged`. Old files are never deleted: they are archived in
    `_swaps/<id>/retired`, where an operator can restore them until the storage system's retention
    policy removes them.
    """

    def __init__(self, root: Folder):
        complete_pending_swaps(root)
        self.id = uuid.uuid4().hex
        self._root, self._name = root, f"{_SWAPS}/{self.id}"
        self.staged = root / f"{self._name}/staged"

    def commit(self, to_archive: Iterable[str], to_publish: Mapping[str, str]) -> None:
        """Archive `to_archive`, then move each staged path in `to_publish` to its target path.

        Paths to archive and target paths are relative to the root.
        """
        moves = [(path, f"{self._name}/retired/{path}") for path in to_archive]
        moves += [
            (f"{self._name}/staged/{staged}", path)
            for staged, path in to_publish.items()
        ]
        (self._root / f"{self._name}/{_PLAN}").write_text(json.dumps(moves))
        complete_pending_swaps(self._root)


def complete_pending_swaps(root: Folder) -> bool:
    """Apply the remaining moves of all pending swaps, and return whether any swap was pending."""
    plan_paths = root.find(f"{_SWAPS}/*/{_PLAN}")
    for plan_path in plan_paths:
        for source, target in json.loads((root / plan_path).read_text()):
            if not (destination := root / target).exists():
                (root / source).move_to(destination)
        (root / plan_path).move_to(root / plan_path.replace(_PLAN, _DONE))
    return bool(plan_paths)
