"""Commit all outputs of a run atomically, without renaming folders.

A *manifest-managed* folder stores each run's data in `_runs/<run>/`. Numbered JSON files in `_manifests/` map each
output to its current version, and the latest valid manifest is authoritative. Writing that small file is the commit,
so a run that fails at any point leaves either all of the previous outputs current, or all of its own.

A run may span several folders. The secondary folders' manifests are written first, and become valid only once the
first (primary) folder's manifest records the same run. That file is therefore the single commit point for all of them.

In unmanaged folders an output is replaced by two renames, between which its path does not exist. A marker written
beforehand points to the fully written successor, and readers follow it for as long as the path is missing.
"""

import json
import time
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillwise.errors import CommitConflictError
from tillwise.session import exists, resolve_hadoop_path

RUNS_DIR = "_runs"
MANIFESTS_DIR = "_manifests"
SUPERSEDED_DIR = "_superseded"
# Tombstone path that a manifest records for a withdrawn output. Nothing is ever written there.
WITHDRAWN_PATH = f"{RUNS_DIR}/withdrawn"


def unique_stamp() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


@dataclass
class Snapshot:
    """A folder's `outputs` as of its latest valid manifest, plus any uncommitted changes."""

    spark: SparkSession
    root: str
    last_number: int
    outputs: dict[str, str]
    run: str = field(default_factory=unique_stamp, compare=False)
    changed: set[str] = field(default_factory=set)
    _drafts: Counter = field(default_factory=Counter)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Snapshot":
        file_system, manifests_dir = resolve_hadoop_path(
            spark, f"{root}/{MANIFESTS_DIR}"
        )
        files = (
            file_system.listStatus(manifests_dir)
            if file_system.exists(manifests_dir)
            else ()
        )
        names = (file.getPath().getName().removesuffix(".json") for file in files)
        versions = sorted((int(name) for name in names if name.isdigit()), reverse=True)
        manifests = (
            _read_json(spark, _manifest_path(root, version)) for version in versions
        )
        outputs = next(
            (
                manifest["outputs"]
                for manifest in manifests
                if _is_valid(spark, manifest)
            ),
            {},
        )
        return cls(spark, root, max(versions, default=0), outputs)

    @property
    def next_manifest(self) -> str:
        return _manifest_path(self.root, self.last_number + 1)

    def new_place(self, name: str) -> str:
        """Allocate an unused path for an output, relative to the root. A run may write an output more than once."""
        self._drafts[name] += 1
        return f"{RUNS_DIR}/{self.run}/{name}" + (
            f".{self._drafts[name]}" if self._drafts[name] > 1 else ""
        )

    def put(self, name: str, relative_path: str) -> None:
        self.outputs[name] = relative_path
        self.changed.add(name)

    def write_manifest(self, decided_by: str | None = None) -> None:
        if exists(self.spark, self.next_manifest):
            raise CommitConflictError(
                f"another run has committed to {self.root} since this one began"
            )
        manifest = {"run": self.run, "decided_by": decided_by, "outputs": self.outputs}
        _write_json(self.spark, self.next_manifest, manifest, overwrite=False)
        self.last_number += 1

    def discard(self) -> None:
        file_system, run_dir = resolve_hadoop_path(
            self.spark, f"{self.root}/{RUNS_DIR}/{self.run}"
        )
        file_system.delete(run_dir, True)


_open_snapshots: ContextVar[Mapping[str, Snapshot]] = ContextVar("open_snapshots")


@contextmanager
def transaction(spark: SparkSession, *folders: str) -> Iterator[list[Snapshot]]:
    """Take a consistent snapshot of the folders, and commit the block's writes if it succeeds.

    Yields the snapshots that it opened. A folder already open in an enclosing transaction stays in that transaction.
    """
    outer_snapshots = _open_snapshots.get({})
    roots = [
        root
        for root in dict.fromkeys(_qualify_path(spark, folder) for folder in folders)
        if root not in outer_snapshots
    ]
    snapshots = [Snapshot.read(spark, root) for root in roots]
    # Re-read until stable, in case another run committed between the reads of two folders.
    while len(roots) > 1 and snapshots != (
        latest_snapshots := [Snapshot.read(spark, root) for root in roots]
    ):
        snapshots = latest_snapshots
    run_id = unique_stamp()
    for snapshot in snapshots:
        snapshot.run = run_id
    token = _open_snapshots.set({**outer_snapshots, **dict(zip(roots, snapshots))})
    try:
        yield snapshots
    except Exception:
        for snapshot in snapshots:
            snapshot.discard()
        raise
    finally:
        _open_snapshots.reset(token)
    _commit([snapshot for snapshot in snapshots if snapshot.changed])


def get_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """Return the folder's snapshot from the open transaction, else its last committed one, or None if it is unmanaged."""
    if root in _open_snapshots.get({}):
        return _open_snapshots.get()[root]
    committed = Snapshot.read(spark, root)
    return committed if committed.last_number else None


def split(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """Split a path into its qualified parent, as `get_snapshot` expects, and its name.

    The parent of a file system root is None.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    parent = hadoop_path.getParent()
    return parent and parent.toString().rstrip("/"), hadoop_path.getName()


def current(spark: SparkSession, path: str) -> str:
    """Resolve an output, or a section of one, to its current version. A path with no redirect is returned unchanged."""
    root, suffix = str(path), ""
    for _ in range(2):
        root, name = split(spark, f"{root}/")
        if root is None:
            break
        if (snapshot := get_snapshot(spark, root)) and name in snapshot.outputs:
            return f"{root}/{snapshot.outputs[name]}{suffix}"
        if successor := _find_unpromoted_successor(spark, root, name):
            return f"{successor}{suffix}"
        suffix = f"/{name}"
    return str(path)


def record_successor(spark: SparkSession, path: str, successor: str | None) -> None:
    """Record the sibling folder to read while an unmanaged output's path is missing. A new output needs no marker."""
    root, name = split(spark, path)
    if exists(spark, path) or (
        successor is None and _find_unpromoted_successor(spark, root, name)
    ):
        _write_json(
            spark,
            _successor_marker_path(root, name),
            {"successor": successor},
            overwrite=True,
        )


def _find_unpromoted_successor(spark: SparkSession, root: str, name: str) -> str | None:
    """Return the fully written successor of a missing output, if it has not yet been renamed into place."""
    if exists(spark, f"{root}/{name}"):
        return None
    successor = _read_json(spark, _successor_marker_path(root, name)).get("successor")
    return (
        f"{root}/{successor}"
        if successor and exists(spark, f"{root}/{successor}")
        else None
    )


def _successor_marker_path(root: str, name: str) -> str:
    return f"{root}/{SUPERSEDED_DIR}/_{name}.json"


def _commit(snapshots: list[Snapshot]) -> None:
    """Commit the snapshots atomically, using the first one's manifest as the commit point.

    Each secondary folder then gets a self-contained manifest, so that it can later be moved or copied independently.
    """
    for secondary in snapshots[1:]:
        secondary.write_manifest(decided_by=snapshots[0].next_manifest)
    for snapshot in snapshots:
        snapshot.write_manifest()


def _qualify_path(spark: SparkSession, folder: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, str(folder))
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/{MANIFESTS_DIR}/{version:08}.json"


def _write_json(spark: SparkSession, path: str, content: dict, overwrite: bool) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, overwrite)
    try:
        stream.write(json.dumps(content, indent=2, sort_keys=True).encode())
    finally:
        stream.close()


def _read_json(spark: SparkSession, path: str) -> dict:
    """Parse a JSON file, returning an empty dict if it is missing or was truncated by an interrupted write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def _is_valid(spark: SparkSession, manifest: dict) -> bool:
    if manifest.get("decided_by"):
        return _read_json(spark, manifest["decided_by"]).get("run") == manifest["run"]
    return bool(manifest)
