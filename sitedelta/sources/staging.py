"""Staged overwrites that keep the previous outputs readable if a job fails midway.

New outputs are written to a hidden staging folder next to the old ones and renamed into place once
all are complete. During a multi-output commit, a manifest in ``_switching`` redirects readers to
the previous outputs, so a failure between renames never exposes a partial commit. Nothing is
deleted: replaced outputs are archived in ``_replaced/<name>/<time>`` for a retention job to remove.
Renames are atomic on local disks and HDFS. On an object store they are copies, so publish releases
there instead.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from sitedelta.sources import files


@contextmanager
def replacing_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and atomically commit its entries to ``folder`` on success.

    Existing entries with the same name are replaced. Each name must have only one writer at a time.
    """
    with files.TempFolder(spark, folder, "_staging") as staging_folder:
        yield staging_folder
        _commit_staged_outputs(spark, staging_folder, folder)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the write location for a single output that ends up at ``path`` on success."""
    folder, name = _split_path(path)
    prior_write_paths = path, f"{folder}/_outgoing/{name}", f"{folder}/_switching"
    if not any(files.exists(spark, candidate) for candidate in prior_write_paths):
        yield path
        return
    with replacing_in(spark, folder) as staging_folder:
        yield f"{staging_folder}/{name}"


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the location of its previous output if a commit is incomplete."""
    folder, name = _split_path(path)
    backup_path = f"{folder}/_outgoing/{name}"
    existed = [
        manifest[name]
        for manifest in _read_pending_manifests(spark, folder).values()
        if name in manifest
    ]
    if not existed and files.exists(spark, path):
        return path
    return backup_path if not all(existed) or files.exists(spark, backup_path) else path


def rollback_incomplete_commits(
    spark: SparkSession, folder: str, output_names: Collection[str] | None = None
) -> list[str]:
    """Roll back interrupted commits, for readers that are not manifest-aware.

    Returns the names of the affected outputs. If ``output_names`` is given, only commits involving
    those outputs are rolled back; otherwise, no job may be writing to the folder. The rollback is
    safe to retry if interrupted.
    """
    rolled_back = []
    for manifest_name, manifest in _read_pending_manifests(spark, folder).items():
        if output_names is None or manifest.keys() & output_names:
            for name, existed in manifest.items():
                _restore_output(spark, folder, name, existed)
            _archive_manifest(spark, folder, manifest_name)
            rolled_back += manifest
    if output_names is None:
        for name in _list_displaced_outputs(spark, folder):
            _restore_output(spark, folder, name, existed=True)
            rolled_back.append(name)
    return rolled_back


def require_committed(spark: SparkSession, table_path: str) -> str:
    """Return ``table_path``, or raise ``ValueError`` if the table has an incomplete commit."""
    if _read_pending_manifests(spark, table_path) or _list_displaced_outputs(
        spark, table_path
    ):
        raise ValueError(
            f"Parts of {table_path} are half replaced; load them again or run recover"
        )
    return table_path


def _list_displaced_outputs(spark: SparkSession, folder: str) -> list[str]:
    """List outputs that were moved to ``_outgoing`` but have no replacement in place."""
    backup_names = files.list_names(spark, f"{folder}/_outgoing")
    return [
        name for name in backup_names if not files.exists(spark, f"{folder}/{name}")
    ]


def _split_path(path: str) -> tuple[str, str]:
    folder, name = posixpath.split(path.rstrip("/"))
    return folder or ".", name


def _utc_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def _read_pending_manifests(
    spark: SparkSession, folder: str
) -> dict[str, dict[str, bool]]:
    """Read each pending commit's manifest, which maps outputs to whether they already existed."""
    manifest_folder = f"{folder}/_switching"
    names = (
        name
        for name in files.list_names(spark, manifest_folder)
        if name.endswith(".json")
    )
    return {
        name: json.loads(files.read_text(spark, f"{manifest_folder}/{name}"))
        for name in names
    }


def _archive_manifest(spark: SparkSession, folder: str, name: str) -> None:
    files.rename(
        spark, f"{folder}/_switching/{name}", f"{folder}/_replaced/_notes/{name}"
    )


@contextmanager
def _commit_transaction(
    spark: SparkSession, folder: str, names: list[str]
) -> Iterator[None]:
    """Wrap the block's renames in a transaction that commits when its manifest is archived."""
    manifest_name = f"{_utc_timestamp()}-{uuid.uuid4().hex[:8]}.json"
    manifest = {
        name: files.exists(spark, resolve_committed_path(spark, f"{folder}/{name}"))
        for name in names
    }
    files.create_text(
        spark, f"{folder}/_switching/{manifest_name}", json.dumps(manifest)
    )
    try:
        yield
        _archive_manifest(spark, folder, manifest_name)
    except BaseException:
        rollback_incomplete_commits(spark, folder, names)
        raise


def _restore_output(spark: SparkSession, folder: str, name: str, existed: bool) -> None:
    current_path = f"{folder}/{name}"
    backup_path = f"{folder}/_outgoing/{name}"
    has_backup = files.exists(spark, backup_path)
    if (has_backup or not existed) and files.exists(spark, current_path):
        files.rename(
            spark, current_path, f"{folder}/_replaced/_undone/{name}/{_utc_timestamp()}"
        )
    if has_backup:
        files.rename(spark, backup_path, current_path)


def _archive_replaced_outputs(
    spark: SparkSession, folder: str, names: list[str]
) -> None:
    for name in set(names).intersection(files.list_names(spark, f"{folder}/_outgoing")):
        files.rename(
            spark,
            f"{folder}/_outgoing/{name}",
            f"{folder}/_replaced/{name}/{_utc_timestamp()}",
        )


def _commit_staged_outputs(
    spark: SparkSession, staging_folder: str, folder: str
) -> None:
    names = files.list_names(spark, staging_folder)
    rollback_incomplete_commits(spark, folder, names)
    existing_names = [name for name in names if files.exists(spark, f"{folder}/{name}")]
    _archive_replaced_outputs(spark, folder, existing_names)
    with _commit_transaction(spark, folder, names) if len(names) > 1 else nullcontext():
        for name in names:
            if name in existing_names:
                files.rename(spark, f"{folder}/{name}", f"{folder}/_outgoing/{name}")
            files.rename(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
    _archive_replaced_outputs(spark, folder, names)
