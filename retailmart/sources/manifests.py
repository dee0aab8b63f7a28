"""Versioned JSON manifests that list the data directories in each version of a published dataset."""

import json

from py4j.protocol import Py4JJavaError

from retailmart.sources.files import Location

# Pointer file holding a recent version number, so readers can avoid listing all versions.
_LATEST_POINTER_NAME = "newest"


def get_manifest_location(root: Location, version: int) -> Location:
    """Return the location of the manifest for the given version."""
    return root / f"versions/{version:010d}.json"


def read_manifest(root: Location, version: int) -> dict:
    """Read the manifest for the given version. Version 0 (before the first write) is empty."""
    return (
        json.loads(get_manifest_location(root, version).read_text()) if version else {}
    )


def read_latest_manifest(root: Location) -> dict:
    """Return the manifest with the highest ``version``, or an empty dict if there is none."""
    try:
        version = int((root / _LATEST_POINTER_NAME).read_text())
    except (Py4JJavaError, ValueError):
        # The pointer is missing or being overwritten, so fall back to listing the versions.
        names = [name for name in (root / "versions").names() if name.endswith(".json")]
        version = int(names[-1].removesuffix(".json")) if names else 0
    while get_manifest_location(root, version + 1).exists():
        version += 1
    return read_manifest(root, version)


def commit_manifest(root: Location, manifest: dict) -> None:
    """Commit a new version. Raises ``FileExistsError`` if another writer committed it first."""
    get_manifest_location(root, manifest["version"]).create_text(json.dumps(manifest))
    (root / _LATEST_POINTER_NAME).overwrite_text(str(manifest["version"]))
