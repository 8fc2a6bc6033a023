"""Writing and range-reading files on shared storage from within tasks.

Folders are full URIs: to Arrow, a bare path would mean the executor's own disk.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    # Arrow knows the S3 protocol under its plain name only.
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class MemberFile:
    """A file of members that can be read one by one.

    It is written under a hidden name and then named after its content. A task that is retried or runs twice
    therefore never leaves a partial file in sight, nor overwrites one with other bytes.
    """

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, member: bytes) -> dict[str, int]:
        """Add a member, and return its ``offset`` and ``length``."""
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return {"offset": self.size - len(member), "length": len(member)}

    def publish(self, prefix: str, suffix: str) -> str:
        """Close the file, and return its final name."""
        self._stream.close()
        name = f"{prefix}-{self._digest.hexdigest()[:32]}{suffix}"
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


def read_ranges(
    folder: str, places: Iterable[Mapping]
) -> Iterator[tuple[Mapping, bytes]]:
    """Each place with the bytes at its ``filename``, ``offset`` and ``length``. Adjacent places share an open file."""
    system, path = _resolve_filesystem(folder)
    for name, in_file in groupby(places, itemgetter("filename")):
        with system.open_input_file(f"{path}/{name}") as file:
            for place in in_file:
                yield place, file.read_at(place["length"], place["offset"])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of a task, of which only a few are Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()
