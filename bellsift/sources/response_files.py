"""Executor-side reads of saved responses and their capture logs, and a streaming source for the feed.

Spark's built-in file sources skip empty files, list every file on the driver, and can't resume partway through
a growing log. These files are therefore read with pyarrow, from any file system it supports. This module is
pickled by value, so executors don't need bellsift installed.
"""

import json
import os
import posixpath
import sys
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LOG_SUFFIX = ".jsonl"
CONTENT_SCHEMA = "entry string, content binary"
# A log split of this size references a few hundred responses.
LOG_BYTES_PER_TASK = 64 << 10
_BATCH_BYTES = 16 << 20
_TAIL_BYTES = 4 << 10

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ResponseFolder:
    """A folder of saved responses. Paths are relative to it, and listings skip names starting with `.` or `_`."""

    def __init__(self, location: str) -> None:
        uri = (
            location.replace("s3a://", "s3://", 1)
            if ":/" in location
            else os.path.abspath(location)
        )
        self._files, root = fs.FileSystem.from_uri(uri)
        self._root = f"{root.rstrip('/')}/"

    def children(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """Yield the path and size of each child of a folder. The size is None for subfolders."""
        for child in self._files.get_file_info(
            fs.FileSelector((self._root + folder).rstrip("/"))
        ):
            if not child.base_name.startswith((".", "_")):
                yield posixpath.join(folder, child.base_name), child.size

    def content(self, path: str) -> bytes:
        """Read an entire file as bytes. The path must be inside the folder."""
        if ".." in path.split("/"):
            raise FileNotFoundError(
                f"{path} lies outside the folder of saved responses"
            )
        with self._files.open_input_stream(self._root + path, compression=None) as file:
            return file.read()

    def lines(self, log: str, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
        """Yield the byte offset and content of each log line that begins in the byte range [start, stop)."""
        with BufferedReader(
            self._files.open_input_file(self._root + log), LOG_BYTES_PER_TASK
        ) as file:
            position = start and file.seek(start - 1) + len(file.readline())
            while position < stop and (line := file.readline()):
                yield position, line
                position += len(line)

    def list_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map each folder `path` to the `path` and `size` of its children."""
        for batch in batches:
            for folder in batch["path"].to_pylist():
                if children := list(self.children(folder)):
                    yield pa.record_batch(
                        list(zip(*children)),
                        pa.schema({"path": pa.string(), "size": pa.int64()}),
                    )

    def read_logs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each (`log`, `start`, `stop`) split to the `log`, `position` and `entry` of its non-blank lines."""
        for batch in batches:
            for split in batch.to_pylist():
                if entries := [
                    (split["log"], position, _decode_line(line))
                    for position, line in self.lines(**split)
                    if line.strip()
                ]:
                    yield pa.record_batch(
                        list(zip(*entries)), ["log", "position", "entry"]
                    )

    def read_files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (`entry`, `path`) rows to (`entry`, `content`) rows. A null path yields null content."""
        return self.with_content(
            (row["entry"], row["path"])
            for batch in batches
            for row in batch.to_pylist()
        )

    def with_content(
        self, captures: Iterator[tuple[str, str | None]]
    ) -> Iterator[pa.RecordBatch]:
        """Read each entry's file and yield (`entry`, `content`) rows in size-bounded batches."""
        schema = pa.schema({"entry": pa.string(), "content": pa.binary()})
        rows = []
        batch_bytes = 0
        for entry, path in captures:
            rows.append(
                {
                    "entry": entry,
                    "content": None if path is None else self.content(path),
                }
            )
            batch_bytes += len(entry) + len(rows[-1]["content"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _decode_line(line: bytes) -> str:
    return line.decode(errors="replace").strip()


def _parse_log_entry(line: bytes) -> dict:
    try:
        fields = json.loads(line)
    except ValueError:
        return {}
    return fields if isinstance(fields, dict) else {}


class FeedDataSource(DataSource):
    """Streaming source for saved feed responses. The offset tracks the latest cursor of each drain.

    Each drain corresponds to one capture log. Retries and refetches reuse cursors, so the offset also stores
    the byte range of the cursor's log line. The `logBytesPerTask` option controls partition size.
    """

    @classmethod
    def name(cls) -> str:
        return "saved_feed"

    def schema(self) -> str:
        return CONTENT_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        task_bytes = int(self.options.get("logBytesPerTask", LOG_BYTES_PER_TASK))
        return FeedStreamReader(ResponseFolder(self.options["path"]), task_bytes)


class FeedStreamReader(DataSourceStreamReader):
    """Stream reader for capture logs.

    The driver only lists the folder and reads the last line of each log that has grown. Executors read the rest.
    """

    def __init__(self, folder: ResponseFolder, task_bytes: int) -> None:
        self.folder = folder
        self.task_bytes = task_bytes
        self._latest: dict[str, dict] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        offsets = {
            log: (
                self._latest[log]
                if self._latest.get(log, {}).get("end") == size
                else self._last_line(log, size)
            )
            for log, size in sorted(self._logs(""))
        }
        self._latest = {log: offset for log, offset in offsets.items() if offset}
        return self._latest

    def _logs(self, folder: str) -> Iterator[tuple[str, int]]:
        for path, size in self.folder.children(folder):
            if size is None:
                yield from self._logs(path)
            elif path.endswith(LOG_SUFFIX):
                yield path, size

    def _last_line(self, log: str, size: int) -> dict | None:
        """Return the offset of a log's last complete line. A line with no trailing newline is still being written."""
        for stop in range(size, 0, -_TAIL_BYTES):
            for start, line in reversed(
                list(self.folder.lines(log, max(stop - _TAIL_BYTES, 0), stop))
            ):
                if line.endswith(b"\n"):
                    return _place(start, line)
        return None

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Plan partitions of roughly equal size by splitting large log ranges and combining small ones."""
        splits_by_task, assigned_bytes = {0: []}, 0
        for log, end_offset in end.items():
            resume_offset = start.get(log)
            start_byte = resume_offset["end"] if resume_offset else 0
            if end_offset != resume_offset and end_offset["end"] <= start_byte:
                raise ValueError(
                    f"{log} was rewritten: it no longer goes on from the cursor {resume_offset['cursor']}"
                )
            for split_start in range(start_byte, end_offset["end"], self.task_bytes):
                split_stop = min(split_start + self.task_bytes, end_offset["end"])
                splits_by_task.setdefault(assigned_bytes // self.task_bytes, []).append(
                    (log, split_start, split_stop, resume_offset)
                )
                assigned_bytes = assigned_bytes + split_stop - split_start
                resume_offset = None
        return [InputPartition(splits) for splits in splits_by_task.values()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.folder.with_content(
            capture for split in partition.value for capture in self._captures(*split)
        )

    def _captures(
        self, log: str, start: int, stop: int, resume_offset: dict | None
    ) -> Iterator[tuple[str, str | None]]:
        """Yield the feed entries and file paths in a log split. Raise if the log no longer matches `resume_offset`."""
        if resume_offset and [resume_offset] != [
            _place(*line)
            for line in self.folder.lines(log, resume_offset["start"], start)
        ]:
            raise ValueError(
                f"{log} was rewritten: it no longer goes on from the cursor {resume_offset['cursor']}"
            )
        for _, line in self.folder.lines(log, start, stop):
            fields = _parse_log_entry(line)
            if fields.get("source") == "feed":
                file = fields.get("file")
                yield _decode_line(line), (
                    None
                    if file is None
                    else f"{log.removesuffix(posixpath.basename(log))}{file}"
                )


def _place(start: int, line: bytes) -> dict:
    return {
        "cursor": _parse_log_entry(line).get("cursor_sent"),
        "start": start,
        "end": start + len(line),
    }
