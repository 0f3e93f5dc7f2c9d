"""Response journals and coordination signals that workers write to shared storage during a load.

Workers access the folder through ``pyarrow.fs``, so it may be local or mounted, or on HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from recordlift.sinks.pacing import AdaptiveRate
from recordlift.storage import create_empty_table, exists

SEGMENT_BYTES = 1 << 17


def read_journal(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all responses journaled in ``folder`` so far. Workers may still be sending batches."""
    if not exists(spark, f"{folder}/answers"):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).json(f"{folder}/answers", recursiveFileLookup=True)


class AtomicFileStore:
    """Stores small files atomically, so readers never see a partial write."""

    def __init__(self, uri: str):
        self._store, self._root = fs.FileSystem.from_uri(uri)

    def write(self, name: str, text: str) -> None:
        folder = f"{self._root}/{name}".rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        self._store.create_dir(folder)
        with self._store.open_output_stream(temp_path) as file:
            file.write(text.encode())
        self._store.move(temp_path, f"{self._root}/{name}")

    def read(self, name: str) -> str | None:
        try:
            with self._store.open_input_stream(f"{self._root}/{name}") as file:
                return file.read().decode()
        except FileNotFoundError:
            return None

    def names(self, folder: str) -> list[str]:
        files = self._store.get_file_info(
            fs.FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        )
        return sorted(
            f"{folder}/{file.base_name}"
            for file in files
            if not file.base_name.startswith(".")
        )


class TaskJournal:
    """A JSON Lines journal of one task's responses, flushed every ``save_every`` responses.

    Object stores do not support appends, and one file per response would create too many small files, so each flush
    rewrites the current segment until it reaches ``SEGMENT_BYTES``.
    """

    def __init__(self, folder: AtomicFileStore, task_id: str, save_every: int):
        self._folder = folder
        self._task = f"answers/{task_id}"
        self._save_every = save_every
        self._inherited = folder.names(self._task)
        self._segment = len(self._inherited)
        self._text = ""
        self._unsaved = 0

    def inherited(self) -> Iterator[dict]:
        """Yield the responses saved by previous attempts of this task, in order."""
        for name in self._inherited:
            yield from map(json.loads, self._folder.read(name).splitlines())

    def note(self, responses: list[dict]) -> None:
        self._text += "".join(f"{json.dumps(response)}\n" for response in responses)
        self._unsaved += len(responses)
        if self._unsaved >= self._save_every:
            self.save()

    def save(self) -> None:
        if self._unsaved:
            self._folder.write(f"{self._task}/{self._segment:08d}.json", self._text)
            self._unsaved = 0
        if len(self._text) >= SEGMENT_BYTES:
            self._segment, self._text = self._segment + 1, ""


class SharedJobState:
    """One lane's view of the state shared by all lanes of a job: the current request rate and the halt flag."""

    def __init__(self, folder: AtomicFileStore, send_id: str, job_id: str):
        self._folder = folder
        self._name = (
            f"signals/{send_id}/{hashlib.sha256(str(job_id).encode()).hexdigest()}"
        )
        self._seen: str | None = None

    def is_halted(self) -> bool:
        return self._folder.read(f"{self._name}.halt") is not None

    def halt(self) -> None:
        self._folder.write(f"{self._name}.halt", "")

    def follow(self, rate: AdaptiveRate) -> None:
        """Apply any rate published by another lane since the last check."""
        published_rate = self._folder.read(f"{self._name}.rate")
        if published_rate not in (None, self._seen):
            self._seen = published_rate
            rate.adopt(int(published_rate.split()[0]))

    def announce(self, rate: AdaptiveRate) -> None:
        self._seen = f"{rate.rate} {time.time()}"
        self._folder.write(f"{self._name}.rate", self._seen)
