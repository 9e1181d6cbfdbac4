"""The snapshot that the totals jobs pass to their handlers, and two built-in handlers."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from receiptflow.operators.totals import with_snapshot_entry, render_snapshot_lines
from receiptflow.workspace import new_scratch_path


@dataclass(frozen=True)
class Snapshot:
    """Totals for all known stores, available as a DataFrame or a single JSON array.

    Evaluation is lazy: nothing is computed until the handler requests it.
    """

    totals: DataFrame

    def json(self) -> str:
        """Return the indented JSON array, or an empty string if there are no stores."""
        return "".join(self.json_pieces())

    def json_pieces(self) -> Iterator[str]:
        """Yield the JSON array in chunks, holding one partition on the driver at a time."""
        entries = with_snapshot_entry(self.totals).orderBy("store_id").toLocalIterator()
        count = 0
        for count, row in enumerate(entries, start=1):
            yield ("[\n" if count == 1 else ",\n") + row.entry
        if count:
            yield "\n]"

    def write_json(self, path: str) -> None:
        """Write the JSON array to a new folder. The write is distributed, so it scales to any size.

        Concatenate the output text files in filename order to get the full array.
        """
        render_snapshot_lines(self.totals).write.text(path)


SnapshotHandler = Callable[[Snapshot], None]


def print_snapshot(snapshot: Snapshot) -> None:
    """Print the JSON array, or nothing if there are no stores. This is the default handler."""
    chunk = None
    for chunk in snapshot.json_pieces():
        sys.stdout.write(chunk)
    if chunk:
        print(flush=True)


class SnapshotRecorder:
    """A handler that writes each snapshot's JSON array to the shared scratch folder.

    ``totals`` and ``document_path`` hold the latest snapshot's totals and output folder.
    """

    def __init__(self):
        self.totals: DataFrame | None = None
        self.document_path: str | None = None

    def __call__(self, snapshot: Snapshot) -> None:
        path = new_scratch_path(snapshot.totals.sparkSession, "snapshot-json")
        snapshot.write_json(path)
        self.totals, self.document_path = snapshot.totals, path
