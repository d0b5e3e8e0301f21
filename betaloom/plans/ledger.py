"""Persistent workflow run state, used to resume an interrupted run."""

import json
import logging
from collections.abc import Callable, Mapping
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from betaloom.errors import BetaloomError, WorkflowError
from betaloom.filesystem import Location
from betaloom.sinks.versions import Change, new_name, tables_from_json
from betaloom.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUN_FILE = "run.json"


class StageLedger:
    """Checkpoints a run in a numbered folder: its options, and each finished stage's outcome and written layers.

    The layers make up the run's ``change``. A resumed run restores them, even while they are hidden from other readers.
    """

    def __init__(
        self, warehouse: Warehouse, options: Mapping[str, object], resume: bool
    ):
        versions = warehouse.versions
        options_json = json.dumps(options)
        last_run = max(map(int, warehouse.runs.matches("[0-9]*")), default=0)

        def get_run_folder(run_number: int) -> Location:
            return warehouse.runs / f"{run_number:06}"

        def read_metadata(path: Location) -> dict:
            return json.loads((path / _RUN_FILE).read_text())

        if resume and last_run:
            matching_runs = (
                path
                for path in map(get_run_folder, range(last_run, 0, -1))
                if read_metadata(path)["options"] == options_json
            )
            if (run_folder := next(matching_runs, None)) is None:
                raise WorkflowError(
                    f"The run to resume had other options: {read_metadata(get_run_folder(last_run))['options']}"
                )
        else:
            metadata_json = json.dumps(
                {
                    "options": options_json,
                    "change": new_name(),
                    "base": versions.latest().number,
                }
            )
            run_folder = next(
                path
                for path in map(get_run_folder, count(last_run + 1))
                if path.create_once(_RUN_FILE, metadata_json)
            )
        self.folder = run_folder
        metadata = read_metadata(run_folder)
        self.change = Change(
            versions, versions.read(metadata["base"]), metadata["change"]
        )
        for name in self.folder.matches("*.layers"):
            if self.has_ended(name.removesuffix(".layers")):
                self.change.added |= tables_from_json(
                    json.loads((self.folder / name).read_text())
                )

    def outcome(self, stage: str) -> str:
        """Return ``done``, ``skipped``, ``failed: <reason>``, or an empty string if the stage has not finished."""
        return (self.folder / stage).read_text()

    def has_ended(self, stage: str) -> bool:
        return self.outcome(stage) in ("done", "skipped")

    def run(self, stage: str, action: Callable[[], object], skip: bool = False) -> None:
        """Run a stage unless it is already done or skipped. If it raises, roll back the layers it added."""
        if self.has_ended(stage):
            return
        if not skip:
            previous_layers = dict(self.change.added)
            try:
                action()
            except Exception:
                self.change.added = previous_layers
                raise
            written_layers = {
                table: layers
                for table, layers in self.change.added.items()
                if layers != previous_layers.get(table)
            }
            (self.folder / f"{stage}.layers").write_text(json.dumps(written_layers))
        outcome = "skipped" if skip else "done"
        (self.folder / stage).write_text(outcome)
        log.info("Stage %s: %s", stage, outcome)

    def attempt(
        self, stage: str, action: Callable[[], object], skip: bool = False
    ) -> None:
        """Run an optional stage. Failures are recorded with their reason; interruptions are re-raised."""
        try:
            self.run(stage, action, skip)
        except InterruptedError:
            raise
        except (BetaloomError, OSError, Py4JJavaError, PySparkException) as error:
            reason = " ".join(str(error).strip().splitlines()[:2])
            (self.folder / stage).write_text(f"failed: {reason}")
            log.warning(
                "Stage %s failed, and the run goes on without it: %s", stage, reason
            )
