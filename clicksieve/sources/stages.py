"""Resumable pipeline stages that are skipped when their outputs are up to date."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from clicksieve.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline step with its input paths, output paths and the options that affect its result.

    Path fingerprints and options are saved to a state file when the action completes. A partial
    output, a corrupt state file, changed options or an updated input invalidates the stage.
    """

    name: str
    action: Callable[[], object]
    inputs: Sequence[str]
    outputs: Sequence[str]
    options: Mapping[str, object] = field(default_factory=dict)

    def run(self, spark: SparkSession, output_dir: str) -> None:
        """Run the action and write the state file to mark it as finished."""
        self.action()
        files.write_json(spark, self._record_path(output_dir), self._state(spark))

    def is_finished(self, spark: SparkSession, output_dir: str) -> bool:
        """Return whether the inputs, outputs and options match the last successful run."""
        state_path = self._record_path(output_dir)
        if not files.exists(spark, state_path):
            return False
        try:
            return files.read_json(spark, state_path) == self._state(spark)
        except json.JSONDecodeError:
            return False

    def _record_path(self, output_dir: str) -> str:
        return f"{output_dir}/stages/{self.name}.json"

    def _state(self, spark: SparkSession) -> dict[str, str | None]:
        state = {
            path: files.fingerprint(spark, path)
            for path in (*self.inputs, *self.outputs)
        }
        return state | {"options": json.dumps(self.options, sort_keys=True)}


def run_stages(
    spark: SparkSession, output_dir: str, stages: Iterable[Stage]
) -> list[str]:
    """Run the unfinished stages in order and return their names."""
    executed = []
    for stage in stages:
        if stage.is_finished(spark, output_dir):
            log.info("reusing the finished stage %s", stage.name)
        else:
            stage.run(spark, output_dir)
            executed.append(stage.name)
    return executed
