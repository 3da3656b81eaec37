"""Training checkpoints and their retention policy."""

import csv
import io
import json
import math
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import SparkSession

from fakesift.models.config import TrainingConfig
from fakesift.sources import storage


@dataclass(frozen=True)
class Checkpoint:
    """The state needed to run inference or resume training.

    ``history`` holds one record per completed epoch: its metrics and the ``slot`` it was saved to, if any.
    """

    config: TrainingConfig
    weights: np.ndarray | None = None
    history: tuple[dict, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Checkpoint":
        """Load the checkpoint saved at ``path``."""
        with np.load(io.BytesIO(storage.read_bytes(spark, path))) as archive:
            weights = archive["weights"]
            metadata = json.loads(archive["notes"].item())
        return cls(
            TrainingConfig().updated(metadata["config"]),
            weights,
            tuple(metadata["history"]),
        )

    def to_bytes(self) -> bytes:
        """Serialize to a NumPy archive without pickled objects, so loading it does not execute code."""
        metadata = {
            "config": asdict(self.config),
            "epoch": self.epoch,
            "history": self.history,
        }
        buffer = io.BytesIO()
        np.savez(buffer, weights=self.weights, notes=json.dumps(metadata))
        return buffer.getvalue()

    @property
    def epoch(self) -> int:
        """The last completed epoch, or 0 if there is none."""
        return len(self.history)

    def after_epoch(self, weights: np.ndarray, metrics: dict) -> "Checkpoint":
        """Return the next checkpoint. If retained, it reuses the evicted checkpoint's slot or gets a new one."""
        record = {"epoch": self.epoch + 1, **metrics, "slot": None}
        next_checkpoint = replace(
            self, weights=weights, history=(*self.history, record)
        )
        if next_checkpoint.epoch in (retained_epochs := next_checkpoint.kept_epochs()):
            used_slots = {
                next_checkpoint.history[epoch - 1]["slot"] for epoch in retained_epochs
            }
            record["slot"] = min(set(range(1, len(retained_epochs) + 1)) - used_slots)
        return next_checkpoint

    def ranking(self) -> list[int]:
        """Rank completed epochs best first, with ties going to the earlier epoch. If monitoring is off, latest first."""
        if self.config.monitor == "off":
            return list(range(self.epoch, 0, -1))
        sign, metric, phase = self.config.monitored
        costs = {
            record["epoch"]: sign * record[f"{metric}_{phase}"]
            for record in self.history
        }
        return sorted(
            costs,
            key=lambda epoch: math.inf if math.isnan(costs[epoch]) else costs[epoch],
        )

    def kept_epochs(self) -> list[int]:
        """Return the epochs whose checkpoints should be retained."""
        use_top_k = self.config.monitor != "off" and self.config.save_topk > 0
        return self.ranking()[: self.config.save_topk if use_top_k else None]

    def has_stalled(self) -> bool:
        """Return whether the number of epochs since the best one exceeds the early stopping patience."""
        return (
            bool(self.history)
            and self.epoch - self.ranking()[0] > self.config.early_stop
        )


class RunFolder:
    """The directory layout and artifacts of a training run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.config = f"{path}/config.json"
        self.preprocessor = f"{path}/preprocessor"
        self.examples = f"{path}/examples"
        self.epoch_examples = f"{path}/epoch_examples"
        self.predictions = f"{path}/predictions"
        self.epoch_results = f"{path}/epoch_results.csv"
        self.best = f"{path}/checkpoints/best.npz"
        self.latest = f"{path}/checkpoints/latest.npz"

    def kept(self, slot: int) -> str:
        """Return the path of a retained checkpoint. The epoch results show which epoch was last saved to ``slot``."""
        return f"{self.path}/checkpoints/kept_{slot}.npz"

    def record(self, checkpoint: Checkpoint) -> None:
        """Save a completed epoch. Slots are reused, so they never exceed the retention limit, even across resumes.

        ``latest`` is written last, so a run resumed from it repeats an interrupted save in full.
        """
        content = checkpoint.to_bytes()
        if slot := checkpoint.history[-1]["slot"]:
            storage.write_bytes(self.spark, self.kept(slot), content)
        if checkpoint.ranking()[0] == checkpoint.epoch:
            storage.write_bytes(self.spark, self.best, content)
        storage.write_bytes(self.spark, self.epoch_results, _as_csv(checkpoint.history))
        storage.write_bytes(self.spark, self.latest, content)


def _as_csv(records: tuple[dict, ...]) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(records[0]), lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()
