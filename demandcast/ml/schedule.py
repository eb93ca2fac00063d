"""Learning rate reduction on plateau and early stopping, based on validation MAE."""

import math
from dataclasses import dataclass
from typing import NamedTuple

HISTORY_SCHEMA = "epoch int, loss double, mae double, val_loss double, val_mae double, learning_rate double, is_best int"


@dataclass(frozen=True)
class TrainingSettings:
    hidden: tuple[int, int] = (64, 32)
    start_rate: float = 0.001
    batch_size: int = 32
    max_epochs: int = 200
    stop_patience: int = 15
    cut_patience: int = 7
    cut_factor: float = 0.5
    min_gain: float = 1e-4
    min_rate: float = 1e-5
    seed: int = 42


class Epoch(NamedTuple):
    epoch: int
    loss: float
    mae: float
    val_loss: float
    val_mae: float
    learning_rate: float


class Schedule:
    """Tracks the training history and the learning rate for the next epoch.

    `mae_to_beat` is the validation MAE of the initial weights, if they may be kept as the final model.
    `best_epoch` stays 0 until an epoch improves on it.
    """

    def __init__(self, settings: TrainingSettings, mae_to_beat: float = math.inf):
        self.settings = settings
        self.epochs: list[Epoch] = []
        self.rate = settings.start_rate
        self.best_epoch = 0
        self.best_mae = mae_to_beat
        self._last_gain_mae = math.inf
        self._epochs_without_gain = 0

    @property
    def finished(self) -> bool:
        n_epochs = len(self.epochs)
        return (
            n_epochs >= self.settings.max_epochs
            or n_epochs - self.best_epoch >= self.settings.stop_patience
        )

    def record(self, loss: float, mae: float, val_loss: float, val_mae: float) -> bool:
        """Record an epoch, reduce the learning rate on a plateau, and return whether the epoch is the best so far."""
        settings = self.settings
        self.epochs.append(
            Epoch(len(self.epochs) + 1, loss, mae, val_loss, val_mae, self.rate)
        )

        if val_mae < self._last_gain_mae - settings.min_gain:
            self._last_gain_mae, self._epochs_without_gain = val_mae, 0
        else:
            self._epochs_without_gain += 1
        if self._epochs_without_gain >= settings.cut_patience:
            self.rate = min(
                self.rate, max(self.rate * settings.cut_factor, settings.min_rate)
            )
            self._epochs_without_gain = 0

        is_best = val_mae < self.best_mae
        if is_best:
            self.best_epoch, self.best_mae = len(self.epochs), val_mae
        return is_best

    def history(self) -> list[dict]:
        """Return one record per epoch, matching `HISTORY_SCHEMA`."""
        return [
            {**epoch._asdict(), "is_best": int(epoch.epoch == self.best_epoch)}
            for epoch in self.epochs
        ]
