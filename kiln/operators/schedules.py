"""Learning-rate schedules for the solvers: called with the 0-based step, they give its rate.

A schedule that follows the loss also has ``observe(loss)``, which the training loop calls after
every step with the loss before that step's update.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence


@dataclass
class Polynomial:
    """Falls from ``rate`` to 0 over ``steps`` steps."""

    rate: float
    steps: int
    power: float = 0.5

    def __call__(self, n: int) -> float:
        return self.rate * max(0.0, 1.0 - n / self.steps) ** self.power


@dataclass
class Regimes:
    """(last epoch, rate) pairs in order; an epoch takes ``epoch_steps`` steps, and the last
    rate holds on after the last epoch."""

    regimes: Sequence[tuple[int, float]]
    epoch_steps: int = 1

    def __call__(self, n: int) -> float:
        epoch = n // self.epoch_steps + 1
        return next((rate for last, rate in self.regimes if epoch <= last), self.regimes[-1][1])


@dataclass
class Plateau:
    """Multiplies the rate by ``factor`` when the loss has not fallen by more than ``epsilon``
    below its best for more than ``patience`` steps."""

    rate: float
    factor: float = 0.1
    patience: int = 10
    epsilon: float = 1e-4
    least: float = 0.0
    best: float = math.inf
    waited: int = 0

    def observe(self, loss: float) -> None:
        if loss < self.best - self.epsilon:
            self.best, self.waited = loss, 0
            return
        if self.waited >= self.patience:
            self.rate, self.waited = max(self.least, self.rate * self.factor), 0
        self.waited += 1

    def __call__(self, n: int) -> float:
        return self.rate
