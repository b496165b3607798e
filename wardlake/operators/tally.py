"""Figures about rows, gathered while a job passes over them anyway."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class MetricsCollector:
    """Collects aggregates from any points of one plan, without a pass of its own."""

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(self, rows: DataFrame, /, **figures: Column) -> DataFrame:
        observation = Observation()
        self._observations.append(observation)
        return rows.observe(
            observation, *(figure.alias(name) for name, figure in figures.items())
        )

    def result(self) -> dict[str, Any]:
        """The figures by name. Call it after the action that consumes the watched rows."""
        return {
            name: value
            for seen in self._observations
            for name, value in seen.get.items()
        }
