"""Versioned model storage and tracking of training and evaluation runs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Row

from wardlake.clock import Clock
from wardlake.model.features import FEATURES, FeatureEncoding
from wardlake.model.forest import MAX_TREES, Forest
from wardlake.sources.folder import Folder
from wardlake.sources.literal import create_literal_df
from wardlake.sources.schemas import MODEL_TREES
from wardlake.sources.store import Store
from wardlake.sources.table import Table

READMISSION_MODEL = "readmission"

_ENCODING_FILE = "encoding.json"
_RUNS_SCHEMA = """
    run_time timestamp, run_name string, model_version int, parameters map<string,string>,
    set_sizes map<string,bigint>, features array<string>, metrics map<string,double>"""


def collect_trees(trees: DataFrame, max_trees: int = MAX_TREES) -> list[Row]:
    """Collect an external tree table in boosting order, raising if it exceeds `max_trees`."""
    rows = trees.orderBy("tree_id").take(max_trees + 1)
    if len(rows) > max_trees:
        raise ValueError(f"the model has more than max_trees = {max_trees} trees")
    return rows


@dataclass(frozen=True)
class Model:
    """A tree ensemble and the feature encoding used to train it."""

    forest: Forest
    encoding: FeatureEncoding


@dataclass(frozen=True)
class Run:
    """A single entry in the run log."""

    name: str
    metrics: Mapping[str, float | None]
    parameters: Mapping[str, Any] = field(default_factory=dict)
    set_sizes: Mapping[str, int] = field(default_factory=dict)
    model_version: int | None = None


class ModelRegistry:
    """The store's `models` layer. Each save creates a new version and retains earlier ones."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self._root = store.root / "models"
        self._runs = store.table("models", "runs")

    def save(self, name: str, trees: DataFrame, encoding: FeatureEncoding) -> int:
        """Save a new model version and return its version number."""
        version = max(self._begun(name), default=0) + 1
        folder = self._folder(name, version)
        Table(folder / "trees").overwrite(trees)
        metadata = dict(vars(encoding))
        if isinstance(encoding.genders, DataFrame):
            Table(folder / "genders").overwrite(metadata.pop("genders"))
        # Write the encoding file last: it is the commit marker for the version.
        folder.write_note(_ENCODING_FILE, json.dumps(metadata))
        return version

    def has(self, name: str) -> bool:
        return bool(self._versions(name))

    def load(self, name: str, version: int | None = None) -> Model:
        """Load a model version (latest by default). Its size was validated before saving."""
        trees, encoding = self.read(name, version)
        return Model(Forest(sorted(trees.collect())), encoding)

    def read(
        self, name: str, version: int | None = None
    ) -> tuple[DataFrame, FeatureEncoding]:
        """Read the stored tree table and feature encoding of a version (latest by default)."""
        if not self.has(name):
            raise FileNotFoundError(
                f"no model named {name!r} has been saved in {self._root.path}"
            )
        folder = self._folder(name, version or max(self._versions(name)))
        metadata = json.loads(folder.read_note(_ENCODING_FILE))
        genders = (
            metadata["genders"]
            if "genders" in metadata
            else Table(folder / "genders").read()
        )
        return Table(folder / "trees").read(MODEL_TREES), FeatureEncoding(
            metadata["medians"], genders
        )

    def record(self, clock: Clock, *runs: Run, load: str | None = None) -> None:
        """Append runs to `models.runs`. The write is idempotent when a `load` name is given."""
        records = (
            {
                "run_time": clock.now,
                "run_name": run.name,
                "model_version": run.model_version,
                "parameters": {
                    name: str(value) for name, value in run.parameters.items()
                },
                "set_sizes": dict(run.set_sizes),
                "features": FEATURES,
                "metrics": dict(run.metrics),
            }
            for run in runs
        )
        self._runs.append(create_literal_df(self.spark, records, _RUNS_SCHEMA), load)

    def runs(self) -> DataFrame:
        return self._runs.read_or_empty(_RUNS_SCHEMA)

    def _folder(self, name: str, version: int) -> Folder:
        return self._root / name / f"{version:06d}"

    def _begun(self, name: str) -> list[int]:
        return [int(folder.name) for folder in (self._root / name).subfolders()]

    def _versions(self, name: str) -> list[int]:
        return [
            v
            for v in self._begun(name)
            if self._folder(name, v).has_note(_ENCODING_FILE)
        ]
