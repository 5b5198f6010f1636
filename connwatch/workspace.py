"""Where a job keeps its model, tables and checkpoints.

Everything lives under one root, as on an object store bucket::

    <root>/models/rf-model
    <root>/predictions            <root>/checkpoints/predictions
    <root>/predictions-missed     <root>/checkpoints/missed
    <root>/predictions-compacted  <root>/checkpoints/compacted
    <root>/rescored
    <root>/quarantine             <root>/checkpoints/quarantine
    <root>/alerts                 <root>/checkpoints/alerts
    <root>/accuracy               <root>/checkpoints/accuracy
    <root>/dashboard              <root>/checkpoints/dashboard
    <root>/traffic                <root>/checkpoints/traffic

The default root is a new folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so executors and the driver see the same files and
a lost executor never takes job state with it.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """Raised when a cluster session names no shared checkpoint folder."""


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh local folder (set as its checkpoint folder); a cluster session
    without one is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    conf = spark.sparkContext.getConf()
    folder = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="connwatch-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_root(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/connwatch/{job}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Layout:
    """Locations of the detector's model, tables and checkpoints under ``root``."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def model(self) -> str:
        return self._p("models", "rf-model")

    @property
    def in_use(self) -> str:
        """Records of the models that came into use, the latest with the highest number."""
        return self._p("models", "in-use")

    @property
    def predictions(self) -> str:
        return self._p("predictions")

    @property
    def missed(self) -> str:
        """Predictions added later for messages that live scoring skipped; part of the prediction table."""
        return self._p("predictions-missed")

    @property
    def compacted(self) -> str:
        return self._p("predictions-compacted")

    @property
    def rescored(self) -> str:
        """Versions of the stored predictions and the quarantine with the verdicts of a newer model."""
        return self._p("rescored")

    @property
    def start(self) -> str:
        """Where the position is stored at which live scoring first started."""
        return self.checkpoint("start")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def alerts(self) -> str:
        return self._p("alerts")

    @property
    def accuracy(self) -> str:
        return self._p("accuracy")

    @property
    def dashboard(self) -> str:
        return self._p("dashboard")

    @property
    def traffic(self) -> str:
        """Every traffic message with all its measurements."""
        return self._p("traffic")

    @property
    def messages(self) -> str:
        return self._p("messages")

    def checkpoint(self, name: str) -> str:
        return self._p("checkpoints", name)
