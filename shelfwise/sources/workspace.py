"""Directory layout of job outputs. A workspace contains one dataset directory per user sample."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfwise.sources.scratch import new_scratch_path

# Directory prefix of a dataset's default model, fitted on its train split. Other model types use their own prefixes.
MODEL_DIR = "model"


def resolve_workspace(spark: SparkSession, workspace: str | None) -> str:
    """Return the given workspace path, defaulting to a new scratch path."""
    return (
        str(workspace).rstrip("/")
        if workspace
        else new_scratch_path(spark, "workspace")
    )


def format_hyperparameters(rank: int, reg: float) -> str:
    """Format hyperparameters as the directory name suffix that identifies a model."""
    return f"rank{rank}_reg{float(reg)}"


@dataclass(frozen=True)
class Dataset:
    """Paths of one user sample and all artifacts derived from it."""

    folder: str

    @classmethod
    def of_percent(cls, workspace: str, percent: float = 100) -> "Dataset":
        """Return the dataset for the given percentage of users."""
        return cls(f"{workspace}/{percent:.12g}_percent")

    @property
    def name(self) -> str:
        return self.folder.rstrip("/").rpartition("/")[2]

    @property
    def sample(self) -> str:
        return f"{self.folder}/sample"

    @property
    def splits(self) -> str:
        return f"{self.folder}/splits"

    @property
    def tuning(self) -> str:
        return f"{self.folder}/tuning"

    def model(self, rank: int, reg: float, model_type: str = MODEL_DIR) -> str:
        return f"{self.folder}/{model_type}_{format_hyperparameters(rank, reg)}"

    def metrics(self, rank: int, reg: float) -> str:
        return f"{self.folder}/metrics_{format_hyperparameters(rank, reg)}"

    def index(self, rank: int, reg: float) -> str:
        return f"{self.folder}/index_{format_hyperparameters(rank, reg)}"

    def export(self, rank: int, reg: float) -> str:
        return f"{self.folder}/export_{format_hyperparameters(rank, reg)}"
