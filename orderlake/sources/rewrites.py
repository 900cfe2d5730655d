"""Manifests that track a table's rewritten partitions and their current locations.

Each rewrite goes to a new directory under ``<table>/rewrites/``, which becomes the table location:
new partitions are written there, and partition recovery scans only that directory. Saving the
manifest commits the rewrite atomically across all its partitions.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from orderlake.sources import files

REWRITES_DIR = "rewrites"


@dataclass(frozen=True)
class RewriteNote:
    """A table's manifest as of rewrite ``number``. Paths are relative to the table root.

    A partition is looked up first under ``home`` (the current table location), then in ``moved``
    (where None marks it as dropped), and finally directly under the table root.
    """

    number: int = 0
    home: str = ""
    moved: dict[str, str | None] = field(default_factory=dict)

    @classmethod
    def newest(cls, spark: SparkSession, table_path: str) -> "RewriteNote":
        """Load the latest manifest, or return an empty one if the table was never rewritten."""
        names = files.glob_paths(spark, f"{table_path}/{REWRITES_DIR}", "[0-9]*.json")
        if not names:
            return cls()
        return cls(
            **json.loads(
                files.read_text(spark, f"{table_path}/{REWRITES_DIR}/{names[-1]}")
            )
        )

    def next_folder(self) -> str:
        """Return a unique path for the next rewrite, avoiding collisions with aborted attempts."""
        return f"{REWRITES_DIR}/{self.number + 1:010d}-{uuid.uuid4().hex[:8]}"

    def finished_attempts(self, spark: SparkSession, table_path: str) -> list[str]:
        """List the directories of all rewrites up to this one, including aborted attempts.

        Later attempts are excluded because they may still be in progress.
        """
        attempts = files.glob_paths(spark, table_path, f"{REWRITES_DIR}/[0-9]*-*")
        next_rewrite_prefix = f"{REWRITES_DIR}/{self.number + 1:010d}"
        return [
            f"{table_path}/{path}" for path in attempts if path < next_rewrite_prefix
        ]

    def save(self, spark: SparkSession, table_path: str) -> None:
        """Commit the manifest. Fails if another writer has committed the same rewrite number."""
        path = f"{table_path}/{REWRITES_DIR}/{self.number:010d}.json"
        files.create_text_file(spark, path, json.dumps(asdict(self)))
