"""Package-specific Spark configuration settings."""

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Value = TypeVar("Value", int, str)


@dataclass(frozen=True)
class Setting(Generic[Value]):
    name: str
    default: Value

    def of(self, spark: SparkSession) -> Value:
        return type(self.default)(spark.conf.get(self.name, str(self.default)))


# Performance tuning: these settings affect the execution plan, never the results.

# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = Setting("spark.foliomill.broadcastBytes", 64 << 20)
# Rows per join key that one task processes in a lookup join, and from each side in a many-to-many join.
LOOKUP_TILE_ROWS = Setting("spark.foliomill.lookupTileRows", 200_000)
PAIR_TILE_ROWS = Setting("spark.foliomill.pairTileRows", 10_000)
# At this many candidates per name or more, best-match search runs in passes with decreasing thresholds.
DENSE_CANDIDATES = Setting("spark.foliomill.denseCandidates", 100)
# Number of files a task opens or renders, which bounds the work recomputed after executor loss.
FILES_PER_TASK = Setting("spark.foliomill.filesPerTask", 500)

# Real backends for the reports in ``queries.scans``: the OCR command on the executors, a chat-completions
# endpoint, and the executor environment variable that holds its API key.
OCR_COMMAND = Setting("spark.foliomill.ocrCommand", "tesseract")
MODEL_URL = Setting("spark.foliomill.modelUrl", "")
MODEL_NAME = Setting("spark.foliomill.modelName", "")
MODEL_KEY_VARIABLE = Setting("spark.foliomill.modelKeyVariable", "")
