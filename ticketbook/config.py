"""Session settings sized to the input, for running the jobs on a cluster.

The jobs never change session settings themselves; a deployment applies
these when it builds the session.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 128 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for ``input_bytes`` of booking rows on ``total_cores`` executor cores.

    Shuffle partitions are sized so each holds about 128 MB (at least two
    waves of tasks), adaptive execution coalesces small ones and splits skewed
    joins, and input splits match the partition size.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.files.minPartitionNum": str(total_cores),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
