"""Write-once outputs of numbered batches, made visible by commit markers.

Each attempt at a batch writes its tables under a fresh folder; the batch
becomes visible only when its marker file is renamed into place afterwards.
A replayed batch that already committed is skipped, and the folders of an
attempt that stopped half way are simply never read. Nothing is overwritten
or deleted, so a rerun can never remove output that another run made.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class HadoopFiles:
    """Small file operations on the session's file system (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.Path = self.jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.Path(path)))

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(self.Path(folder)))

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.Path(path))
        reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def publish(self, path: str, text: str) -> bool:
        """Write ``text`` to a temporary name, then rename it to ``path``.

        Returns False when ``path`` already exists (someone committed first).
        """
        folder, name = path.rsplit("/", 1)
        tmp = self.Path(f"{folder}/.{name}.{uuid.uuid4().hex}.tmp")
        out = self.fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        return bool(self.fs.rename(tmp, self.Path(path)))

    def delete_own(self, path: str) -> None:
        """Remove a folder this process wrote in this run."""
        self.fs.delete(self.Path(path), True)


class BatchOutputs:
    """Tables written once per numbered batch under ``root``, committed by marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark, self.root)

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}.json"

    def committed(self, batch_id: int) -> bool:
        return self.files.exists(self._marker(batch_id))

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> bool:
        """Write every output of ``batch_id`` once; False if the batch already committed."""
        if self.committed(batch_id):
            return False
        attempt = uuid.uuid4().hex[:12]
        for name, frame in outputs.items():
            frame.write.mode("errorifexists").parquet(f"{self.root}/{name}/{batch_id:012d}-{attempt}")
        record = json.dumps({"batch": batch_id, "attempt": attempt, "outputs": sorted(outputs)})
        return self.files.publish(self._marker(batch_id), record)

    def _commits(self) -> list[dict]:
        folder = f"{self.root}/_commits"
        return [json.loads(self.files.read_text(f"{folder}/{n}"))
                for n in self.files.names(folder) if n.endswith(".json")]

    def paths(self, name: str) -> list[str]:
        """Folders of output ``name`` from every committed batch, in batch order."""
        return [f"{self.root}/{name}/{c['batch']:012d}-{c['attempt']}"
                for c in sorted(self._commits(), key=lambda c: c["batch"]) if name in c["outputs"]]

    def latest(self, name: str) -> str | None:
        """Folder of output ``name`` from the last committed batch."""
        paths = self.paths(name)
        return paths[-1] if paths else None
