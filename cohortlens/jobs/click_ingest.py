"""Exactly-once ingestion of click export files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortlens.errors import MissingInputError
from cohortlens.execution import repartition_if_small
from cohortlens.operators.click_exports import OK, parse_exports
from cohortlens.sources import schemas, storage
from cohortlens.sources.tables import read_table

_FILES_SCHEMA = {"file_id": "bigint"}
_LINES_SCHEMA = {
    **_FILES_SCHEMA,
    "status": "string",
    **schemas.CLICKS,
    "raw_line": "string",
}


@dataclass(frozen=True)
class ClickIngestStore:
    """Append-only store for a typed click table and a quarantine table, partitioned by load.

    Each load writes its lines in a single pass to ``lines/load=<n>/table=clicks`` and
    ``.../table=quarantine``, then its file IDs to ``files/load=<n>``, and finally a commit marker.
    An uncommitted load is not visible to readers and is overwritten by the next run.
    """

    spark: SparkSession
    folder: str

    def _n_loads(self) -> int:
        return len(storage.list_names(self.spark, storage.join(self.folder, "_loads")))

    def _path(self, dataset: str, load_id: int) -> str:
        return storage.join(self.folder, dataset, f"load={load_id}")

    def _loaded_files(self, n_loads: int) -> DataFrame:
        paths = [self._path("files", load_id) for load_id in range(n_loads)]
        return self.spark.read.schema(schemas.ddl(_FILES_SCHEMA)).parquet(*paths)

    def _loaded_lines(self) -> DataFrame:
        n_loads = self._n_loads()
        if not n_loads:
            raise MissingInputError(
                f"no click exports have been loaded into {self.folder}"
            )
        reader = self.spark.read.schema(
            schemas.ddl({**_LINES_SCHEMA, "load": "int", "table": "string"})
        )
        return reader.parquet(storage.join(self.folder, "lines")).filter(
            col("load") < n_loads
        )

    def load(self, exports: DataFrame) -> None:
        """Append the export files that have not been loaded yet."""
        load_id = self._n_loads()
        file_ids = exports.select("file_id")
        if load_id:
            # Materialize new IDs so Spark knows their size; a small set avoids shuffling the text.
            loaded_ids = self._loaded_files(load_id)
            file_ids = storage.materialize(
                file_ids.join(loaded_ids, "file_id", "left_anti")
            )
            if file_ids.isEmpty():
                return
            exports = exports.join(file_ids, "file_id", "left_semi")
        target = when(col("status") == OK, "clicks").otherwise("quarantine")
        lines = parse_exports(repartition_if_small(exports, "file_id")).withColumn(
            "table", target
        )
        writer = lines.write.partitionBy("table").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._path("lines", load_id))
        storage.write_parquet(file_ids, self._path("files", load_id))
        storage.write_text(
            self.spark, storage.join(self.folder, "_loads", str(load_id))
        )

    def lines(self) -> DataFrame:
        """Return all loaded lines with their status. Click columns are null unless it is 'ok'."""
        return self._loaded_lines().select("file_id", "status", *schemas.CLICKS)

    def clicks(self) -> DataFrame:
        """Return the valid click records."""
        accepted = self._loaded_lines().filter(col("table") == "clicks")
        return accepted.select("file_id", *schemas.CLICKS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and status."""
        rejected = self._loaded_lines().filter(col("table") == "quarantine")
        return rejected.select("file_id", "raw_line", "status")


def ingest_click_exports(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest new files from ``vle_exports`` and return all lines loaded so far."""
    store = ClickIngestStore(spark, storage.join(output_dir, "click_exports"))
    store.load(read_table(spark, input_dir, "vle_exports"))
    return store.lines()
