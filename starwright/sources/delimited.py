"""Read and write CSV files at a fixed location, preserving string values exactly."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starwright.schema import TableSpec, conform
from starwright.session import resolve_hadoop_path, list_folder, write_text

ROWS_PER_FILE = 1_000_000
"""Multiline CSV files are not splittable, so capping the file size limits the size of each read task."""

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class DelimitedFiles:
    """A table stored as numbered UTF-8 files (``<folder>/<name>-000000.csv``), with headers and doubled quotes.

    Null is written as an empty field and an empty string as ``""``. Other files in the folder are not modified.
    """

    spark: SparkSession
    folder: str
    spec: TableSpec

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the files with ``df`` and return their new contents.

        New files are staged in a sibling folder and renamed over the old ones only once all are written. Leftover
        files from a previous write are truncated to their header, so no existing path is ever deleted.
        """
        staging_dir = f"{self.folder.rstrip('/')}.incoming-{uuid.uuid4().hex}"
        file_system, staging_path = resolve_hadoop_path(self.spark, staging_dir)
        try:
            conform(df, self.spec.fields).write.options(
                **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
            ).csv(staging_dir)
            part_files = [
                name
                for name in list_folder(self.spark, staging_dir)
                if name.endswith(".csv")
            ]
            sources = {
                f"{self.spec.name}-{index:06d}.csv": part_file
                for index, part_file in enumerate(part_files)
            }
            for stale_file in set(self._names()) - set(sources):
                write_text(
                    self.spark,
                    f"{staging_dir}/{stale_file}",
                    ",".join(self.spec.columns) + "\n",
                )
                sources[stale_file] = stale_file
            for name, source in sources.items():
                self._put(f"{staging_dir}/{source}", f"{self.folder}/{name}")
        finally:
            file_system.delete(staging_path, True)
        return self.read()

    def read(self) -> DataFrame:
        """Read all of the table's files with the declared schema.

        Spark reads any string equal to ``nullValue`` as null, which by default includes ``""``. Setting it
        to a sentinel that is never written ensures that only unquoted empty fields become null.
        """
        reader = self.spark.read.options(
            **_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )
        return reader.csv(
            [f"{self.folder}/{name}" for name in self._names()], self.spec.ddl
        )

    def _names(self) -> list[str]:
        file_pattern = re.compile(rf"{re.escape(self.spec.name)}-\d{{6,}}\.csv")
        return list(
            filter(file_pattern.fullmatch, list_folder(self.spark, self.folder))
        )

    def _put(self, source: str, target: str) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        (file_system, src), (_, dst) = resolve_hadoop_path(
            self.spark, source
        ), resolve_hadoop_path(self.spark, target)
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_system.mkdirs(dst.getParent())
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(src, dst, options)
