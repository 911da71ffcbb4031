"""The output directory for a job's tables, reports and fitted state."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.runtime import new_temp_path
from loanloom.sources.formats import read_table, write_table
from loanloom.sources.storage import write_json_document

LEDGER_SETTING = "spark.loanloom.ledgerDir"


@dataclass(frozen=True)
class Output:
    """A job's output directory and the ledger where it logs training runs."""

    spark: SparkSession
    folder: str
    ledger_dir: str

    @classmethod
    def of_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "Output":
        """Create an `Output` for `output_dir`, defaulting to a new path under the session's shared directory.

        The ledger is stored in the output directory unless `LEDGER_SETTING` configures a shared one.
        """
        output_dir = (
            output_dir.rstrip("/") if output_dir else new_temp_path(spark, job_name)
        )
        return cls(
            spark, output_dir, spark.conf.get(LEDGER_SETTING, f"{output_dir}/ledger")
        )

    def path(self, name: str) -> str:
        """Return the path of `name` within the output directory."""
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> "Output":
        """Return an `Output` for one part of the job, rooted at the subdirectory `name`."""
        return replace(self, folder=self.path(name))

    def table(
        self, name: str, df: DataFrame, format_name: str = "parquet"
    ) -> DataFrame:
        """Write a table, overwriting any existing one, and return it as read back from storage."""
        write_table(df, self.path(name), format_name)
        return read_table(
            self.spark, self.path(name), format_name, df.schema, multi_line=True
        )

    def document(self, name: str, content: Any) -> None:
        """Write a small report as `name`.json."""
        write_json_document(self.spark, self.path(f"{name}.json"), content)
