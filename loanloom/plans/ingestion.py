"""File ingestion, format conversion and versioned snapshots."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from loanloom.fields import AMOUNT_COL, FEATURES, ID_COL, LABEL_COL, NOISE_COL
from loanloom.functions.sql import array_of, literal
from loanloom.operators.columns import aggregate, with_expressions
from loanloom.plans.inputs import (
    LABELLED_FEATURES,
    history,
    load_labelled_history,
    repartition_documents,
)
from loanloom.runtime import collect_bounded, run_concurrently, create_small_table
from loanloom.sources.formats import FORMATS, validate_format
from loanloom.sources.output import Output
from loanloom.sources.snapshots import SnapshotStore
from loanloom.sources.tables import load
from loanloom.sources.uploads import CsvFolder, RawTable, validate_headers, upload_lines

_SNAPSHOT_LISTING_SCHEMA = (
    "experiment_name string, version_name string, row_count bigint, bad_rows bigint,"
    " total_hoehe double, is_latest boolean"
)


def _ingest(
    files_df: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    table = RawTable(
        files_df.sparkSession,
        Output.of_job(files_df.sparkSession, output_dir, "ingestion").folder,
    )
    table.load(files_df, read_lines)
    return table.rows()


def ingest_application_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded CSV files with varying layouts into one raw string table and return it.

    Previously ingested files are skipped, and malformed lines go to a quarantine table.
    """
    return _ingest(
        repartition_documents(load(spark, data_dir, "upload_files"), "file_id"),
        upload_lines,
        output_dir,
    )


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV files in the same way as `ingest_application_files`."""
    folder = CsvFolder(spark, data_dir)
    return _ingest(folder.files(), folder.lines, output_dir)


def validate_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uploaded files for missing required columns and unknown columns before ingestion."""
    return validate_headers(load(spark, data_dir, "upload_files"))


def convert_table_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Write the typed applications in each format, then read each copy back and return selected columns."""
    formats = [validate_format(format_name) for format_name in formats]
    output = Output.of_job(spark, output_dir, "formats")
    clean_df = history(spark, data_dir, ["submitted_at", *LABELLED_FEATURES, NOISE_COL])
    export_df = with_expressions(clean_df, {NOISE_COL: f"nullif({NOISE_COL}, '')"})
    reloaded_dfs = run_concurrently(
        spark,
        *(
            partial(output.table, format_name, export_df, format_name)
            for format_name in formats
        ),
    )
    projected_dfs = (
        df.selectExpr(
            f"'{format_name}' AS format_name",
            ID_COL,
            "submitted_at",
            AMOUNT_COL,
            "verw",
            LABEL_COL,
            NOISE_COL,
        )
        for format_name, df in zip(formats, reloaded_dfs)
    )
    return reduce(DataFrame.union, projected_dfs)


def snapshot_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = "baseline",
    features: Sequence[str] = (),
) -> DataFrame:
    """Snapshot the labelled applications as of each year-end and summarise the stored versions.

    Each snapshot contains the label and `features` (all features by default). Applications
    with a null submission time are included in every snapshot.
    """
    store = SnapshotStore(spark, Output.of_job(spark, output_dir, "snapshots").folder)
    feature_cols = list(features or FEATURES)
    years_df = (
        load_labelled_history(spark, data_dir, ["submitted_at"])
        .selectExpr("year(submitted_at)")
        .dropna()
    )
    years = sorted(
        year
        for (year,) in collect_bounded(years_df.distinct(), 10_000, "calendar years")
    )
    versions = {year: f"v{year:04d}1231_235959" for year in years}
    if versions:
        cutoffs_expr = array_of(
            f"struct({year} AS until, '{name}' AS version_name)"
            for year, name in versions.items()
        )
        exploded_df = load_labelled_history(
            spark, data_dir, ["submitted_at", *feature_cols]
        ).selectExpr("*", f"inline({cutoffs_expr})")
        snapshots_df = exploded_df.filter(
            "submitted_at IS NULL OR year(submitted_at) <= until"
        )
        store.write_versions(
            snapshots_df.selectExpr(*feature_cols, LABEL_COL, "version_name"),
            experiment,
            list(versions.values()),
        )

    stored_versions = store.versions(experiment)
    if not stored_versions:
        return create_small_table(spark, [], _SNAPSHOT_LISTING_SCHEMA)
    stored_df = store.read_all(experiment)
    return aggregate(
        stored_df,
        ["experiment_name", "version_name"],
        row_count="count(*)",
        bad_rows=f"count_if({LABEL_COL} = 1)",
        total_hoehe=(
            f"sum({AMOUNT_COL})" if AMOUNT_COL in stored_df.columns else "double(NULL)"
        ),
        is_latest=f"version_name = {literal(stored_versions[0])}",
    )
