"""The data catalog, which stores one metadata record per table and run."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridtally.sources.tables import Table, format_run_comment

# The schema of a data catalog record.
METADATA_DDL = (
    "schema_name string, tabellen_name string, beschreibung string, inhaltlicher_titel string, "
    "daten_owner string, daten_maintainer string, daten_kontakt string, lieferdatum date, "
    "datenstand string, quelle string, quellenart string, lizenz string, tags string, "
    "gruppen string, job_id string, job_art string, organisation string"
)


@dataclass(frozen=True)
class Description:
    """Catalog metadata for a job's tables. Field names match the catalog's column names."""

    beschreibung: str = "Mobile coverage per 100 m grid cell, by state and release"
    inhaltlicher_titel: str = "Mobile coverage"
    daten_owner: str = "coverage monitoring"
    daten_maintainer: str = "data engineering"
    daten_kontakt: str = "data@funkraster.example"
    quelle: str = "https://funkraster.example"
    quellenart: str = "Webseite"
    lizenz: str = "Eingeschränkte Nutzung"
    tags: str = "mobile coverage; grid"
    gruppen: str = "infrastructure"
    job_id: str = "coverage_refresh"
    job_art: str = "spark"
    organisation: str = "broadband office"

    def stamp(self, run_at: datetime) -> str:
        """Return the comment for a table written by this job at `run_at`."""
        return format_run_comment(self.job_id, run_at, self.quelle)


def register_tables(
    tables_df: DataFrame,
    metadata_table: Table,
    run_at: datetime,
    description: Description = Description(),
) -> None:
    """Append a catalog record for each (schema, table) row of `tables_df`.

    Existing records are preserved. Rerunning with the same `run_at` is idempotent.
    """
    field_values = {
        **asdict(description),
        "lieferdatum": f"{run_at:%Y-%m-%d}",
        "datenstand": f"{run_at:%Y-%m-%d %H:%M:%S}",
    }
    table_names_df = tables_df.toDF("schema_name", "tabellen_name")
    records_df = table_names_df.withColumns(
        {field: lit(value) for field, value in field_values.items()}
    )
    metadata_table.create(METADATA_DDL)
    metadata_table.append_missing(
        records_df, [*table_names_df.columns, "datenstand", "job_id"]
    )
    metadata_table.stamp(description.stamp(run_at))
