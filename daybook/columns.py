"""System columns that record a row's lineage and business date."""

SOURCE_FILE = "__source_file"
MODIFIED_AT = "__modified_at"
LINE_NUMBER = "__line_number"
INGESTED_AT = "__ingested_at"
AS_OF_DATE = "__data_as_of_date"

SYSTEM_COLUMN_TYPES = {
    SOURCE_FILE: "string",
    MODIFIED_AT: "timestamp",
    LINE_NUMBER: "bigint",
    INGESTED_AT: "timestamp",
    AS_OF_DATE: "date",
}
SYSTEM_COLUMNS = tuple(SYSTEM_COLUMN_TYPES)

# Audit columns on stored snapshots: the row's location in the bronze table and the run that first merged it.
ORIGIN = "__origin"
FIRST_RUN_DATE = "__first_run_date"
AUDIT_COLUMNS = (ORIGIN, FIRST_RUN_DATE)

# A load is identified by its source file and ingestion time; a bronze row by its load and line number.
LOAD_KEY_COLUMNS = (SOURCE_FILE, INGESTED_AT)
ROW_LINEAGE_COLUMNS = (*LOAD_KEY_COLUMNS, LINE_NUMBER)

# Sort keys for record versions: the latest version has the highest key.
LOAD_ORDER = (INGESTED_AT, SOURCE_FILE, LINE_NUMBER)
DELIVERY_ORDER = (MODIFIED_AT, SOURCE_FILE, LINE_NUMBER)


def exclude_system_columns(columns: list[str]) -> list[str]:
    """Return the column names that are not system columns, preserving their order."""
    return [name for name in columns if name not in SYSTEM_COLUMNS]
