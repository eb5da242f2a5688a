"""Writers: whole tables, per-batch folders, previews, per-row outputs and JDBC appends."""
