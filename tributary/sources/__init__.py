"""Sources and sinks: feed tables, CSV landing files, the raw log and exports."""
