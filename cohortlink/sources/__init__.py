"""Sources and sinks: source tables, spreadsheet grids and workbooks."""
