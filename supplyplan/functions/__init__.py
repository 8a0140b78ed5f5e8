"""Column expressions for planning calendars, spreadsheet cells and short series."""
