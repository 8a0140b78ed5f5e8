"""Writers for report folders, versioned tables and vendor upload files."""
