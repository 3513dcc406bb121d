"""Reading raw exports and writing processed tables (files, catalog, JDBC)."""
