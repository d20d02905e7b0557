"""Writers for the flat tables: CSV copies, the raw body archive, the run store and JDBC."""
