"""Readers and writers: XML dump lines, the Parquet event lake, JDBC, archive pages."""
