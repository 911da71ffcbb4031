"""Table and document I/O for any file system or object store that Spark can access."""
