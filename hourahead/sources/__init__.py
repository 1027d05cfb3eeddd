"""Reading and writing: table schemas, the Parquet store, text files and JDBC."""
