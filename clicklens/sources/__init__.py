"""Readers and writers: Parquet tables, catalog tables, JDBC, ad streams and keyed stores."""
