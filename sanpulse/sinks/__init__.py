"""Writers: day-partitioned tables, bulk-load text and JDBC."""
