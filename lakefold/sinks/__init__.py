"""Writers for silver tables: bucketed publish, partitioned loads, progress records."""
