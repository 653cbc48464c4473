"""Reading landed tables and files, the partitioned raw zone and published tables."""
