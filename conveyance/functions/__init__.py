"""Column expressions: parsing, cleaning, codes, keys, statistics, formatting, masking."""
