"""Data sources and storage: Parquet dumps, archives, staged JSON Lines, JSON directories and keyed tables."""
