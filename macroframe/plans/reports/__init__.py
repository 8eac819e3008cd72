"""Reports on the daily tables and business cycles, computed in batch across all areas."""
