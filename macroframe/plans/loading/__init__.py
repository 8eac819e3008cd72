"""Jobs that create, load, refresh and export the daily tables."""
