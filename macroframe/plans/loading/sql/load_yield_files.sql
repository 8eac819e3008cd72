-- uses: loaded_yields(loaded_observations=stream_series_files)
SELECT * FROM loaded_yields
