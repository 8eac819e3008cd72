-- uses: prepare_daily_panel(loaded_observations=observations_before_august)
SELECT * FROM prepare_daily_panel
