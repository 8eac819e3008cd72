-- uses: loaded_indicators
SELECT * FROM loaded_indicators
