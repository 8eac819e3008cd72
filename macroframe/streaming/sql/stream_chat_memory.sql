-- uses: turn_history
SELECT * FROM turn_history
