-- uses: indicators
SELECT * FROM indicators WHERE obs_date BETWEEN '2023-01-01' AND '2023-03-31'
