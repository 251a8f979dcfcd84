-- uses: last_delivered as loans, last_delivered as population, profile_columns
SELECT * FROM profile_columns
