-- uses: clean_applications as loans, clean_applications as population, profile_columns
SELECT * FROM profile_columns
