-- The offers if no gap were filled: the medians are taken over nobody.
-- uses: clean_applications as loans, no_applications as population, profile_columns as profiles, offered_profiles
SELECT * FROM offered_profiles
