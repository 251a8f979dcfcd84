-- uses: borrower_profiles as profiles, offered_profiles
SELECT * FROM offered_profiles
