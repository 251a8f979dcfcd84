-- uses: borrower_offers as offers, observed_outcomes as outcomes, valued_outcomes
SELECT * FROM valued_outcomes
