-- County demographics.
SELECT * FROM demographics
