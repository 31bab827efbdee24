SELECT * FROM gold
